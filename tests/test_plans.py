"""Plan shape: the donation build stays in the JVM, and scans read only what they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantscope.plans.donations import DonationWorkload
from grantscope.plans.materialize import materialize


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_donation_build_has_no_python_evaluation(spark, tables_odd):
    w = DonationWorkload(spark, tables_odd)
    text = plan_text(w.combined)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_scans_prune_columns(spark, tables_odd):
    w = DonationWorkload(spark, tables_odd)
    text = plan_text(w.deposits)
    assert "ReadSchema" in text
    assert "txn_fee_eth" not in text and "blockno" not in text


def test_fixed_dimensions_are_broadcast(spark, tables_odd):
    w = DonationWorkload(spark, tables_odd)
    w.eligible_attestations.collect()
    final = w.eligible_attestations._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final or "BroadcastExchange" in final or "Broadcast" in final


def test_reports_read_only_their_columns(spark, tables_odd):
    from grantscope import jobs

    text = plan_text(jobs.chain_flow_edges(spark, tables_odd))
    read = text[text.index("ReadSchema") :]
    assert "origin_chain" in read and "attester" not in text and "data:string" not in read


def test_each_donation_table_reads_its_own_side(spark, tables_odd):
    w = DonationWorkload(spark, tables_odd)
    same, cross = input_files(w.same_chain), input_files(w.cross_chain)
    assert not any("attestations" in x or "wrapper_txs" in x for x in same)
    assert not any("pool_calls" in x for x in cross)


def test_payloads_are_decoded_once_for_a_folder(spark, tables_odd):
    text = plan_text(DonationWorkload(spark, tables_odd).eligible_attestations)
    assert "ReadSchema" in text and "conv(" not in text


def test_combined_table_is_a_view_of_both_stored_sides(spark, tables_odd):
    w = DonationWorkload(spark, tables_odd)
    stored = {*input_files(w.fill_matches), *input_files(w.traced_calls)}
    assert stored and stored <= set(input_files(w.combined_table))


def test_stored_hex_text_takes_half_its_length(spark):
    texts = materialize(spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("hash")).coalesce(1))
    files = spark.read.format("binaryFile").load(texts.inputFiles())
    assert files.agg(F.sum("length")).first()[0] < 0.7 * 64 * 20_000


def input_files(df) -> list[str]:
    return list(df.inputFiles())
