"""Streaming jobs end with the same tables as the batch jobs over the same rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from grantscope import jobs


def rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(cols).collect())


def test_streaming_decode_matches_ingest(spark, tables_odd):
    streamed = jobs.streaming_attestation_decode(spark, tables_odd)
    batch = jobs.ingest_attestations(spark, tables_odd)
    assert rows(streamed, streamed.columns) == rows(batch, streamed.columns)


def test_streaming_answers_match_latest(spark, tables_odd):
    streamed = jobs.streaming_bridge_answer_upsert(spark, tables_odd)
    assert rows(streamed, streamed.columns) == rows(jobs.latest_bridge_answers(spark, tables_odd), streamed.columns)


def test_streaming_fills_match_cross_chain(spark, tables_odd):
    streamed = jobs.streaming_fill_matching(spark, tables_odd)
    assert rows(streamed, streamed.columns) == rows(jobs.cross_chain_donations(spark, tables_odd), streamed.columns)


def test_streaming_round_totals_match_batch(spark, tables_odd):
    streamed = jobs.streaming_round_totals(spark, tables_odd)
    batch = (
        jobs.combined_donations(spark, tables_odd)
        .groupBy("route", "destination_chain", "round_id")
        .agg(F.count(F.lit(1)).alias("donations"), F.sum("amount").cast("decimal(38,0)").alias("amount_wei"))
    )
    assert rows(streamed, streamed.columns) == rows(batch, streamed.columns)


LANDING = ["attestations", "wrapper_txs", "bridge_responses", "pool_calls", "call_inputs", "call_receipts"]
GIVEN = ["bridge_corrections", "grant_rounds"]


def land(spark, tables, folder, part, parts=2):
    """Copy one part of each growing table into ``folder`` as a newly landed file folder, and the fixed ones at first."""
    for name in GIVEN if part == 0 else []:
        spark.read.parquet(f"{tables}/{name}.parquet").coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    for name in LANDING:
        table = spark.read.parquet(f"{tables}/{name}.parquet")
        chosen = table.where(F.pmod(F.xxhash64(*table.columns), F.lit(parts)) == part)
        chosen.coalesce(1).write.parquet(f"{folder}/{name}-{part}.parquet")


def test_streams_resume_where_they_stopped(spark, tables_odd, tmp_path):
    """Files that land after a first run, deposits of earlier attestations among them, complete the tables."""
    streamed = {
        "decode": jobs.streaming_attestation_decode,
        "answers": jobs.streaming_bridge_answer_upsert,
        "fills": jobs.streaming_fill_matching,
        "totals": jobs.streaming_round_totals,
        "hourly": jobs.streaming_hourly_attestations,
    }
    folder = str(tmp_path / "landing")
    for part in (0, 1):
        land(spark, tables_odd, folder, part)
        found = {name: job(spark, folder) for name, job in streamed.items()}
    batch = {
        "decode": jobs.ingest_attestations(spark, tables_odd),
        "answers": jobs.latest_bridge_answers(spark, tables_odd),
        "fills": jobs.cross_chain_donations(spark, tables_odd),
        "totals": jobs.combined_donations(spark, tables_odd)
        .groupBy("route", "destination_chain", "round_id")
        .agg(F.count(F.lit(1)).alias("donations"), F.sum("amount").cast("decimal(38,0)").alias("amount_wei")),
    }
    for name, table in batch.items():
        assert rows(found[name], found[name].columns) == rows(table, found[name].columns), name
    counted = found["hourly"].groupBy("destination_chain").agg(F.sum("attestations").alias("n"))
    assert rows(counted, ["destination_chain", "n"]) == rows(batch["decode"].groupBy("destination_chain").agg(F.count(F.lit(1)).alias("n")), ["destination_chain", "n"])
