"""Commits of many writers, and merges into a table that others change."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from grantscope.plans import reports
from grantscope.plans.donations import DonationWorkload
from grantscope.plans.incremental import IncrementalDonationLoader
from grantscope.plans.materialize import shared_folder
from grantscope.plans.store import VersionedStore
from grantscope.sources.tables import RAW_COLUMNS, RawTables
from grantscope.streaming.jobs import amount_tallies_delta
from tests.compare import norm


def test_commits_of_concurrent_writers_are_all_visible(spark):
    store = VersionedStore(spark, shared_folder(spark))
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda n: store.commit([("table", f"t{n}", "1", "p")]), range(48)))
    assert {r["name"] for r in store.ledger().collect()} == {f"t{n}" for n in range(48)}


def test_merged_batches_equal_a_full_build_though_loaders_interleave(spark, tables_odd):
    raw = RawTables(spark, tables_odd)

    def part(n):
        frames = {name: getattr(raw, name) for name in RAW_COLUMNS}
        return {name: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == n) for name, df in frames.items()}

    store = VersionedStore(spark, shared_folder(spark))
    loader = IncrementalDonationLoader(spark, store)
    waiting = loader.prepare("b", part(1))
    loader.load("a", part(0))
    assert not waiting.commit()  # the table it was built for is no longer the newest
    merged = loader.load("b", part(1))
    built = DonationWorkload(spark, tables_odd).combined
    assert not merged.isEmpty() and merged.exceptAll(built).isEmpty() and built.exceptAll(merged).isEmpty()


def test_small_batch_rewrites_only_the_parts_of_its_keys(spark, tables_odd):
    raw = RawTables(spark, tables_odd)
    matched = DonationWorkload(spark, tables_odd).cross_chain.where("tx_hash_origin IS NOT NULL").orderBy("uid").first()
    late = F.lower("txhash") == matched["tx_hash_origin"]
    first = {name: getattr(raw, name) for name in RAW_COLUMNS}
    store = VersionedStore(spark, shared_folder(spark))
    loader = IncrementalDonationLoader(spark, store)
    loader.load("first", first | {"wrapper_txs": raw.wrapper_txs.where(~late)})
    before = loader.table().where(F.col("uid") == matched["uid"]).collect()
    assert matched["tx_hash_origin"] not in [r["tx_hash_origin"] for r in before]
    table = loader.load("late deposit", {"wrapper_txs": raw.wrapper_txs.where(late)})
    rewritten = store.ledger().where((F.col("kind") == "part") & (F.col("version") == store.newest("part")))
    assert sorted(r["name"].partition("#")[0] for r in rewritten.collect()) == ["donations/cross_chain", "fills"]
    built = DonationWorkload(spark, tables_odd).combined
    assert table.exceptAll(built).isEmpty() and built.exceptAll(table).isEmpty()


def test_medians_follow_batches(spark, tables_odd):
    raw = RawTables(spark, tables_odd)
    frames = {name: getattr(raw, name) for name in RAW_COLUMNS}
    half = lambda n: {name: df if name == "grant_rounds" else df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == n) for name, df in frames.items()}
    store = VersionedStore(spark, shared_folder(spark))
    loader, step = IncrementalDonationLoader(spark, store), amount_tallies_delta(store, "tallies")
    for n in (0, 1):
        pending = loader.prepare(f"half {n}", half(n))
        pending.entries.extend(step(pending))
        assert pending.commit()
    rows = lambda df: Counter(tuple(norm(x) for x in r) for r in df.collect())
    assert rows(reports.tally_stats(store.read("tallies"))) == rows(reports.amount_stats(DonationWorkload(spark, tables_odd).combined))


def test_writes_count_their_rows_and_nulls(spark):
    store = VersionedStore(spark, shared_folder(spark))
    rows = spark.range(1000).selectExpr("id", "IF(id % 4 = 0, NULL, id) AS `odd.name`", "CAST(NULL AS STRING) AS none")
    for df, want in ((rows.repartition(7), (1000, {"odd.name": 250, "none": 1000})), (rows.where("id < 0"), (0, {})), (spark.createDataFrame([], rows.schema), (0, {}))):
        written = store.stage_counted("t", df)
        assert (written.rows, written.nulls) == want
        assert spark.read.schema(df.schema).parquet(written.path).count() == want[0]
        assert store.latest_path("t") is None


def test_a_large_part_is_written_by_several_tasks(spark, tmp_path):
    size, parts = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.grantscope.parts"
    known = {"uid": F.sha2(F.col("id").cast("string"), 256), "chain_id": F.lit(10)}
    rows_in = spark.range(0, 20_000, 1, 8).select([known.get(c, F.lit(None)).cast(t).alias(c) for c, t in RAW_COLUMNS["attestations"]])
    spark.conf.set(size, "64k")
    spark.conf.set(parts, "1")
    try:
        IncrementalDonationLoader(spark, VersionedStore(spark, str(tmp_path))).load("batch", {"attestations": rows_in})
    finally:
        spark.conf.unset(size)
        spark.conf.unset(parts)
    stored = spark.read.parquet(f"{tmp_path}/raw/attestations")
    assert len(stored.inputFiles()) > 1 and stored.count() == 20_000


def test_stored_hex_text_takes_about_half_its_length(spark, tmp_path):
    hashes = {"uid": F.sha2(F.col("id").cast("string"), 256), "txid": F.sha2(F.concat(F.lit("t"), "id"), 256), "chain_id": F.lit(10)}
    rows_in = spark.range(0, 20_000, 1, 2).select([hashes.get(c, F.lit(None)).cast(t).alias(c) for c, t in RAW_COLUMNS["attestations"]])
    IncrementalDonationLoader(spark, VersionedStore(spark, str(tmp_path))).load("batch", {"attestations": rows_in})
    stored = sum(x.stat().st_size for x in (tmp_path / "raw").rglob("*.parquet"))
    assert stored < 0.75 * 20_000 * 2 * 64


def test_raw_rows_are_stored_without_an_exchange(spark, tmp_path):
    rows = spark.range(300).selectExpr("1L AS chain_id", "'0xa' AS tx_hash", "concat('0x', id) AS input", "timestamp_seconds(id) AS fetched_at")
    loader = IncrementalDonationLoader(spark, VersionedStore(spark, str(tmp_path)))
    assert len(loader._append("call_inputs", rows.repartition(3), "v1")) == 1
    stored = spark.read.parquet(f"{tmp_path}/raw/call_inputs")
    assert stored.count() == 300 and len(stored.inputFiles()) == 3  # one of each task that had rows
