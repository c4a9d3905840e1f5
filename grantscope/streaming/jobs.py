"""Streaming jobs over raw tables that land as files.

Every job keeps its progress in a checkpoint location on shared storage, so a
restarted job resumes where it stopped.  Sinks are exactly-once: the file
sink's own commit log, or ``foreachBatch`` writes committed to a
:class:`VersionedStore` ledger under the micro-batch id, so a replayed batch
is skipped or upserted again with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantscope.functions.amounts import AMOUNT_TYPE
from grantscope.operators import bridge
from grantscope.operators.attestations import ingest_attestations
from grantscope.plans import reports
from grantscope.plans.incremental import IncrementalDonationLoader
from grantscope.plans.materialize import COMPRESSION, shared_folder
from grantscope.plans.store import VersionedStore
from grantscope.streaming.sources import TABLE_TAG, split_tagged, tagged_union

DECODED_ATTESTATION_COLUMNS = [
    "uid", "destination_chain", "tx_hash", "donor", "recipient_id", "round_id", "token", "amount", "origin_address",
]


def _available_now(writer, checkpoint: str):
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)


def upsert(store: VersionedStore, name: str, rows: DataFrame, keys: Sequence[str], batch_id: int) -> None:
    """Replace the rows of ``name`` whose keys appear in ``rows`` and add the rest, as one new version."""
    done = store.ledger().where((F.col("kind") == "epoch") & (F.col("name") == f"{name}#{batch_id}")).limit(1).count()
    if done:
        return
    current = store.read(name)
    merged = rows if current is None else current.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)
    version, path = store.stage(name, merged)
    store.commit([("table", name, version, path), ("epoch", f"{name}#{batch_id}", version, path)])


def decode_attestations_stream(
    attestations: DataFrame, table_path: str, quarantine_path: str, checkpoint_root: str
) -> list[StreamingQuery]:
    """Append distinct decodable attestations to ``table_path`` and undecodable ones to ``quarantine_path``.

    Repeated uids are dropped by streaming deduplication, whose state holds one
    entry per uid, partitioned by uid across the cluster.
    """
    ingested = ingest_attestations(attestations)
    valid = ingested.valid.select(DECODED_ATTESTATION_COLUMNS)
    bad = ingested.quarantine
    return [
        _available_now(valid.writeStream.format("parquet").outputMode("append"), f"{checkpoint_root}/valid").start(table_path),
        _available_now(bad.writeStream.format("parquet").outputMode("append"), f"{checkpoint_root}/quarantine").start(
            quarantine_path
        ),
    ]


def bridge_answer_upsert_stream(responses: DataFrame, store: VersionedStore, name: str, checkpoint: str) -> StreamingQuery:
    """Keep the current answer per deposit: a streaming aggregation whose updated keys are upserted per batch.

    The aggregation keeps, per key, the latest row and the latest usable
    answer, so rows arriving out of ``fetched_at`` order and error rows never
    replace a newer answer.
    """
    answers = bridge.latest_bridge_answers(responses)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(store, name, batch, bridge.DEPOSIT_KEY, batch_id)

    return _available_now(answers.writeStream.outputMode("update").foreachBatch(write), checkpoint).start()


def donation_merge_stream(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    store: VersionedStore,
    checkpoint: str,
    static: dict[str, DataFrame] | None = None,
    on_batch=None,
) -> StreamingQuery:
    """Merge every micro-batch of raw rows into the stored combined table through the incremental loader.

    All raw streams are read by one query, so one checkpoint orders them and a
    micro-batch is processed once: its id is recorded in the store's ledger.
    ``on_batch(pending)`` runs after the table is written and before the commit.
    """
    loader = IncrementalDonationLoader(spark, store, static)
    union = tagged_union(streams)
    names = list(streams)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Written once, by table: each frame then reads its own part instead of running the batch again.
        folder = shared_folder(spark)
        batch.write.option("compression", COMPRESSION).partitionBy(TABLE_TAG).parquet(folder)
        frames = split_tagged(spark.read.schema(batch.schema).parquet(folder), names)
        while pending := loader.prepare(f"stream-{batch_id}", frames):
            if on_batch is not None:
                pending.entries.extend(on_batch(pending))
            if pending.commit():
                return

    return _available_now(union.writeStream.foreachBatch(write), checkpoint).start()


ROUND_TOTAL_KEYS = ["route", "destination_chain", "round_id"]


def round_totals_delta(store: VersionedStore, name: str):
    """An ``on_batch`` step that adds the batch's change in counts and amounts to the stored totals."""

    def step(pending) -> list[tuple[str, str, str, str]]:
        def signed(df: DataFrame, sign: int) -> DataFrame:
            return df.select(
                *ROUND_TOTAL_KEYS, F.lit(sign).alias("_n"), (F.col("amount") * F.lit(sign)).alias("_a")
            )

        delta = signed(pending.added, 1).unionByName(signed(pending.removed, -1))
        delta = delta.groupBy(*ROUND_TOTAL_KEYS).agg(F.sum("_n").alias("_dn"), F.sum("_a").alias("_da"))
        current = store.read(name)
        if current is None:
            current = store.spark.createDataFrame(
                [], f"route string, destination_chain bigint, round_id bigint, donations bigint, amount_wei {AMOUNT_TYPE}"
            )
        joined = current.join(delta, ROUND_TOTAL_KEYS, "full_outer")
        totals = joined.select(
            *ROUND_TOTAL_KEYS,
            (F.coalesce("donations", F.lit(0)) + F.coalesce("_dn", F.lit(0))).cast("bigint").alias("donations"),
            (F.coalesce("amount_wei", F.lit(0)) + F.coalesce("_da", F.lit(0))).cast(AMOUNT_TYPE).alias("amount_wei"),
        ).where(F.col("donations") > 0)
        version, path = store.stage(name, totals)
        return [("table", name, version, path)]

    return step


def amount_tallies_delta(store: VersionedStore, name: str):
    """An ``on_batch`` step that keeps the tallies behind exact medians current without reading unchanged donations."""

    def step(pending) -> list[tuple[str, str, str, str]]:
        added, removed = reports.amount_tallies(pending.added), reports.amount_tallies(pending.removed)
        current = store.read(name)
        merged = added if current is None else reports.merged_tallies(current, added, removed)
        version, path = store.stage(name, merged)
        return [("table", name, version, path)]

    return step


def hourly_attestations_stream(attestations: DataFrame, store: VersionedStore, name: str, checkpoint: str) -> StreamingQuery:
    """Hourly count and amount of distinct decoded attestations per destination chain, by attestation time.

    No watermark drops data: late records update their hour, and the state
    holds one row per (chain, hour) plus one deduplication entry per uid.
    """
    valid = ingest_attestations(attestations).valid
    hourly = valid.groupBy("destination_chain", F.window(F.timestamp_seconds("time"), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("attestations"),
        F.sum("amount").cast(AMOUNT_TYPE).alias("amount_wei"),
        F.count(F.when(F.col("time_created") - F.col("time") > 3600, 1)).alias("late"),
    )
    rows = hourly.select("destination_chain", F.col("w.start").alias("hour_start"), "attestations", "amount_wei", "late")

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(store, name, batch, ["destination_chain", "hour_start"], batch_id)

    return _available_now(rows.writeStream.outputMode("update").foreachBatch(write), checkpoint).start()
