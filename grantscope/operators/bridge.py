"""Bridge answers: flatten stored lookups, attach them to deposits, apply corrections.

The stored answers replace one live lookup per deposit.  A key can hold
retries, so the current answer is chosen with a grouped ``max`` over a struct
led by ``fetched_at``: a partial aggregation that never sorts a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK_STATUS = 200
DEPOSIT_KEY = ["origin_chain", "tx_hash"]
BRIDGE_FIELDS = ["bridge_status", "message", "fill_tx_hash", "destination_chain"]

# Fields read from a stored answer body; the extra column flags bodies that are not valid JSON.
_BODY_SCHEMA = (
    "status string, message string, destinationChainId string, "
    "fillTxs array<struct<hash:string>>, _corrupt_body string"
)
_BODY_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_body"}


def parse_bridge_body(body):
    """Parse an answer body; the result's ``_corrupt_body`` is set when the text is not a JSON object."""
    return F.from_json(body, _BODY_SCHEMA, _BODY_OPTIONS)


def latest_bridge_answers(responses: DataFrame) -> DataFrame:
    """One current answer row per (origin_chain, tx_hash).

    The answer is the latest-fetched row with HTTP 200 and a valid JSON body;
    ``last_http_status`` is the status of the latest row of any kind.
    """
    parsed = responses.select(
        "origin_chain",
        F.lower("tx_hash").alias("tx_hash"),
        "http_status",
        "fetched_at",
        parse_bridge_body(F.col("body")).alias("j"),
    )
    usable = (
        (F.col("http_status") == F.lit(OK_STATUS))
        & F.col("j").isNotNull()
        & F.col("j._corrupt_body").isNull()
    )
    fills = F.col("j.fillTxs")
    answer = F.struct(
        F.col("fetched_at"),
        F.col("j.status").alias("bridge_status"),
        F.col("j.message").alias("message"),
        F.col("j.destinationChainId").try_cast("bigint").alias("destination_chain"),
        F.lower(F.get(fills, 0).getField("hash")).alias("fill_tx_hash"),
        F.coalesce(F.size(fills), F.lit(0)).alias("fill_count"),
    )
    latest = parsed.groupBy(*DEPOSIT_KEY).agg(
        F.max(F.struct("fetched_at", "http_status")).alias("_last"),
        F.max(F.when(usable, answer)).alias("_answer"),
    )
    return latest.select(
        *DEPOSIT_KEY,
        F.col("_answer").isNotNull().alias("answered"),
        F.col("_last.http_status").alias("last_http_status"),
        F.col("_answer.bridge_status").alias("bridge_status"),
        F.col("_answer.message").alias("message"),
        F.col("_answer.destination_chain").alias("destination_chain"),
        F.col("_answer.fill_tx_hash").alias("fill_tx_hash"),
        F.col("_answer.fill_count").cast("int").alias("fill_count"),
    )


def enrich_deposits(deposits: DataFrame, answers: DataFrame) -> DataFrame:
    """Left-join each deposit to its current answer; deposits without one keep nulls."""
    current = answers.where(F.col("answered")).select(*DEPOSIT_KEY, *BRIDGE_FIELDS)
    return deposits.join(current, DEPOSIT_KEY, "left")


def correction_keys(corrections: DataFrame) -> DataFrame:
    """Corrections keyed like deposits, one row per key, with replacement values and a hit flag."""
    keyed = corrections.select(
        "origin_chain",
        F.lower("tx_hash").alias("tx_hash"),
        F.col("bridge_status").alias("_new_bridge_status"),
        F.col("message").alias("_new_message"),
        F.lower("fill_tx_hash").alias("_new_fill_tx_hash"),
        F.col("destination_chain").alias("_new_destination_chain"),
        F.lit(True).alias("_corrected"),
    )
    return keyed.dropDuplicates(DEPOSIT_KEY)


def apply_bridge_corrections(enriched: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite the four bridge fields of matching deposits, nulls included; never insert rows."""
    joined = enriched.join(correction_keys(corrections), DEPOSIT_KEY, "left")
    hit = F.coalesce(F.col("_corrected"), F.lit(False))
    replaced = {
        name: F.when(hit, F.col(f"_new_{name}")).otherwise(F.col(name)) for name in BRIDGE_FIELDS
    }
    out = joined.withColumns(replaced).withColumn("corrected", hit)
    return out.drop(*[c for c in out.columns if c.startswith("_new_")], "_corrected")
