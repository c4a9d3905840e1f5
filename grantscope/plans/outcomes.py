"""Account for every raw row: the donation it became, or why it became none."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.operators import matching
from grantscope.operators.explorer import ALLOCATE_METHOD, FAILED_STATUS
from grantscope.plans.donations import DonationWorkload


def _copies(raw: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """For each chain, the rows beyond the first of each key."""
    repeated = raw.groupBy(*keys).agg(F.min("chain_id").alias("chain"), (F.count(F.lit(1)) - 1).alias("n")).where(F.col("n") > 0)
    return repeated.select("chain", F.lit("copy").alias("outcome"), "n")


def _singly(rows: DataFrame, chain: str, outcome: Column) -> DataFrame:
    return rows.select(F.col(chain).alias("chain"), outcome.alias("outcome"), F.lit(1).cast("bigint").alias("n"))


def attestation_outcomes(w: DonationWorkload) -> DataFrame:
    """An outcome for each distinct attestation, and its copies."""
    matched = w.fill_matches.select("uid", "destination_chain", "matched").distinct()  # several deposits may match one
    return reduce(DataFrame.unionByName, [
        _copies(w.raw.attestations, [F.col("uid")]),
        _singly(w.attestations.quarantine, "destination_chain", F.lit("undecodable")),
        _singly(matching.drop_eligible(w.attestations.valid, w.raw.grant_rounds, "destination_chain"), "destination_chain", F.lit("ineligible")),
        _singly(matched, "destination_chain", F.when(F.col("matched"), "donation").otherwise("no_deposit")),
    ])


def deposit_outcomes(w: DonationWorkload) -> DataFrame:
    """An outcome for each distinct transaction of the wrapper contracts, and its copies."""
    rounds = matching.eligible_rounds(w.raw.grant_rounds, "destination_chain").withColumn("open", F.lit(True))
    attested = w.attestations.valid.where(F.col("tx_hash").isNotNull()).join(rounds, ["destination_chain", "round_id"], "left")
    fills = attested.groupBy(F.col("tx_hash").alias("fill")).agg(F.count("open").alias("donations"))
    # Deposits without a fill get a key of their own, so they spread over the shuffle partitions.
    deposits = w.corrected_deposits.withColumn("fill", F.coalesce("fill_tx_hash", F.concat(F.lit("none "), F.col("tx_hash")))).join(fills, "fill", "left")
    fate = F.when(F.col("donations").isNull(), "no_attestation").when(F.col("donations") == 0, "ineligible").otherwise("donation")
    raw, key = w.raw.wrapper_txs, [F.col("chain_id").alias("origin_chain"), F.lower("txhash").alias("tx_hash")]
    others = raw.select(*key).distinct().join(w.deposits, ["origin_chain", "tx_hash"], "left_anti")
    return reduce(DataFrame.unionByName, [_copies(raw, key), _singly(deposits, "origin_chain", fate), _singly(others, "origin_chain", F.lit("other_method"))])


def call_outcomes(w: DonationWorkload) -> DataFrame:
    """An outcome for each distinct pool transaction, and its copies."""
    raw, key = w.raw.pool_calls, [F.col("chain_id").alias("origin_chain"), F.lower("txhash").alias("tx_hash")]
    gives = F.col("method").eqNullSafe(ALLOCATE_METHOD)
    each = raw.groupBy(*key).agg(F.bool_or(gives).alias("gives"), F.bool_or(gives & ~F.col("status").eqNullSafe(FAILED_STATUS)).alias("succeeds"))
    rounds = matching.eligible_rounds(w.raw.grant_rounds, "origin_chain").withColumn("open", F.lit(True))
    traced = w.traced_calls.join(rounds, ["origin_chain", "round_id"], "left")
    fate = F.when(~F.col("has_log"), "no_log").when(~F.col("decode_ok"), "undecodable").when(F.col("open").isNull(), "ineligible").otherwise("donation")
    return reduce(DataFrame.unionByName, [
        _copies(raw, key),
        _singly(each.where(~F.col("succeeds")), "origin_chain", F.when(F.col("gives"), "failed").otherwise("other_method")),
        _singly(traced, "origin_chain", fate),
    ])


def raw_row_outcomes(w: DonationWorkload) -> DataFrame:
    """Raw rows per table, chain and outcome; each row counts once, under the first outcome that applies."""
    parts = {"attestations": attestation_outcomes(w), "wrapper_txs": deposit_outcomes(w), "pool_calls": call_outcomes(w)}
    rows = reduce(DataFrame.unionByName, [part.withColumn("source", F.lit(name)) for name, part in parts.items()])
    return rows.groupBy("source", F.col("chain").alias("chain_id"), "outcome").agg(F.sum("n").alias("rows"))
