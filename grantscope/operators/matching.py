"""Round eligibility and fill matching for cross-chain donations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def eligible_rounds(grant_rounds: DataFrame, chain_col: str) -> DataFrame:
    """Distinct eligible (chain, round) pairs named for the caller's chain column."""
    return grant_rounds.select(F.col("chain_id").alias(chain_col), "round_id").distinct()


def filter_eligible(df: DataFrame, grant_rounds: DataFrame, chain_col: str) -> DataFrame:
    """Keep rows whose (chain, round) pair is eligible; a semi join never adds or repeats rows.

    The rounds table is a fixed dimension; Spark broadcasts it from its size
    statistics, so the fact side is not shuffled.
    """
    return df.join(eligible_rounds(grant_rounds, chain_col), [chain_col, "round_id"], "left_semi")


def drop_eligible(df: DataFrame, grant_rounds: DataFrame, chain_col: str) -> DataFrame:
    """Rows whose (chain, round) pair is not eligible, null rounds included."""
    return df.join(eligible_rounds(grant_rounds, chain_col), [chain_col, "round_id"], "left_anti")


DEPOSIT_SIDE = {
    "origin_chain": "origin_chain",
    "tx_hash": "tx_hash_origin",
    "from_address": "from_address",
    "to_address": "to_address",
    "message": "message",
    "fill_tx_hash": "fill_tx_hash",
    "bridge_status": "bridge_status",
    "corrected": "corrected",
}


def match_fills(attestations: DataFrame, deposits: DataFrame) -> DataFrame:
    """Pair each attestation with every deposit whose bridge fill is its transaction.

    An attestation with k matching deposits gives k rows; with none, one row
    with null deposit columns and ``matched`` false.  Null hashes never match.
    Attestations without a hash skip the join entirely, so a null key cannot
    pile up in one shuffle partition.
    """
    right = deposits.where(F.col("fill_tx_hash").isNotNull()).select(
        F.col("fill_tx_hash").alias("_fill"),
        *[F.col(src).alias(dst) for src, dst in DEPOSIT_SIDE.items()],
        F.lit(True).alias("matched"),
    )
    keyed = attestations.where(F.col("tx_hash").isNotNull())
    joined = keyed.join(right, keyed["tx_hash"] == right["_fill"], "left").drop("_fill")
    joined = joined.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))
    unkeyed = attestations.where(F.col("tx_hash").isNull())
    types = dict(right.dtypes)
    padding = [F.lit(None).cast(types[dst]).alias(dst) for dst in DEPOSIT_SIDE.values()]
    unkeyed = unkeyed.select("*", *padding, F.lit(False).alias("matched"))
    return joined.unionByName(unkeyed)
