"""Audits that explain why donations are missing, doubled or changed.

They read the same intermediate tables as the donation build, so every
figure reconciles with the donation tables themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators import matching
from grantscope.operators.bridge import BRIDGE_FIELDS, DEPOSIT_KEY, correction_keys
from grantscope.plans.donations import CROSS_CHAIN, SAME_CHAIN


def unmatched_attestations(fill_matches: DataFrame) -> DataFrame:
    """Eligible attestations with no deposit whose corrected fill is their transaction."""
    reason = F.when(F.col("tx_hash").isNull(), F.lit("no_txid")).otherwise(F.lit("no_fill_match"))
    return fill_matches.where(~F.col("matched")).select(
        "uid", "destination_chain", "tx_hash", "donor", "round_id", "amount", reason.alias("reason")
    )


def unmatched_deposits(corrected: DataFrame, attestations: DataFrame) -> DataFrame:
    """Corrected deposits whose fill is null or named by no decoded attestation (any round).

    Deposits without a fill join on a key of their own that no attestation has, so they spread over the
    shuffle partitions.
    """
    cols = ["origin_chain", "tx_hash", "from_address", "bridge_status", "fill_tx_hash", "destination_chain", "tx_status", "corrected"]
    claimed = attestations.where(F.col("tx_hash").isNotNull()).select(F.col("tx_hash").alias("_claimed")).distinct()
    key = F.coalesce("fill_tx_hash", F.concat(F.lit("none "), F.col("tx_hash")))
    return corrected.withColumn("_claimed", key).join(claimed, "_claimed", "left_anti").select(cols)


def bridge_answer_quality(deposits: DataFrame, answers: DataFrame, corrections: DataFrame) -> DataFrame:
    """Deposits per origin chain and bridge outcome, with how many carry a correction."""
    keyed = correction_keys(corrections).select(*DEPOSIT_KEY, "_corrected")
    joined = (
        deposits.select(*DEPOSIT_KEY)
        .join(answers.withColumn("_stored", F.lit(True)), DEPOSIT_KEY, "left")
        .join(keyed, DEPOSIT_KEY, "left")
    )
    outcome = (
        F.when(F.col("_stored").isNull(), F.lit("no_answer"))
        .when(~F.col("answered"), F.concat(F.lit("error_"), F.col("last_http_status").cast("string")))
        .when(F.col("fill_tx_hash").isNull(), F.lit("no_fill"))
        .when(F.col("fill_count") > 1, F.lit("multi_fill"))
        .otherwise(F.lit("filled"))
    )
    return joined.groupBy("origin_chain", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("deposits"),
        F.count(F.col("_corrected")).alias("corrected"),
    )


def decode_error_report(decoded_attestations: DataFrame, traced_calls: DataFrame) -> DataFrame:
    """Undecodable attestation payloads and allocation calls per source, chain and reason."""
    att = (
        decoded_attestations.where(F.col("decode_error").isNotNull())
        .groupBy(F.col("chain_id"), F.col("decode_error").alias("reason"))
        .agg(F.count_distinct("uid").alias("rows"), F.min("uid").alias("first_id"))
        .withColumn("source", F.lit("attestation"))
    )
    reasons = F.array(
        F.when(F.col("has_log") & ~F.col("decode_ok"), F.lit("log_data")),
        F.when(F.col("round_id").isNull(), F.lit("calldata")),
    )
    calls = (
        traced_calls.select(
            F.col("origin_chain").alias("chain_id"), "tx_hash", F.explode(reasons).alias("reason")
        )
        .where(F.col("reason").isNotNull())
        .groupBy("chain_id", "reason")
        .agg(F.count_distinct("tx_hash").alias("rows"), F.min("tx_hash").alias("first_id"))
        .withColumn("source", F.lit("allocation"))
    )
    cols = ["source", "chain_id", "reason", "rows", "first_id"]
    return att.select(cols).unionByName(calls.select(cols))


def duplicate_fill_hashes(corrected: DataFrame) -> DataFrame:
    """Fill hashes claimed by two or more corrected deposits, with the claiming hashes and chains."""
    claims = corrected.where(F.col("fill_tx_hash").isNotNull()).groupBy("fill_tx_hash").agg(
        F.count(F.lit(1)).alias("deposits"),
        F.sort_array(F.collect_list("tx_hash")).alias("deposit_hashes"),
        F.sort_array(F.collect_set("origin_chain")).alias("origin_chains"),
    )
    return claims.where(F.col("deposits") >= 2)


def correction_audit(enriched: DataFrame, corrections: DataFrame) -> DataFrame:
    """Each correction: whether a deposit took it and whether it changed any bridge field."""
    keyed = correction_keys(corrections)
    old = enriched.select(*DEPOSIT_KEY, *[F.col(c).alias(f"_old_{c}") for c in BRIDGE_FIELDS], F.lit(True).alias("_applied"))
    joined = keyed.join(old, DEPOSIT_KEY, "left")
    applied = F.coalesce(F.col("_applied"), F.lit(False))
    differs = F.lit(False)
    for c in BRIDGE_FIELDS:
        differs = differs | ~F.col(f"_new_{c}").eqNullSafe(F.col(f"_old_{c}"))
    return joined.select(
        *DEPOSIT_KEY,
        applied.alias("applied"),
        F.col("_old_bridge_status").alias("old_bridge_status"),
        F.col("_old_fill_tx_hash").alias("old_fill_tx_hash"),
        F.col("_new_fill_tx_hash").alias("new_fill_tx_hash"),
        (applied & differs).alias("changed"),
    )


def address_spelling_variants(attestations: DataFrame, wrapper_txs: DataFrame, pool_calls: DataFrame) -> DataFrame:
    """Addresses written in more than one letter case across the raw inputs."""
    values = (
        attestations.select(F.explode(F.array("attester", "recipient")).alias("a"))
        .unionByName(wrapper_txs.select(F.explode(F.array("from_address", "to_address")).alias("a")))
        .unionByName(pool_calls.select(F.col("from_address").alias("a")))
        .where(F.col("a").isNotNull())
    )
    agg = values.groupBy(F.lower("a").alias("address")).agg(
        F.count_distinct("a").alias("spellings"), F.count(F.lit(1)).alias("occurrences")
    )
    return agg.where(F.col("spellings") >= 2)


def ineligible_round_counts(attestations: DataFrame, traced_calls: DataFrame, grant_rounds: DataFrame) -> DataFrame:
    """Decoded donations dropped because their (chain, round) pair is not eligible."""
    cross = matching.drop_eligible(attestations, grant_rounds, "destination_chain").select(
        F.lit(CROSS_CHAIN).alias("route"), F.col("destination_chain").alias("chain_id"), "round_id", "amount"
    )
    decoded_calls = traced_calls.where(F.col("has_log") & F.col("decode_ok"))
    same = matching.drop_eligible(decoded_calls, grant_rounds, "origin_chain").select(
        F.lit(SAME_CHAIN).alias("route"), F.col("origin_chain").alias("chain_id"), "round_id", "amount"
    )
    return (
        cross.unionByName(same)
        .groupBy("route", "chain_id", "round_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(38,0)").alias("amount_wei"))
    )


def call_fetch_gaps(traced_calls: DataFrame) -> DataFrame:
    """Successful Allocate calls whose stored input, receipt or allocation log is missing or not final."""
    gap = (
        F.when(F.col("input").isNull(), F.lit("no_input"))
        .when(~F.col("has_receipt"), F.lit("no_receipt"))
        .when(F.col("receipt_status").isNull(), F.lit("pending_receipt"))
        .when(F.col("receipt_status") == 0, F.lit("failed_receipt"))
        .when(~F.col("has_log"), F.lit("no_log"))
    )
    return traced_calls.select("origin_chain", "tx_hash", gap.alias("gap")).where(F.col("gap").isNotNull())
