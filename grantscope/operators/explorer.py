"""Typed tables from explorer exports: bridge deposits and pool allocations.

Explorer exports repeat rows and mix two layouts.  Both are read by column
name; hashes and addresses are lower-cased at ingest so one transaction or
address has one spelling everywhere downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.amounts import eth_text_to_wei, parse_eth_text, wei_text_to_wei

# Method name of a bridge deposit, and the raw selector some exports show for the same call.
DEPOSIT_METHOD = "Call Deposit V3"
DEPOSIT_METHOD_ALIASES = {"0x6fde4731": DEPOSIT_METHOD}

# Method name of a donation through the funding pool, and the status of a reverted call.
ALLOCATE_METHOD = "Allocate"
FAILED_STATUS = "Error(0)"


def normalize_methods(df: DataFrame, aliases: dict[str, str], col: str = "method") -> DataFrame:
    """Replace whole method values found in ``aliases``; other values pass through."""
    expr = F.col(col)
    for raw, name in aliases.items():
        expr = F.when(F.col(col) == F.lit(raw), F.lit(name)).otherwise(expr)
    return df.withColumn(col, expr)


def ingest_deposits(
    wrapper_txs: DataFrame,
    method: str = DEPOSIT_METHOD,
    aliases: dict[str, str] | None = None,
) -> DataFrame:
    """One row per (origin_chain, tx_hash) of a bridge deposit call; reverted deposits stay.

    ``value_wei`` comes from ``value_in_eth`` in the long layout and from the
    scientific-notation ``value_wei`` in the short layout.
    """
    aliases = DEPOSIT_METHOD_ALIASES if aliases is None else aliases
    accepted = [method] + [raw for raw, name in aliases.items() if name == method]
    # Filter on the raw values first so the predicate reaches the Parquet scan.
    named = normalize_methods(wrapper_txs.where(F.col("method").isin(accepted)), aliases)
    typed = named.select(
        F.col("chain_id").alias("origin_chain"),
        F.lower("txhash").alias("tx_hash"),
        F.lower("from_address").alias("from_address"),
        F.lower("to_address").alias("to_address"),
        "method",
        F.coalesce(eth_text_to_wei(F.col("value_in_eth")), wei_text_to_wei(F.col("value_wei"))).alias("value_wei"),
        F.col("status").alias("tx_status"),
    )
    return typed.dropDuplicates(["origin_chain", "tx_hash"])


def ingest_allocations(
    pool_calls: DataFrame,
    method: str = ALLOCATE_METHOD,
    failed_status: str = FAILED_STATUS,
) -> DataFrame:
    """One row per (origin_chain, tx_hash) of a successful pool donation call.

    A blank or null status means success; only the failed status is dropped.
    """
    kept = pool_calls.where(
        (F.col("method") == F.lit(method)) & ~F.col("status").eqNullSafe(F.lit(failed_status))
    )
    typed = kept.select(
        F.col("chain_id").alias("origin_chain"),
        F.col("chain_id").alias("destination_chain"),
        F.lower("txhash").alias("tx_hash"),
        F.lower("from_address").alias("from_address"),
        "method",
        parse_eth_text(F.col("value_in_eth")).alias("value_in_eth"),
        F.when(F.col("status") == F.lit(""), F.lit(None).cast("string")).otherwise(F.col("status")).alias("tx_status"),
    )
    return typed.dropDuplicates(["origin_chain", "tx_hash"])
