"""What donating costs in network fees, and how long the bridge takes to deliver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.amounts import eth_text_to_wei, wei_text_to_wei, wei_to_eth
from grantscope.operators.quantiles import group_median
from grantscope.plans.donations import CROSS_CHAIN, SAME_CHAIN

PAYMENT = ["origin_chain", "tx_hash_origin"]


def _per_payment(transactions: DataFrame, value: Column, name: str) -> DataFrame:
    """``value`` of each transaction, whose re-exported copies may lack it."""
    return transactions.groupBy(F.col("chain_id").alias("origin_chain"), F.lower("txhash").alias("tx_hash_origin")).agg(F.max(value).alias(name))


def donation_fee_costs(combined: DataFrame, wrapper_txs: DataFrame, pool_calls: DataFrame) -> DataFrame:
    """Fees per route and origin chain against what was given; a transaction behind several donations has one fee."""
    in_eth = eth_text_to_wei(F.col("txn_fee_eth"))
    either = F.when(F.col("txn_fee_eth").isNotNull(), in_eth).otherwise(wei_text_to_wei(F.col("txn_fee_wei")))
    fees = _per_payment(wrapper_txs, either, "fee").withColumn("route", F.lit(CROSS_CHAIN))
    fees = fees.unionByName(_per_payment(pool_calls, in_eth, "fee").withColumn("route", F.lit(SAME_CHAIN)))
    keys = ["route", "origin_chain"]
    given = combined.where(F.col("tx_hash_origin").isNotNull()).groupBy("route", *PAYMENT).agg(F.sum("amount").alias("given"))
    payments = given.join(fees, ["route", *PAYMENT], "left")
    totals = payments.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count("fee").alias("priced"),
        wei_to_eth(F.sum("fee")).alias("total_fee_eth"),
        wei_to_eth(F.sum(F.when(F.col("fee").isNotNull(), F.col("given")))).alias("donated_eth"),
    )
    middle = group_median(payments, keys, "fee", "median_fee")
    percent = F.try_divide(F.lit(100.0) * F.col("total_fee_eth"), F.col("donated_eth"))
    return totals.join(middle, keys, "left").select(
        *keys, "payments", "priced", "total_fee_eth", wei_to_eth(F.col("median_fee")).alias("median_fee_eth"), "donated_eth", percent.alias("fee_percent")
    )


def bridge_delivery_times(fill_matches: DataFrame, wrapper_txs: DataFrame) -> DataFrame:
    """Seconds from deposit to attestation for each pair of chains: the middle, 95% and longest delay.

    Equal delays are counted first, so what is ordered per pair of chains grows with the time covered, not with
    the donations.
    """
    pair = ["origin_chain", "destination_chain"]
    paid = _per_payment(wrapper_txs, F.col("unix_timestamp"), "paid_at")
    delays = fill_matches.where("matched").join(paid, PAYMENT, "left").groupBy(*pair, (F.col("time") - F.col("paid_at")).alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    rising = Window.partitionBy(*pair).orderBy(F.col("delay").asc_nulls_last())
    timed = F.sum(F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)).over(Window.partitionBy(*pair))
    ranked = delays.withColumns({"upto": F.sum("n").over(rising.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "timed": timed})
    upto, timed = F.col("upto"), F.col("timed")
    least = lambda reached: F.min(F.when(reached, F.col("delay")))
    return ranked.groupBy(*pair).agg(
        F.sum("n").alias("donations"),
        F.max("timed").alias("timed"),
        ((least(2 * upto >= timed) + least(2 * upto > timed)) / 2).alias("median_seconds"),
        least(100 * upto >= 95 * timed).alias("p95_seconds"),
        F.max("delay").alias("longest_seconds"),
    )
