"""Equal-width histograms with exact integer bin assignment."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.amounts import wei_to_eth

#: Amounts are divided in two halves of as many digits, since a quotient of the widest type loses digits.
HALF = Decimal(10**19)


def _divided(value: Column, by: int) -> Column:
    """``value`` divided by ``by`` and rounded down, exact for all that the type holds."""
    half = F.lit(HALF).cast("decimal(20,0)")
    high = ((value - value % half) / half).cast("decimal(20,0)")
    low = (high % by * half + value % half).cast("decimal(22,0)")
    down = lambda x: ((x - x % by) / by).cast("decimal(20,0)")
    return (down(high) * half + down(low)).cast("decimal(38,0)")


def bin_starts(low: Column, high: Column, bins: int) -> Column:
    """Smallest integer of each of ``bins`` equal parts of the range, and of what would follow the last."""
    span = high - low
    rest = span % bins
    whole = _divided(span, bins)
    start = lambda n: low + whole * n.cast("decimal(5,0)") + F.ceil(rest * n / bins).cast("decimal(10,0)")
    return F.transform(F.sequence(F.lit(0), F.lit(bins)), lambda n: start(n).cast("decimal(38,0)"))


def equal_width_histogram(
    df: DataFrame, keys: Sequence[str], value: str, bins: int = 60
) -> DataFrame:
    """``bins`` equal-width bins from each group's minimum to maximum of an integer ``value``.

    A value goes to ``floor((x - lo) * bins / (hi - lo))`` computed in exact
    integer arithmetic, the maximum to the last bin.  Empty bins appear with
    count 0.  When ``lo == hi`` there is one bin 0 holding every value.
    ``lower`` and ``upper`` are the bin edges converted from wei to ETH.
    The per-group bounds are one row per group and are joined back by key.
    """
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_x"))
    bounds = vals.groupBy(*keys).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    starts = bounds.withColumn("_starts", bin_starts(F.col("_lo"), F.col("_hi"), bins))
    span = F.col("_hi") - F.col("_lo")
    offset = F.col("_x") - F.col("_lo")
    # A double is within one bin of the right one; the exact starts tell which bin the value has reached.
    guess = F.floor(offset.cast("double") * F.lit(float(bins)) / span.cast("double")).cast("int")
    reached = lambda edge: F.coalesce(F.col("_x") >= F.get("_starts", edge), F.lit(False)).cast("int")
    exact = guess - 1 + F.when(guess > 0, reached(guess)).otherwise(1) + reached(guess + 1)
    bin_expr = F.when(span == 0, F.lit(0)).otherwise(F.least(exact, F.lit(bins - 1))).cast("int")
    counts = (
        vals.join(starts, keys)
        .withColumn("bin", bin_expr)
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    last = F.when(span == 0, F.lit(0)).otherwise(F.lit(bins - 1))
    lo_eth, span_eth = wei_to_eth(F.col("_lo")), wei_to_eth(span)
    edges = bounds.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(0), last)).alias("bin")).select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (lo_eth + F.col("bin") * span_eth / F.lit(float(bins))).alias("lower"),
        F.when(span == 0, wei_to_eth(F.col("_hi")))
        .otherwise(lo_eth + (F.col("bin") + 1) * span_eth / F.lit(float(bins)))
        .alias("upper"),
    )
    return edges.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )
