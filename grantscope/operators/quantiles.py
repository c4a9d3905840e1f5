"""Exact, interpolated group quantiles that stay balanced when one group is huge.

``F.median`` / ``percentile`` buffer every value of a group in one task, so a
donor holding a third of all rows would put a third of the data into one
aggregation buffer.  This operator finds the values at the needed ranks
without ever gathering a whole group:

1. Collapse repeated values: ``(keys, value) -> weight`` (map-side combined).
2. Give every distinct value a *slice*: a fine logarithmic bucket of its
   magnitude.  Slices are ordered like values, need no data pass to define,
   and split a hot group into thousands of pieces.
3. Count weight per ``(keys, slice)``; a running sum over the slices of each
   group (at most the number of possible slices per group, a fixed bound)
   gives each slice its first rank.
4. Cut the slices that hold a wanted rank into even parts, and do the same
   with those, so that a hot group of nearly equal values is split as well.
5. Rank the values inside the parts that hold a wanted rank, and pick them.

The result is the same as an exact sort: quantile ``q`` of ``n`` values is
``v[lo] + (v[hi] - v[lo]) * frac`` with ``pos = q * (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices per decade of magnitude: values within a factor of 10^(1/SLICES_PER_DECADE) share a slice.
SLICES_PER_DECADE = 10_000
PARTS_PER_SLICE = 4096
_SIGN_OFFSET = 10_000_000


def magnitude_slice(value: Column, per_decade: int = SLICES_PER_DECADE) -> Column:
    """A ``bigint`` that never decreases as ``value`` grows: negative, zero and positive values in order."""
    x = value.cast("double")
    level = F.floor(F.log10(F.abs(x)) * F.lit(per_decade))
    return (
        F.when(x > 0, F.lit(_SIGN_OFFSET) + level)
        .when(x < 0, -(F.lit(_SIGN_OFFSET) + level))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def _rank_columns(probs: Sequence[float]) -> dict[str, Column]:
    n1 = F.col("_n") - F.lit(1)
    cols = {}
    for i, q in enumerate(probs):
        pos = n1.cast("double") * F.lit(float(q))
        cols[f"_lo{i}"] = F.floor(pos).cast("bigint")
        cols[f"_hi{i}"] = F.ceil(pos).cast("bigint")
    return cols


def _with_start(slices: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """Add the rank at which each slice of weight ``_m`` begins and ends, from ``_base`` on."""
    running = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = slices.withColumn("_end", F.col("_base") + F.sum("_m").over(running))
    return ended.withColumn("_start", F.col("_end") - F.col("_m"))


def _holds_any(ranks: Sequence[str]) -> Column:
    return reduce(or_, [(F.col(c) >= F.col("_start")) & (F.col(c) < F.col("_end")) for c in ranks])


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    per_decade: int = SLICES_PER_DECADE,
    weight: str | None = None,
) -> DataFrame:
    """Exact interpolated quantiles of non-null ``value`` per group; a row counts ``weight`` times, or once.

    Returns ``keys``, ``n`` (non-null values) and one double column per
    probability, named by ``names`` (default ``q<i>``).  Groups without
    non-null values are absent.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    weighted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).alias("_v"))
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_w"))
        .withColumn("_s", magnitude_slice(F.col("_v"), per_decade))
    )
    slices = weighted.groupBy(*keys, "_s").agg(F.sum("_w").alias("_m"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    total = F.sum("_m").over(Window.partitionBy(*keys))
    ranked = _with_start(slices.withColumns({"_n": total, "_base": F.lit(0)}), keys, "_s").withColumns(_rank_columns(probs))
    rank_cols = [c for i in range(len(probs)) for c in (f"_lo{i}", f"_hi{i}")]
    targets = ranked.where(_holds_any(rank_cols)).select(*keys, "_s", F.col("_start").alias("_base"), "_n", "_min", "_max", *rank_cols)

    # Nearly equal values all lie in one slice, so the wanted ones are cut again, evenly from their least to greatest value.
    place = (F.col("_v") - F.col("_min")).cast("double") / (F.col("_max") - F.col("_min")).cast("double")
    part = F.when(F.col("_max") > F.col("_min"), F.floor(place * F.lit(PARTS_PER_SLICE))).otherwise(0).cast("bigint")
    inner = [*keys, "_s"]
    near = weighted.join(targets, inner).withColumn("_t", part)
    carried = ["_base", "_n", *rank_cols]
    parts = near.groupBy(*inner, "_t").agg(F.sum("_w").alias("_m"), *[F.max(c).alias(c) for c in carried])
    chosen = _with_start(parts, inner, "_t").where(_holds_any(rank_cols)).select(*inner, "_t", "_start")

    # Rank values inside the wanted parts only; each window partition is one part.
    picked = near.join(chosen, [*inner, "_t"])
    in_part = Window.partitionBy(*inner, "_t").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = picked.withColumn("_upto", F.col("_start") + F.sum("_w").over(in_part))
    picked = picked.withColumn("_from", F.col("_upto") - F.col("_w"))
    holds = {c: F.when((F.col(c) >= F.col("_from")) & (F.col(c) < F.col("_upto")), F.col("_v")) for c in rank_cols}
    values = picked.select(*keys, "_n", *[expr.alias(c) for c, expr in holds.items()])
    agg = values.groupBy(*keys).agg(
        F.max("_n").alias("n"), *[F.max(c).cast("double").alias(c) for c in rank_cols]
    )
    out = []
    for i, (q, name) in enumerate(zip(probs, names)):
        pos = (F.col("n") - F.lit(1)).cast("double") * F.lit(float(q))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append((lo + (hi - lo) * frac).alias(name))
    return agg.select(*keys, "n", *out)


def group_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median", weight: str | None = None) -> DataFrame:
    """Exact median (mean of the two middle values for even counts) of ``value`` per group."""
    return group_quantiles(df, keys, value, [0.5], [name], weight=weight).drop("n")
