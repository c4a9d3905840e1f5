"""Approximate aggregates that stay cheap on very large tables.

All are mergeable per-partition summaries, so a hot group is combined from
partial results instead of being gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Theta sketches keep every hash below 2^LG_NOM_ENTRIES distinct values, so small counts are exact;
# beyond that the relative standard error is about 1/sqrt(2^LG_NOM_ENTRIES) (0.8% here).
LG_NOM_ENTRIES = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Estimated distinct non-null values of each column per group, from theta sketches."""
    aggs = [
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(src), LG_NOM_ENTRIES)).cast("bigint").alias(name)
        for name, src in columns.items()
    ]
    return df.groupBy(*keys).agg(*aggs)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Per group: exact count and approximate quantiles that are actual values of the group."""
    q = F.percentile_approx(F.col(value), list(probs), QUANTILE_ACCURACY)
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), q.alias("_q"))
    return agg.select(*keys, "count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, min_share: float, tracked: int = 10_000) -> DataFrame:
    """Non-null values of ``key`` whose estimated count is at least ``min_share`` of all rows.

    One pass keeps up to ``tracked`` values per partial result; an estimate is off by a few rows in ``tracked``.
    """
    most = int(1 / min_share) + 1
    top = df.agg(F.expr(f"approx_top_k({key}, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    found = top.select("total", F.explode("top").alias("found")).where(F.col("found.item").isNotNull())
    return found.where(F.col("found.count") >= F.lit(min_share) * F.col("total")).select(
        F.col("found.item").alias(key), F.col("found.count").alias("estimated_count")
    )
