"""Top-k and preview rows per scope without sorting a whole scope in one task.

Rows are numbered per scope and filtered by rank.  Spark then keeps only each
partition's own k best rows of a scope before the shuffle, and reads the input
once for all scopes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows_per_scope(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    scope_col: str = "scope",
) -> DataFrame:
    """The first ``k`` rows of every scope under ``order``, numbered 1..k in ``rank_name``."""
    numbered = df.withColumn(rank_name, F.row_number().over(Window.partitionBy(scope_col).orderBy(*order)))
    return numbered.where(F.col(rank_name) <= k)
