"""Rounding and text labels for report columns.

Rounding is half-even (``bround``), applied before formatting so printed
digits agree with the rounded number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(value: Column, places: int) -> Column:
    """Round half-even and print with exactly ``places`` decimals, e.g. ``0.000514``; null stays null."""
    return F.when(value.isNotNull(), F.format_string(f"%.{places}f", F.bround(value, places)))


def percent_fixed(value: Column, places: int) -> Column:
    """Percentage with exactly ``places`` decimals and a percent sign, e.g. ``50.00%``."""
    return F.concat(fixed_decimals(value, places), F.lit("%"))


def percent_trimmed(value: Column, places: int = 2) -> Column:
    """Percentage rounded to ``places`` decimals with trailing zeros and dot removed, e.g. ``44.1%`` or ``50%``."""
    text = fixed_decimals(value, places)
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.concat(trimmed, F.lit("%"))


def share_of_total(measure: Column, total: Column) -> Column:
    """``100 * measure / total`` as a double; null when the total is zero or null."""
    return F.try_divide(measure.cast("double") * F.lit(100.0), total.cast("double"))
