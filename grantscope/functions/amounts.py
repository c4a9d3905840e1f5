"""Amount parsing and unit conversion.

Amounts stay exact integers of wei (``decimal(38,0)``) through every join and
sum; conversion to ETH as a double happens only on final aggregates, where a
double is what reports show.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_DIGITS = 18
WEI_PER_ETH = 10**WEI_DIGITS
AMOUNT_TYPE = "decimal(38,0)"
ETH_TEXT_TYPE = "decimal(38,18)"


def wei_to_eth(wei: Column) -> Column:
    """Wei (any numeric) to ETH as a double."""
    return wei.cast("double") / F.lit(float(WEI_PER_ETH))


def parse_eth_text(text: Column) -> Column:
    """Decimal text, plain or in scientific notation, as an exact ``decimal(38,18)``; null if unparseable."""
    return F.trim(text).try_cast(ETH_TEXT_TYPE)


def eth_text_to_wei(text: Column) -> Column:
    """ETH decimal text to an exact wei integer, rounded half-up to the nearest wei.

    The decimal point is shifted in the text, so every amount that fits the result type is exact.
    """
    number = F.trim(text)
    exponent = F.coalesce(F.regexp_extract(number, r"[eE]([+-]?[0-9]+)\z", 1).try_cast("int"), F.lit(0))
    shifted = F.concat(F.regexp_replace(number, r"[eE][+-]?[0-9]+\z", ""), F.lit("E"), (exponent + WEI_DIGITS).cast("string"))
    return shifted.try_cast(AMOUNT_TYPE)


def wei_text_to_wei(text: Column) -> Column:
    """Wei text such as ``3.40294E+14`` to a wei integer, rounded half-up to the nearest wei."""
    return F.trim(text).try_cast(AMOUNT_TYPE)
