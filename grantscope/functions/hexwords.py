"""Decode ABI-encoded hex payloads with built-in column expressions.

An ABI word is 32 bytes, written as 64 hex digits, big-endian.  An address is
the low 20 bytes of its word (the last 40 digits).  Unsigned 256-bit integers
do not fit any Spark number, so integers are decoded into ``decimal(38,0)``
(exact up to 10^38 - 1) or ``bigint``, and anything larger yields null.

The word helpers expect lower-case hex text; :func:`is_hex_text` judges the text as it came.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_DIGITS = 64
ADDRESS_DIGITS = 40
AMOUNT_TYPE = "decimal(38,0)"

_TWO_POW_64 = Decimal(2**64)
_ZEROS = "0" * WORD_DIGITS


def hex_word(payload: Column, index: int, start: int = 2) -> Column:
    """Zero-based 64-digit word ``index`` of ``payload``, whose words begin after ``start`` characters."""
    return F.substring(payload, start + 1 + WORD_DIGITS * index, WORD_DIGITS)


def is_hex_text(payload: Column, digits: int | None = None, min_digits: int | None = None) -> Column:
    """True when ``payload`` is ``0x`` and hex digits of either case, and no more; optionally an exact or minimum count."""
    if digits is not None:
        pattern = rf"\A0x[0-9a-fA-F]{{{digits}}}\z"
    elif min_digits is not None:
        pattern = rf"\A0x[0-9a-fA-F]{{{min_digits},}}\z"
    else:
        pattern = r"\A0x[0-9a-fA-F]*\z"
    return payload.rlike(pattern)


def word_has_address_padding(word: Column) -> Column:
    """An address word must start with 24 zero digits (12 zero bytes)."""
    return word.startswith(_ZEROS[:24])


def word_to_address(word: Column) -> Column:
    """``0x`` plus the last 40 digits of a word."""
    return F.concat(F.lit("0x"), F.substring(word, WORD_DIGITS - ADDRESS_DIGITS + 1, ADDRESS_DIGITS))


def word_fits_long(word: Column) -> Column:
    """True when the unsigned word is at most 2^63 - 1."""
    return (F.substring(word, 1, 48) == _ZEROS[:48]) & (F.substring(word, 49, 1) <= F.lit("7"))


def word_to_long(word: Column) -> Column:
    """The word as ``bigint``; null when it exceeds the signed 64-bit range."""
    return F.when(word_fits_long(word), F.conv(F.substring(word, 49, 16), 16, 10).cast("bigint"))


def word_to_amount(word: Column) -> Column:
    """The word as an exact ``decimal(38,0)``; null at 10^38 or above.

    The top 32 digits must be zero.  The remaining 128 bits are split into two
    64-bit halves, each exact in ``decimal(20,0)``, and recombined with
    overflow-checked decimal arithmetic.
    """
    high = F.conv(F.substring(word, 33, 16), 16, 10).cast("decimal(20,0)")
    low = F.conv(F.substring(word, 49, 16), 16, 10).cast("decimal(20,0)")
    combined = F.try_add(F.try_multiply(high, F.lit(_TWO_POW_64)), low).cast(AMOUNT_TYPE)
    return F.when(F.substring(word, 1, 32) == _ZEROS[:32], combined)
