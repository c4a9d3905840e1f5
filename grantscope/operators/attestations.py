"""Decode attestation payloads and ingest attestation records.

A payload is ``0x`` plus six ABI words: donor, grantee (``recipient_id``),
round id, token, amount and origin address.  Decoding is a single projection of
built-in string and decimal expressions, so it runs inside whole-stage codegen
and needs no shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.hexwords import (
    hex_word,
    is_hex_text,
    word_has_address_padding,
    word_to_address,
    word_to_amount,
    word_to_long,
)

PAYLOAD_WORDS = 6
ADDRESS_WORDS = (0, 1, 3, 5)
DECODED_FIELDS = ["donor", "recipient_id", "round_id", "token", "amount", "origin_address"]


def _decoded(data: Column) -> Column:
    """Decoded fields of a payload and the first failing check, in the order null, format, padding, overflow, as one struct.

    The fields are null whenever the check is set.  Steps are bound with ``transform`` over arrays of one element, so
    each is worked out once per payload and the generated code stays small enough to be compiled.
    """

    def check(word: list[Column], round_id: Column, amount: Column) -> Column:
        padded = reduce(and_, [word_has_address_padding(word[i]) for i in ADDRESS_WORDS])
        return (
            F.when(data.isNull(), F.lit("null"))
            .when(~is_hex_text(data, digits=64 * PAYLOAD_WORDS), F.lit("format"))
            .when(~padded, F.lit("padding"))
            .when(round_id.isNull() | amount.isNull(), F.lit("overflow"))
        )

    def fields(text: Column) -> Column:
        words = [hex_word(text, i) for i in range(PAYLOAD_WORDS)]
        round_id, amount = word_to_long(words[2]), word_to_amount(words[4])
        values = [word_to_address(words[0]), word_to_address(words[1]), round_id, word_to_address(words[3]), amount, word_to_address(words[5])]
        return F.struct(check(words, round_id, amount).alias("decode_error"), *[x.alias(name) for name, x in zip(DECODED_FIELDS, values)])

    return F.get(F.transform(F.array(F.lower(data)), fields), F.lit(0))


def with_decoded_payload(df: DataFrame, data_col: str = "data") -> DataFrame:
    """Append the six decoded fields and ``decode_error``; fields are null whenever the error is set."""
    staged = df.withColumn("_decoded", _decoded(F.col(data_col)))
    ok = F.col("_decoded.decode_error").isNull()
    return staged.select(
        *df.columns,
        F.col("_decoded.decode_error").alias("decode_error"),
        *[F.when(ok, F.col(f"_decoded.{name}")).alias(name) for name in DECODED_FIELDS],
    )


def decode_attestation_payloads(attestations: DataFrame) -> DataFrame:
    """One row per attestation row (repeats included) with its decoded fields or the reason it failed."""
    decoded = with_decoded_payload(attestations.select("uid", "chain_id", "data"))
    return decoded.select("uid", "chain_id", *DECODED_FIELDS, "decode_error")


class IngestedAttestations(NamedTuple):
    valid: DataFrame
    quarantine: DataFrame


def distinct_attestations(attestations: DataFrame) -> DataFrame:
    """One row per ``uid``: re-exported copies share a ``uid`` and are identical."""
    return attestations.dropDuplicates(["uid"])


def ingest_attestations(attestations: DataFrame) -> IngestedAttestations:
    """Drop re-exported copies, decode payloads, and split valid rows from a quarantine with reasons."""
    return split_decoded(with_decoded_payload(distinct_attestations(attestations)))


def split_decoded(decoded: DataFrame) -> IngestedAttestations:
    """Valid rows and the quarantine of distinct attestations with their decoded payload.

    Addresses and hashes are lower-cased so that case never splits a donor or blocks a join.
    """
    valid = decoded.where(F.col("decode_error").isNull()).select(
        "uid",
        F.col("chain_id").alias("destination_chain"),
        F.lower("attester").alias("attester"),
        F.lower("recipient").alias("attestation_recipient"),
        F.lower("txid").alias("tx_hash"),
        "data",
        *DECODED_FIELDS,
        "time",
        "time_created",
    )
    quarantine = decoded.where(F.col("decode_error").isNotNull()).select(
        "uid",
        F.col("chain_id").alias("destination_chain"),
        F.lower("txid").alias("tx_hash"),
        "data",
        "decode_error",
    )
    return IngestedAttestations(valid, quarantine)
