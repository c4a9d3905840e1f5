"""Stored chain-node answers for pool calls: calldata, receipts and allocation events.

Calldata is ``0x``, a 4-byte selector (8 digits), then ABI words: the round id,
the offset and the length of a ``bytes`` argument, and its content.  The
allocation event's topic 0 is the event signature, topic 1 the padded grantee,
and its data words are amount, token, sender (the donor) and origin address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.hexwords import (
    hex_word,
    is_hex_text,
    word_to_address,
    word_to_amount,
    word_to_long,
)

# Topic 0 of the pool's allocation event.
ALLOCATION_TOPIC = "0xdc9d40760308557d1377c2fe7c984ace9eb02d23b60a5f6f26be62c52431bc38"

CALL_KEY = ["origin_chain", "tx_hash"]
SELECTOR_DIGITS = 8
EVENT_FIELDS = ["recipient_id", "amount", "token", "donor", "origin_address"]


def latest_call_inputs(call_inputs: DataFrame) -> DataFrame:
    """Latest-fetched input per (chain, lower-cased hash)."""
    latest = call_inputs.groupBy("chain_id", F.lower("tx_hash").alias("tx_hash")).agg(
        F.max(F.struct("fetched_at", "input")).alias("_latest")
    )
    return latest.select(
        F.col("chain_id").alias("origin_chain"),
        "tx_hash",
        F.col("_latest.input").alias("input"),
        F.col("_latest.fetched_at").alias("input_fetched_at"),
    )


def latest_call_receipts(call_receipts: DataFrame) -> DataFrame:
    """Latest-fetched receipt per (chain, lower-cased hash), logs kept in stored order."""
    latest = call_receipts.groupBy("chain_id", F.lower("tx_hash").alias("tx_hash")).agg(
        F.max(F.struct("fetched_at", "status", "logs")).alias("_latest")
    )
    return latest.select(
        F.col("chain_id").alias("origin_chain"),
        "tx_hash",
        F.col("_latest.status").alias("receipt_status"),
        F.col("_latest.logs").alias("logs"),
        F.col("_latest.fetched_at").alias("receipt_fetched_at"),
    )


def attach_call_data(allocations: DataFrame, inputs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each allocation with its chain's latest input and receipt; a hash on another chain never attaches."""
    return allocations.join(inputs, CALL_KEY, "left").join(receipts, CALL_KEY, "left")


def calldata_round_id(input_col: Column) -> Column:
    """Round id from word 0 of the calldata; null when the input is malformed.

    Malformed means: not ``0x`` plus hex, fewer than three words, a round
    beyond signed 64 bits, or a ``bytes`` argument (offset + 32-byte length
    word + length) reaching past the end of the input.
    """
    text = F.lower(input_col)
    body_digits = F.length(text) - F.lit(2 + SELECTOR_DIGITS)
    start = 2 + SELECTOR_DIGITS
    offset = word_to_amount(hex_word(text, 1, start))
    length = word_to_amount(hex_word(text, 2, start))
    needed = F.try_add(F.try_add(offset, F.lit(32)), length)
    available = F.floor(body_digits / F.lit(2))
    well_formed = is_hex_text(input_col) & (body_digits >= F.lit(3 * 64)) & (needed <= available)
    return F.when(well_formed, word_to_long(hex_word(text, 0, start)))


def first_allocation_log(logs: Column, topic: str = ALLOCATION_TOPIC) -> Column:
    """The log with the lowest ``log_index`` whose topic 0 is the allocation signature; the emitter is not checked."""
    matches = F.filter(logs, lambda log: F.lower(F.get(log["topics"], 0)) == F.lit(topic.lower()))
    return F.array_min(matches)


def allocation_event_columns(log: Column) -> dict[str, Column]:
    """Decoded event fields and a ``decode_ok`` flag for one allocation log (or null)."""
    topic1 = F.lower(F.get(log["topics"], 1))
    data = F.lower(log["data"])
    amount = word_to_amount(hex_word(data, 0))
    decodable = (
        log.isNotNull()
        & is_hex_text(F.get(log["topics"], 1), min_digits=40)
        & is_hex_text(log["data"], min_digits=4 * 64)
        & amount.isNotNull()
    )
    fields = {
        "recipient_id": F.concat(F.lit("0x"), F.substring(topic1, -40, 40)),
        "amount": amount,
        "token": word_to_address(hex_word(data, 1)),
        "donor": word_to_address(hex_word(data, 2)),
        "origin_address": word_to_address(hex_word(data, 3)),
    }
    return {"decode_ok": F.coalesce(decodable, F.lit(False)), **fields}


def with_allocation_event(df: DataFrame, logs_col: str = "logs") -> DataFrame:
    """Append ``has_log``, ``decode_ok`` and the five event fields (null unless ``decode_ok``)."""
    staged = df.withColumn("_alloc_log", first_allocation_log(F.col(logs_col)))
    cols = allocation_event_columns(F.col("_alloc_log"))
    staged = staged.withColumn("has_log", F.col("_alloc_log").isNotNull()).withColumn(
        "decode_ok", cols.pop("decode_ok")
    )
    ok = F.col("decode_ok")
    return staged.select(
        *[c for c in staged.columns if c != "_alloc_log"],
        *[F.when(ok, expr).alias(name) for name, expr in cols.items()],
    )


def decode_calldata_rounds(call_inputs: DataFrame) -> DataFrame:
    """Round id of every stored input row, repeats included."""
    rid = calldata_round_id(F.col("input"))
    return call_inputs.select("chain_id", "tx_hash", "fetched_at", rid.alias("round_id")).withColumn(
        "decode_ok", F.col("round_id").isNotNull()
    )


def decode_allocation_events(call_receipts: DataFrame) -> DataFrame:
    """Allocation event fields of every stored receipt row, repeats included."""
    decoded = with_allocation_event(call_receipts.select("chain_id", "tx_hash", "fetched_at", "logs"))
    return decoded.select("chain_id", "tx_hash", "fetched_at", "has_log", *EVENT_FIELDS, "decode_ok")


def trace_calls(allocations: DataFrame, call_inputs: DataFrame, call_receipts: DataFrame) -> DataFrame:
    """Allocations with attached call data, the calldata round and the decoded event.

    Flags: ``has_input``, ``has_receipt``, ``has_log`` and ``decode_ok``.
    """
    attached = attach_call_data(allocations, latest_call_inputs(call_inputs), latest_call_receipts(call_receipts))
    staged = attached.withColumns(
        {
            "round_id": calldata_round_id(F.col("input")),
            "has_input": F.col("input_fetched_at").isNotNull(),
            "has_receipt": F.col("receipt_fetched_at").isNotNull(),
        }
    )
    return with_allocation_event(staged)
