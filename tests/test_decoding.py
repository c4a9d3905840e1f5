"""Hex word decoding and attestation payload checks, on rows built here."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantscope.functions.amounts import eth_text_to_wei
from grantscope.functions.hexwords import is_hex_text, word_to_amount, word_to_long
from grantscope.operators.attestations import decode_attestation_payloads


def word(n: int) -> str:
    return format(n, "064x")


def address_word(addr_hex: str) -> str:
    return "0" * 24 + addr_hex


def payload(donor="ab" * 20, recipient="cd" * 20, round_id=25, token="00" * 20, amount=10**15, origin="ef" * 20):
    words = [address_word(donor), address_word(recipient), word(round_id), address_word(token), word(amount), address_word(origin)]
    return "0x" + "".join(words)


def test_integer_words(spark):
    values = [0, 1, 2**63 - 1, 2**63, 2**64, 10**38 - 1, 10**38, 2**256 - 1]
    df = spark.createDataFrame([(word(v),) for v in values], "w string")
    rows = df.select(word_to_amount(F.col("w")).alias("a"), word_to_long(F.col("w")).alias("l")).collect()
    amounts = [r["a"] for r in rows]
    longs = [r["l"] for r in rows]
    assert amounts == [Decimal(v) if v < 10**38 else None for v in values]
    assert longs == [v if v < 2**63 else None for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**38 - 1), min_size=1, max_size=20))
def test_amount_words_agree_with_python(spark, values):
    df = spark.createDataFrame([(word(v),) for v in values], "w string")
    got = [r["a"] for r in df.select(word_to_amount(F.col("w")).alias("a")).collect()]
    assert got == [Decimal(int(word(v), 16)) for v in values]


def test_payload_errors_in_order(spark):
    good = payload()
    rows = [
        ("ok", good),
        ("upper", good.upper().replace("0X", "0x")),
        ("null", None),
        ("truncated", good[:-2]),
        ("odd", good + "0"),
        ("nonhex", good[:-1] + "g"),
        ("padding", "0x" + "1" + good[3:]),
        ("big_amount", payload(amount=10**38)),
        ("big_round", payload(round_id=2**63)),
        ("max_amount", payload(amount=10**38 - 1)),
        # A payload that fails both padding and overflow reports padding, the earlier check.
        ("padding_first", "0x" + "1" + payload(amount=2**255)[3:]),
    ]
    df = spark.createDataFrame([(u, 10, d) for u, d in rows], "uid string, chain_id bigint, data string")
    out = {r["uid"]: r for r in decode_attestation_payloads(df).collect()}
    expected = {
        "ok": None, "upper": None, "null": "null", "truncated": "format", "odd": "format", "nonhex": "format",
        "padding": "padding", "big_amount": "overflow", "big_round": "overflow", "max_amount": None,
        "padding_first": "padding",
    }
    assert {u: r["decode_error"] for u, r in out.items()} == expected
    ok = out["upper"]
    assert ok["donor"] == "0x" + "ab" * 20 and ok["recipient_id"] == "0x" + "cd" * 20
    assert ok["round_id"] == 25 and ok["amount"] == Decimal(10**15) and ok["origin_address"] == "0x" + "ef" * 20
    assert out["max_amount"]["amount"] == Decimal(10**38 - 1)
    bad = out["big_amount"]
    assert all(bad[f] is None for f in ["donor", "recipient_id", "round_id", "token", "amount", "origin_address"])


def test_hex_text_is_checked_as_it_came(spark):
    texts = ["0x0aF", "0X0aF", "0x0aF\n", "0x0g", "0x", None]
    df = spark.createDataFrame([(x,) for x in texts], "x string")
    found = [r[0] for r in df.select(is_hex_text(F.col("x"))).collect()]
    assert found == [True, False, False, False, True, None]


def test_large_and_tiny_deposits_are_exact(spark):
    texts = ["200000000000000", "1.5E-5", "0.0000000000000000005", "1e+3", "x", None]
    df = spark.createDataFrame([(x,) for x in texts], "x string")
    found = [None if r[0] is None else int(r[0]) for r in df.select(eth_text_to_wei(F.col("x"))).collect()]
    assert found == [2 * 10**32, 15 * 10**12, 1, 10**21, None, None]
