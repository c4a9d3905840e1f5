"""Bridge answers, corrections, calldata rounds and allocation logs on rows built here."""

from __future__ import annotations

import datetime
from decimal import Decimal

from grantscope.operators import bridge, calls
from grantscope.operators.calls import ALLOCATION_TOPIC

T0 = datetime.datetime(2026, 3, 20, 12, 0, 0)


def at(minutes: int) -> datetime.datetime:
    return T0 + datetime.timedelta(minutes=minutes)


def body(status="filled", fills=("0xAA",), dest=10):
    fill_json = ",".join('{"hash":"%s"}' % h for h in fills)
    return '{"status": "%s", "message": "m", "destinationChainId": %d, "fillTxs": [%s]}' % (status, dest, fill_json)


def test_latest_bridge_answers(spark):
    rows = [
        (1, "0xA1", 200, body("pending", ()), at(0)),
        (1, "0xa1", 200, body("filled", ("0xF1", "0xF2")), at(5)),
        (1, "0xa1", 503, None, at(9)),
        (10, "0xb2", 404, '{"error":"DepositNotFoundException"}', at(1)),
        (10, "0xb2", 200, '{"status":"filled","mess', at(2)),
        (8453, "0xc3", 200, body("filled", ()), at(3)),
        (8453, "0xc3", 200, body("filled", ()), at(3)),
    ]
    df = spark.createDataFrame(rows, "origin_chain bigint, tx_hash string, http_status int, body string, fetched_at timestamp")
    out = {(r["origin_chain"], r["tx_hash"]): r for r in bridge.latest_bridge_answers(df).collect()}
    assert len(out) == 3
    a = out[(1, "0xa1")]
    assert a["answered"] and a["last_http_status"] == 503 and a["bridge_status"] == "filled"
    assert a["fill_tx_hash"] == "0xf1" and a["fill_count"] == 2 and a["destination_chain"] == 10
    b = out[(10, "0xb2")]
    assert not b["answered"] and b["last_http_status"] == 200 and b["fill_tx_hash"] is None and b["fill_count"] is None
    c = out[(8453, "0xc3")]
    assert c["answered"] and c["fill_tx_hash"] is None and c["fill_count"] == 0


def test_corrections_overwrite_including_nulls(spark):
    enriched = spark.createDataFrame(
        [(1, "0xa", "filled", "m", "0xf", 10), (10, "0xa", "filled", "m", "0xg", 42161), (8453, "0xb", None, None, None, None)],
        "origin_chain bigint, tx_hash string, bridge_status string, message string, fill_tx_hash string, destination_chain bigint",
    )
    corrections = spark.createDataFrame(
        [(1, "0xA", "filled", None, "0xFF", 42161), (324, "0xzz", "filled", None, "0x1", 10)],
        "origin_chain bigint, tx_hash string, bridge_status string, message string, fill_tx_hash string, destination_chain bigint",
    )
    out = {(r["origin_chain"], r["tx_hash"]): r for r in bridge.apply_bridge_corrections(enriched, corrections).collect()}
    assert len(out) == 3
    fixed = out[(1, "0xa")]
    assert fixed["corrected"] and fixed["message"] is None and fixed["fill_tx_hash"] == "0xff"
    assert fixed["destination_chain"] == 42161
    other_chain = out[(10, "0xa")]
    assert not other_chain["corrected"] and other_chain["fill_tx_hash"] == "0xg"


def calldata(round_id=25, offset=64, length=35, content_bytes=35, extra=""):
    words = "".join(format(v, "064x") for v in (round_id, offset, length))
    content = "ab" * content_bytes
    content += "0" * ((-len(content)) % 64)
    return "0x6a7790d9" + words + content + extra


def test_calldata_round(spark):
    rows = [
        ("ok", calldata()),
        ("upper", calldata().upper().replace("0X", "0x")),
        ("short", calldata()[: 10 + 128]),
        ("bad_offset", calldata(offset=4096)),
        ("long_length", calldata(length=10_000)),
        ("nonhex", calldata()[:-1] + "z"),
        ("big_round", calldata(round_id=2**63)),
        ("huge_offset", calldata(offset=2**255)),
    ]
    df = spark.createDataFrame([(1, u, v, T0) for u, v in rows], "chain_id bigint, tx_hash string, input string, fetched_at timestamp")
    out = {r["tx_hash"]: r["round_id"] for r in calls.decode_calldata_rounds(df).collect()}
    assert out == {"ok": 25, "upper": 25, "short": None, "bad_offset": None, "long_length": None, "nonhex": None, "big_round": None, "huge_offset": None}


def log(index, topic0, topic1="0x" + "0" * 24 + "12" * 20, data=None, address="0xpool"):
    if data is None:
        data = "0x" + format(5 * 10**15, "064x") + "0" * 24 + "00" * 20 + "0" * 24 + "34" * 20 + "0" * 24 + "56" * 20
    topics = [t for t in (topic0, topic1) if t is not None]
    return (index, address, topics, data)


def test_allocation_log_selection(spark):
    other = "0x" + "a7" * 32
    rows = [
        ("first_is_other", [log(1, other), log(2, ALLOCATION_TOPIC)]),
        ("out_of_order", [log(9, ALLOCATION_TOPIC, topic1="0x" + "0" * 24 + "99" * 20), log(3, ALLOCATION_TOPIC.upper().replace("0X", "0x"))]),
        ("none", [log(1, other)]),
        ("empty_topics", [(1, "0xpool", [], "0x")]),
        ("short_data", [log(1, ALLOCATION_TOPIC, data="0x" + "00" * 64)]),
        ("no_topic1", [log(1, ALLOCATION_TOPIC, topic1=None)]),
        ("no_logs", []),
    ]
    schema = "chain_id bigint, tx_hash string, fetched_at timestamp, logs array<struct<log_index:int,address:string,topics:array<string>,data:string>>"
    df = spark.createDataFrame([(42161, u, T0, logs) for u, logs in rows], schema)
    out = {r["tx_hash"]: r for r in calls.decode_allocation_events(df).collect()}
    ok = out["first_is_other"]
    assert ok["has_log"] and ok["decode_ok"] and ok["recipient_id"] == "0x" + "12" * 20
    assert ok["amount"] == Decimal(5 * 10**15) and ok["donor"] == "0x" + "34" * 20 and ok["origin_address"] == "0x" + "56" * 20
    assert out["out_of_order"]["recipient_id"] == "0x" + "12" * 20
    assert not out["none"]["has_log"] and not out["none"]["decode_ok"]
    assert not out["empty_topics"]["has_log"]
    assert out["short_data"]["has_log"] and not out["short_data"]["decode_ok"] and out["short_data"]["amount"] is None
    assert out["no_topic1"]["has_log"] and not out["no_topic1"]["decode_ok"]
    assert not out["no_logs"]["has_log"]
