"""Payouts, similar donors, fees and delivery times on small rows, against plain versions and hand-worked figures."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from grantscope.plans.payments import bridge_delivery_times, donation_fee_costs

SHARES = "destination_chain bigint, round_id bigint, recipient_id string, match_weight double"


def fair_payouts(weights, pool, cap):
    """Payouts by bisection on the rate."""
    if sum(w > 0 for w in weights) * cap <= pool:
        return [cap if w > 0 else 0.0 for w in weights]
    low, high = 0.0, 1e12
    for _ in range(300):
        rate = (low + high) / 2
        low, high = (rate, high) if sum(min(cap, rate * w) for w in weights) < pool else (low, rate)
    return [min(cap, low * w) for w in weights]


def test_one_fee_per_payment(spark):
    eth = Decimal(10**18)
    combined = spark.createDataFrame(
        [("cross_chain", 1, "0xa", 2 * eth), ("cross_chain", 1, "0xa", eth), ("cross_chain", 1, "0xb", eth), ("cross_chain", 1, "0xc", 5 * eth),
         ("cross_chain", None, None, eth), ("same_chain", 1, "0xa", Decimal(0)), ("same_chain", 7, "0xd", eth)],
        "route string, origin_chain bigint, tx_hash_origin string, amount decimal(38,0)",
    )
    columns = "chain_id bigint, txhash string, txn_fee_eth string"
    wrapped = [(1, "0xA", "1.5E-2", None), (1, "0xA", "1.5E-2", None), (1, "0xb", None, "4.5E+16"), (1, "0xc", "?", "1"), (2, "0xa", "9", None)]
    called = [(1, "0xa", "0.5"), (7, "0xd", None)]
    got = donation_fee_costs(combined, spark.createDataFrame(wrapped, columns + ", txn_fee_wei string"), spark.createDataFrame(called, columns)).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == {
        ("cross_chain", 1): (3, 2, 0.06, 0.03, 4.0, 1.5),
        ("same_chain", 1): (1, 1, 0.5, 0.5, 0.0, None),
        ("same_chain", 7): (1, 0, None, None, None, None),
    }


def test_delivery_delays(spark):
    paid = [(1, f"0x{i}", 1000) for i in range(20)] + [(1, "0X3", 1000), (1, "0xnone", None), (2, "0xnone", None)]
    matches = [(1, 10, f"0x{i}", 1000 + i * i - 4, True) for i in range(20)]
    matches += [(1, 10, "0xnone", 5, True), (2, 10, "0xnone", 5, True), (None, 10, None, 5, False)]
    got = bridge_delivery_times(
        spark.createDataFrame(matches, "origin_chain bigint, destination_chain bigint, tx_hash_origin string, time bigint, matched boolean"),
        spark.createDataFrame(paid, "chain_id bigint, txhash string, unix_timestamp bigint"),
    ).collect()
    assert {tuple(r) for r in got} == {(1, 10, 21, 20, (81 + 100) / 2 - 4, 18 * 18 - 4, 19 * 19 - 4), (2, 10, 1, 0, None, None, None)}
