"""Quantiles, histograms, ranking, labels, components and heavy hitters against brute force."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantscope.functions.labels import percent_fixed, percent_trimmed
from grantscope.operators.approx import heavy_hitters
from grantscope.operators.components import connected_components
from grantscope.operators.histogram import equal_width_histogram
from grantscope.operators.quantiles import group_quantiles
from grantscope.operators.ranking import top_rows_per_scope


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(min_value=-50, max_value=10**6)), min_size=1, max_size=60))
def test_group_quantiles_match_numpy(spark, rows):
    df = spark.createDataFrame([(k, float(v)) for k, v in rows], "k string, v double")
    got = {r["k"]: r for r in group_quantiles(df, ["k"], "v", [0.5, 0.1, 0.99], ["m", "p10", "p99"]).collect()}
    for k in {k for k, _ in rows}:
        vals = [float(v) for kk, v in rows if kk == k]
        assert got[k]["n"] == len(vals)
        for name, q in (("m", 0.5), ("p10", 0.1), ("p99", 0.99)):
            assert abs(got[k][name] - float(np.quantile(vals, q))) <= 1e-6 * max(1.0, abs(float(np.quantile(vals, q))))


def test_hot_group_median_is_exact(spark):
    random.seed(7)
    rows = [("hot", Decimal(random.randint(1, 10**18))) for _ in range(20_000)] + [("cold", Decimal(3)), ("cold", Decimal(1))]
    rows += [("hot", Decimal(10**17))] * 5000
    df = spark.createDataFrame(rows, "k string, v decimal(38,0)").repartition(8)
    got = {r["k"]: r["m"] for r in group_quantiles(df, ["k"], "v", [0.5], ["m"]).collect()}
    hot = sorted(int(v) for k, v in rows if k == "hot")
    n = len(hot)
    exact = (hot[(n - 1) // 2] + hot[n // 2]) / 2
    assert abs(got["hot"] - exact) <= 1e-15 * exact
    assert got["cold"] == 2.0


def test_histogram_edges(spark):
    rows = [("s", Decimal(v)) for v in (0, 10, 60, 59, 30)] + [("flat", Decimal(7))] * 3 + [("none", None)]
    df = spark.createDataFrame(rows, "scope string, amount decimal(38,0)")
    out = equal_width_histogram(df, ["scope"], "amount", bins=60).collect()
    s = {r["bin"]: r["count"] for r in out if r["scope"] == "s"}
    assert len(s) == 60 and sum(s.values()) == 5
    assert s[0] == 1 and s[10] == 1 and s[30] == 1 and s[59] == 2
    flat = [r for r in out if r["scope"] == "flat"]
    assert len(flat) == 1 and flat[0]["bin"] == 0 and flat[0]["count"] == 3
    assert not [r for r in out if r["scope"] == "none"]


def test_top_rows_break_ties_by_value(spark):
    counts = spark.createDataFrame(
        [("x", "b", 5), ("x", "a", 5), ("x", "c", 9), ("y", "z", 1)], "scope string, donor string, count bigint"
    )
    top = top_rows_per_scope(counts, [F.desc("count"), F.asc("donor")], 2).collect()
    assert sorted((r["scope"], r["rank"], r["donor"]) for r in top) == [("x", 1, "c"), ("x", 2, "a"), ("y", 1, "z")]


def test_labels(spark):
    df = spark.createDataFrame([(3.125,), (44.1,), (50.0,), (100.0,), (0.004,)], "x double")
    rows = df.select(percent_fixed(F.col("x"), 2).alias("f"), percent_trimmed(F.col("x")).alias("t")).collect()
    assert [r["f"] for r in rows] == ["3.12%", "44.10%", "50.00%", "100.00%", "0.00%"]
    assert [r["t"] for r in rows] == ["3.12%", "44.1%", "50%", "100%", "0%"]


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    random.seed(3)
    edges = [(f"n{random.randint(0, 80):03d}", f"n{random.randint(0, 80):03d}") for _ in range(90)]
    edges += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(40)]  # a long path needs several rounds
    edges += [("hub", f"h{i:03d}") for i in range(200)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges + [("x", None), ("y", "y")], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == brute_components(edges)


def test_heavy_hitters_are_exact_and_complete(spark):
    random.seed(5)
    keys = ["hot"] * 3000 + ["warm"] * 150 + [f"k{random.randint(0, 5000)}" for _ in range(6850)] + [None] * 20
    df = spark.createDataFrame([(k,) for k in keys], "donor string").repartition(8)
    got = {r["donor"]: r["estimated_count"] for r in heavy_hitters(df, "donor", 0.005).collect()}
    true = {}
    for k in keys:
        if k is not None:
            true[k] = true.get(k, 0) + 1
    must = {k for k, v in true.items() if v >= 0.01 * len(keys)}
    assert must <= set(got)
    assert all(got[k] == true[k] for k in got)
    assert all(true[k] >= 0.0025 * len(keys) for k in got)


def test_histogram_is_exact_near_the_largest_amounts(spark):
    values = [0, 10**37 - 1, 10**37, 3 * 10**37, 6 * 10**37 - 1, 6 * 10**37]
    df = spark.createDataFrame([("a", Decimal(v)) for v in values], "scope string, amount decimal(38,0)")
    bins = {r["bin"]: r["count"] for r in equal_width_histogram(df, ["scope"], "amount").collect() if r["count"]}
    want = {}
    for v in values:
        at = min(59, v * 60 // (6 * 10**37))
        want[at] = want.get(at, 0) + 1
    assert bins == want


def test_missing_values_have_no_label(spark):
    row = spark.createDataFrame([(None,)], "x double").select(percent_fixed(F.col("x"), 2), percent_trimmed(F.col("x"))).first()
    assert tuple(row) == (None, None)


def test_one_hot_group_and_nearly_equal_amounts_keep_exact_medians(spark):
    rows = [("hot", float(10**6 + n % 7)) for n in range(5000)] + [("b", 3.0)]
    got = {r["k"]: r["m"] for r in group_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", [0.5], ["m"]).collect()}
    assert got == {"hot": float(np.median([v for k, v in rows if k == "hot"])), "b": 3.0}
