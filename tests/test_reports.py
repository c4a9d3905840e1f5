"""Reports without SQL beside them, checked against brute-force Python over the combined donations.

The combined table itself is checked against SQL elsewhere, so each test here
collects it (the odd tables are small) and recomputes the report by hand.
"""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grantscope import jobs
from grantscope.plans import reports
from grantscope.plans.store import VersionedStore, output_root
from tests.compare import spark_rows

SCOPES = ("cross_chain", "same_chain", "combined")


@pytest.fixture(scope="module")
def combined_rows(spark, tables_odd):
    return [r.asDict() for r in jobs.combined_donations(spark, tables_odd).collect()]


def scoped(rows):
    for r in rows:
        yield r["route"], r
        yield "combined", r


def test_preview_is_first_rows_in_fixed_order(spark, tables_odd, combined_rows):
    def order(r):
        return tuple((v is None, v or "") for v in (r["tx_hash_destination"], r["uid"], r["tx_hash_origin"]))

    keys = ("tx_hash_destination", "uid", "tx_hash_origin")
    want = []
    for scope in SCOPES:
        rows = sorted((r for s, r in scoped(combined_rows) if s == scope), key=order)[:5]
        want += [(scope, i + 1, *[r[k] for k in keys]) for i, r in enumerate(rows)]
    got = sorted(tuple(r) for r in jobs.donation_preview(spark, tables_odd).select("scope", "rn", *keys).collect())
    assert got == sorted(want)


def test_flow_graph_numbers_chains_and_links_edges(spark, tables_odd, combined_rows):
    pairs = Counter(
        (r["origin_chain"], r["destination_chain"])
        for r in combined_rows
        if r["origin_chain"] is not None and r["destination_chain"] is not None
    )
    chains = sorted({c for pair in pairs for c in pair})
    index = {c: i for i, c in enumerate(chains)}
    n = len(chains)
    nodes = {(r["node"], r["side"], r["chain_id"]) for r in jobs.flow_graph_nodes(spark, tables_odd).collect()}
    assert nodes == {(index[c], "source", c) for c in chains} | {(index[c] + n, "target", c) for c in chains}
    links = Counter(
        {(r["source"], r["target"]): r["value"] for r in jobs.flow_graph_links(spark, tables_odd).collect()}
    )
    assert links == Counter({(index[o], index[d] + n): k for (o, d), k in pairs.items()})


def test_unique_donor_estimates_are_exact_on_small_tables(spark, tables_odd, combined_rows):
    donors, recipients = {}, {}
    for scope, r in scoped(combined_rows):
        if r["round_id"] is None:
            continue
        key = (scope, r["round_id"])
        donors.setdefault(key, set())
        recipients.setdefault(key, set())
        if r["donor"] is not None:
            donors[key].add(r["donor"])
        if r["recipient_id"] is not None:
            recipients[key].add(r["recipient_id"])
    want = {k: (len(donors[k]), len(recipients[k])) for k in donors}
    got = {(r["scope"], r["round_id"]): (r["donors"], r["recipients"]) for r in jobs.approx_unique_donors(spark, tables_odd).collect()}
    assert got == want


def test_heavy_hitter_donors_respect_share_bounds(spark, tables_odd, combined_rows):
    total = len(combined_rows)
    true = Counter(r["donor"] for r in combined_rows if r["donor"] is not None)
    got = {r["donor"]: r["estimated_count"] for r in jobs.approx_top_donors(spark, tables_odd).collect()}
    assert {d for d, c in true.items() if c >= 0.01 * total} <= set(got)
    assert all(true[d] >= 0.0025 * total for d in got)
    assert all(abs(got[d] - true[d]) <= 0.0025 * total for d in got)


def test_unmatched_attestations_are_the_unmatched_fills(spark, tables_odd):
    fills = jobs.match_fills(spark, tables_odd).where("NOT matched").select("uid", "tx_hash_destination").collect()
    want = Counter((r["uid"], "no_txid" if r["tx_hash_destination"] is None else "no_fill_match") for r in fills)
    got = Counter((r["uid"], r["reason"]) for r in jobs.unmatched_attestations(spark, tables_odd).collect())
    assert got == want


def test_long_summary_round_trips_the_summary(spark, tables_odd):
    summary = {r["scope"]: r.asDict() for r in jobs.donation_summary(spark, tables_odd).collect()}
    long_rows = jobs.donation_summary_long(spark, tables_odd).collect()
    assert len(long_rows) == 14 * len(summary)
    for r in long_rows:
        value = summary[r["scope"]][r["metric"]]
        if value is None:
            assert r["value"] is None
        elif isinstance(value, float):
            assert len(r["value"].split(".")[1]) == 6
            assert abs(Decimal(r["value"]) - Decimal(repr(value))) <= Decimal("0.0000005")
        else:
            assert r["value"] == str(value)


def test_exported_files_hold_every_row(spark, tables_odd, combined_rows):
    routes = Counter(r["route"] for r in combined_rows)
    got = {r["name"]: r["rows"] for r in jobs.export_donation_files(spark, tables_odd).collect()}
    assert got == {"cross_chain": routes["cross_chain"], "same_chain": routes["same_chain"], "combined": len(combined_rows)}
    store = VersionedStore(spark, output_root(spark))
    for name, rows in got.items():
        assert spark.read.option("header", "true").csv(store.latest_path(f"exports/{name}")).count() == rows


def test_address_spelling_variants_match_raw_values(spark, tables_odd):
    sources = {
        "attestations": ["attester", "recipient"],
        "wrapper_txs": ["from_address", "to_address"],
        "pool_calls": ["from_address"],
    }
    values = []
    for table, cols in sources.items():
        data = pq.read_table(f"{tables_odd}/{table}.parquet", columns=cols).to_pydict()
        for col in cols:
            values += [v for v in data[col] if v is not None]
    spellings, occurrences = {}, Counter()
    for v in values:
        spellings.setdefault(v.lower(), set()).add(v)
        occurrences[v.lower()] += 1
    want = {a: (len(s), occurrences[a]) for a, s in spellings.items() if len(s) >= 2}
    got = {r["address"]: (r["spellings"], r["occurrences"]) for r in jobs.address_spelling_variants(spark, tables_odd).collect()}
    assert got == want


def test_wallet_groups_match_union_find(spark, tables_odd, combined_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in combined_rows:
        a, b = r["donor"], r["origin_address"]
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    donations = Counter(r["donor"] for r in combined_rows if r["donor"] is not None)
    want = {}
    for nodes in members.values():
        group = min(nodes)
        total = sum(donations[n] for n in nodes)
        for n in nodes:
            want[n] = (group, len(nodes), total)
    got = {
        r["address"]: (r["group_id"], r["group_size"], r["donations"])
        for r in jobs.linked_wallet_groups(spark, tables_odd).collect()
    }
    assert got == want


def test_amount_quantiles_are_chain_amounts_near_their_rank(spark, tables_odd, combined_rows):
    amounts, counts = {}, Counter()
    for r in combined_rows:
        if r["origin_chain"] is None:
            continue
        counts[r["origin_chain"]] += 1
        if r["amount"] is not None:
            amounts.setdefault(r["origin_chain"], []).append(float(r["amount"]) / 1e18)
    rows = jobs.approx_amount_quantiles(spark, tables_odd).collect()
    assert {r["origin_chain"] for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r["origin_chain"]])
        n = len(values)
        assert r["count"] in (n, counts[r["origin_chain"]])
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            got = r[name]
            assert any(math.isclose(got, v, rel_tol=1e-12) for v in values)
            exact = max(math.ceil(q * n), 1)
            lo = sum(1 for v in values if v < got and not math.isclose(v, got, rel_tol=1e-12)) + 1
            hi = sum(1 for v in values if v <= got or math.isclose(v, got, rel_tol=1e-12))
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1


def test_report_run_stores_what_the_standalone_queries_return(spark, tables_odd):
    written = {r["output"]: (r["rows"], r["path"]) for r in jobs.donation_report_run(spark, tables_odd).collect()}
    checks = {
        "donations/combined": jobs.combined_donations,
        "reports/donation_summary": jobs.donation_summary,
        "reports/donation_summary_long": jobs.donation_summary_long,
        "reports/origin_chain_shares": jobs.origin_chain_shares,
        "reports/typical_entity_amounts": jobs.typical_entity_amounts,
        "reports/recipient_amount_stats": jobs.recipient_amount_stats,
    }
    for name, query in checks.items():
        want = query(spark, tables_odd)
        rows, path = written[name]
        stored = spark.read.parquet(path).select(want.columns)
        assert rows == want.count()
        assert spark_rows(stored, want.columns) == spark_rows(want, want.columns), name


@pytest.fixture
def tallied(spark):
    """Made-up donations: one donor with very many amounts, others with few, some without an amount."""
    draw = random.Random(8)
    rows = [(draw.choice(["cross_chain", "same_chain"]), f"d{min(n % 40, 12)}", f"r{n % 7}", draw.choice([None, *range(1, 90)])) for n in range(900)]
    rows += [("same_chain", "none", "r1", None), ("cross_chain", "two", "r2", 10), ("same_chain", "two", "r2", 13)]
    donations = spark.createDataFrame([(*x, 1) for x in rows], "route string, donor string, recipient_id string, amount long, origin_chain long")
    return rows, reports.amount_tallies(donations.withColumn("amount", F.col("amount").cast("decimal(38,0)")))


def test_small_and_crowded_keys_have_exact_medians(tallied, monkeypatch):
    rows, tallies = tallied
    want = {}
    for scope in ("cross_chain", "same_chain", "combined"):
        for donor in {x[1] for x in rows}:
            own = [x[3] for x in rows if x[1] == donor and scope in (x[0], "combined")]
            known = [x for x in own if x is not None]
            if own:
                want[scope, donor] = (len(own), len(known), sum(known) if known else None, statistics.median(known) / 1e18 if known else None)
    for most in (reports.SMALL_PART, 20, 0):
        monkeypatch.setattr(reports, "SMALL_PART", most)
        found = reports.tally_stats(tallies).where("level = 'donor'").collect()
        assert {(r["scope"], r["key"]): (r["donations"], r["amounts"], r["_total_wei"], r["median_amount"]) for r in found} == want


def test_small_groups_are_exchanged_once(tallied):
    dealt = tallied[1].repartition("level", "key")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert plan(reports._small_group_stats(dealt)) == plan(dealt)
