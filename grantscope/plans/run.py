"""One run that builds the three donation tables and writes every report for each.

The combined table is written once and read back; the per-route tables and
all reports are computed from that stored copy, so the raw inputs are
decoded and joined exactly once per run.  The amount statistics behind every
median are computed once, and reports that only reshape another report read
that report's stored output.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.plans import audits, reports
from grantscope.plans.donations import CROSS_CHAIN, SAME_CHAIN, DonationWorkload, with_scopes
from grantscope.plans.export import label_chains
from grantscope.plans.materialize import materialize
from grantscope.plans.store import VersionedStore, Written

REPORT_WRITERS = 8


def report_builders(w: DonationWorkload, combined: DataFrame, stats: Callable[[], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Every report that reads the donations or the amount statistics, as a thunk, longest jobs first.

    ``stats()`` returns the written amount statistics, waiting for them if needed.
    """
    spark, labels, rounds = w.spark, w.raw.chain_labels, w.raw.grant_rounds
    scoped = with_scopes(combined)
    edges = reports.chain_flow_edges(combined)
    nodes = reports.flow_graph_nodes(edges, labels)
    return {
        "unmatched_attestations": lambda: audits.unmatched_attestations(w.fill_matches),
        "unmatched_deposits": lambda: audits.unmatched_deposits(w.corrected_deposits, w.attestations.valid),
        "call_fetch_gaps": lambda: audits.call_fetch_gaps(w.traced_calls),
        "donation_summary": lambda: reports.donation_summary(spark, stats()),
        "typical_entity_amounts": lambda: reports.typical_entity_amounts(spark, stats()),
        "recipient_amount_stats": lambda: reports.recipient_amount_stats(scoped, stats()),
        "donor_amount_stats": lambda: reports.donor_amount_stats(stats()),
        "origin_chain_report": lambda: reports.origin_chain_report(stats()),
        "amount_histogram": lambda: reports.amount_histogram(scoped),
        "round_report": lambda: reports.round_report(scoped),
        "donation_distribution": lambda: reports.donation_distribution(scoped),
        "top_donors": lambda: reports.top_entities(scoped, "donor"),
        "top_recipients": lambda: reports.top_entities(scoped, "recipient_id"),
        "donation_preview": lambda: reports.donation_preview(scoped),
        "chain_flow_edges": lambda: edges,
        "flow_graph_nodes": lambda: nodes,
        "flow_graph_links": lambda: reports.flow_graph_links(edges, nodes, labels),
        "distinct_chains": lambda: reports.distinct_chains(combined, labels),
        "round_totals_by_chain": lambda: reports.round_totals_by_chain(combined, rounds),
        "token_breakdown": lambda: reports.token_breakdown(combined),
        "origin_round_matrix": lambda: reports.origin_round_matrix(combined),
        "donor_route_overlap": lambda: reports.donor_route_overlap(combined),
    }


# Reports reshaped from another report's stored output: (report, the report it reads, reshaping).
DERIVED_REPORTS: list[tuple[str, str, Callable[[DataFrame], DataFrame]]] = [
    ("donation_summary_long", "donation_summary", reports.donation_summary_long),
    ("origin_chain_shares", "origin_chain_report", reports.origin_chain_shares),
]


def donation_report_run(w: DonationWorkload, store: VersionedStore) -> DataFrame:
    """Build and store the donation tables, quarantines and reports; return ``(output, rows, nulls, path)``.

    ``nulls`` maps each column that has any to their number.  Both counts come from the writes themselves.

    After the combined table is written, every other output is an independent
    job; they are submitted together (the amount statistics first, since five
    reports wait for them) so the cluster runs several at once.
    """
    spark = store.spark
    staged: dict[str, Written] = {}
    staged["donations/combined"] = store.stage_counted("donations/combined", w.combined_table)
    combined = spark.read.parquet(staged["donations/combined"].path)
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        stats_job = pool.submit(materialize, reports.amount_stats(combined))
        outputs = {
            "donations/cross_chain": lambda: combined.where(F.col("route") == CROSS_CHAIN),
            "donations/same_chain": lambda: combined.where(F.col("route") == SAME_CHAIN),
            "donations/combined_labelled": lambda: label_chains(combined, w.raw.chain_labels),
            "quarantine/attestations": lambda: w.attestations.quarantine,
            "quarantine/allocation_logs": lambda: w.call_quarantine.drop("logs"),
        }
        for name, build in report_builders(w, combined, stats_job.result).items():
            outputs[f"reports/{name}"] = build
        futures = {name: pool.submit(lambda n, b: store.stage_counted(n, b()), name, build) for name, build in outputs.items()}
        for name, future in futures.items():
            staged[name] = future.result()
    for name, source, reshape in DERIVED_REPORTS:
        staged[f"reports/{name}"] = store.stage_counted(f"reports/{name}", reshape(spark.read.parquet(staged[f"reports/{source}"].path)))
    # The whole run becomes visible at once: one ledger append names every output.
    store.commit([("table", name, x.version, x.path) for name, x in staged.items()])
    rows = [(name, x.rows, x.nulls, x.path) for name, x in staged.items()]
    return spark.createDataFrame(rows, "output string, rows bigint, nulls map<string,bigint>, path string")
