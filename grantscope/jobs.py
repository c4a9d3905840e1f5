"""One function per query: each takes a SparkSession and a folder of raw tables.

Every function reads the raw tables of ``tables_dir`` and returns a lazy
DataFrame (jobs that must write also write their outputs).  They are the
entry points a scheduler or notebook calls; the logic lives in
``grantscope.operators`` and ``grantscope.plans``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import attestations as att_ops
from grantscope.functions.amounts import wei_to_eth
from grantscope.operators import approx, bridge, calls, components, distinct, similar_sets
from grantscope.plans import audits, downloads, export, outcomes, payments, reconciliation, reports, rounds, run
from grantscope.plans.donations import DonationWorkload
from grantscope.plans.incremental import IncrementalDonationLoader
from grantscope.plans.store import VersionedStore, output_root
from grantscope.sources import exports
from grantscope.sources.tables import RawTables
from grantscope.streaming import jobs as stream_jobs
from grantscope.streaming import sources as stream_sources

ATTESTATION_COLUMNS = [
    "uid", "destination_chain", "attester", "attestation_recipient", "tx_hash", "data",
    "donor", "recipient_id", "round_id", "token", "amount", "origin_address",
]
ELIGIBLE_COLUMNS = [
    "uid", "destination_chain", "donor", "recipient_id", "round_id", "token", "amount", "origin_address", "tx_hash",
]
DEPOSIT_COLUMNS = ["origin_chain", "tx_hash", "from_address", "to_address", "method"]


def _workload(spark: SparkSession, tables_dir: str) -> DonationWorkload:
    return DonationWorkload(spark, tables_dir)


def _amount_stats(w: DonationWorkload) -> DataFrame:
    """Per-scope, per-entity and per-origin amount statistics, computed once per raw folder and application."""
    return w.shared_table("amount_stats", lambda: reports.amount_stats(w.combined_table))


def _store(spark: SparkSession) -> VersionedStore:
    return VersionedStore(spark, output_root(spark))


def _publish(spark: SparkSession, name: str, df: DataFrame, quarantine: DataFrame | None = None) -> DataFrame:
    """Write ``df`` (and its quarantine) as new committed versions and return the stored table."""
    store = _store(spark)
    if quarantine is not None:
        store.write(f"quarantine/{name}", quarantine)
    return spark.read.parquet(store.write(name, df))


# Decoding and ingest.

def read_explorer_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions from explorer CSV downloads of every layout."""
    return exports.read_explorer_csv(spark.read.parquet(f"{tables_dir}/export_lines.parquet"))


def read_attestation_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw attestation records from CSV downloads."""
    return exports.read_attestation_csv(spark.read.parquet(f"{tables_dir}/export_lines.parquet"))


def decode_attestation_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attestation row decoded into six fields, or the reason it cannot be."""
    w = _workload(spark, tables_dir)
    return att_ops.decode_attestation_payloads(w.raw.attestations).drop("chain_id")


def ingest_attestations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct, decodable attestations as a stored typed table; undecodable ones go to a quarantine with a reason."""
    ingested = _workload(spark, tables_dir).attestations
    return _publish(spark, "attestations", ingested.valid.select(ATTESTATION_COLUMNS), ingested.quarantine)


def ingest_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge deposit calls from both explorer layouts as one stored typed table."""
    return _publish(spark, "deposits", _workload(spark, tables_dir).deposits)


def ingest_allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful pool Allocate calls as a stored typed table."""
    return _publish(spark, "allocations", _workload(spark, tables_dir).allocations)


def latest_bridge_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bridge answer per deposit key."""
    return _workload(spark, tables_dir).bridge_answers


def enrich_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits with their current bridge answer, before corrections."""
    w = _workload(spark, tables_dir)
    return w.enriched_deposits.select(*DEPOSIT_COLUMNS, *bridge.BRIDGE_FIELDS)


def apply_bridge_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits after hand-made bridge corrections."""
    w = _workload(spark, tables_dir)
    return w.corrected_deposits.select(*DEPOSIT_COLUMNS, *bridge.BRIDGE_FIELDS, "corrected")


def eligible_round_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded attestations in an eligible (destination chain, round) pair."""
    return _workload(spark, tables_dir).eligible_attestations.select(ELIGIBLE_COLUMNS)


def match_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible attestations paired with the deposits whose corrected fill is their transaction."""
    m = _workload(spark, tables_dir).fill_matches
    return m.select(
        "uid",
        F.col("tx_hash").alias("tx_hash_destination"),
        "destination_chain",
        "origin_chain",
        "tx_hash_origin",
        "from_address",
        "matched",
    )


def attach_call_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each successful Allocate call with its latest stored input and receipt."""
    t = _workload(spark, tables_dir).traced_calls
    return t.select("origin_chain", "tx_hash", "input", "receipt_status", "logs")


def decode_calldata_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round id of every stored call input."""
    return calls.decode_calldata_rounds(_workload(spark, tables_dir).raw.call_inputs)


def decode_allocation_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocation event fields of every stored receipt."""
    return calls.decode_allocation_events(_workload(spark, tables_dir).raw.call_receipts)


def audit_missing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-chain calls with a missing decoded field, before any eligibility filter."""
    t = _workload(spark, tables_dir).traced_calls
    fields = ["round_id", "recipient_id", "amount", "token", "donor", "origin_address"]
    missing = F.filter(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]), lambda x: x.isNotNull()
    )
    out = t.select("origin_chain", "tx_hash", *fields, missing.alias("missing"))
    return out.where(F.size("missing") > 0)


# Donation tables.

def cross_chain_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cross-chain donation table; undecodable attestations go to a quarantine."""
    w = _workload(spark, tables_dir)
    return _publish(spark, "donations/cross_chain", w.cross_chain, w.attestations.quarantine)


def same_chain_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored same-chain donation table; calls with undecodable log data go to a quarantine."""
    w = _workload(spark, tables_dir)
    return _publish(spark, "donations/same_chain", w.same_chain, w.call_quarantine.drop("logs"))


def combined_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both donation tables stacked, stored as one table."""
    return _publish(spark, "donations/combined", _workload(spark, tables_dir).combined_table)


def donations_from_downloads(spark: SparkSession, folder: str, stored: dict[str, DataFrame]) -> DataFrame:
    """The combined donation table from a folder of downloaded CSV files, stored with what could not be decoded.

    ``stored`` holds the bridge's and the chain nodes' answers, corrections and rounds; see ``downloads.downloaded_workload``.
    """
    w = downloads.downloaded_workload(spark, folder, stored)
    _store(spark).write("quarantine/downloads/calls", w.call_quarantine.drop("logs"))
    return _publish(spark, "downloads/donations", w.combined, w.attestations.quarantine)


def export_donation_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three donation tables written as CSV folders with a header; one row per folder."""
    w = _workload(spark, tables_dir)
    return export.export_donation_files(_store(spark), w.combined_table, w.raw.chain_labels)


def donation_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the donation tables and write every report for each; one row per stored output."""
    return run.donation_report_run(_workload(spark, tables_dir), _store(spark))


# Reports over the donation tables.

def donation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen headline metrics per donation table."""
    return reports.donation_summary(spark, _amount_stats(_workload(spark, tables_dir)))


def donation_summary_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline metrics as metric/value text rows."""
    return reports.donation_summary_long(donation_summary(spark, tables_dir))


def donor_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scope and donor: donations, total, mean and median in ETH."""
    return reports.donor_amount_stats(_amount_stats(_workload(spark, tables_dir)))


def recipient_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scope and recipient: donations, distinct donors, total, mean and median in ETH."""
    w = _workload(spark, tables_dir)
    return reports.recipient_amount_stats(w.scoped, _amount_stats(w))


def donation_summary_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen headline metrics for each funding round on its own chain."""
    w = _workload(spark, tables_dir)
    return reports.donation_summary_by_round(w.combined_table)


def quadratic_match_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each grantee's share of a round's matching pool under quadratic funding."""
    return reconciliation.quadratic_match_shares(_workload(spark, tables_dir).combined_table)


def round_matching_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each grantee is paid from a matching pool of 100 ETH per round, at most 10 ETH each."""
    return rounds.matching_payouts(quadratic_match_shares(spark, tables_dir))


def donor_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors of each round per day: all of the day, first-time ones and all so far."""
    w = _workload(spark, tables_dir)
    return rounds.donor_growth(w.combined_table, w.attestations.valid, w.raw.pool_calls)


def donor_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct donors for every combination of route, destination chain and round; null stands for all."""
    w, keys = _workload(spark, tables_dir), ["route", "destination_chain", "round_id"]
    bitmaps = w.shared_table(
        "donor_bitmaps",
        lambda: distinct.distinct_bitmaps(w.combined_table, keys, "donor", distinct.number_values(w.combined_table, "donor")),
    )
    return distinct.count_distinct_cube(bitmaps, keys, "donors")


def donation_fee_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network fees per route and origin chain, against what was given."""
    w = _workload(spark, tables_dir)
    return payments.donation_fee_costs(w.combined_table, w.raw.wrapper_txs, w.raw.pool_calls)


def hourly_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations and amount per hour on both routes."""
    w = _workload(spark, tables_dir)
    return reconciliation.hourly_donations(w.combined_table, w.attestations.valid, w.raw.pool_calls)


def typical_entity_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of per-entity means and median of per-entity medians."""
    return reports.typical_entity_amounts(spark, _amount_stats(_workload(spark, tables_dir)))


def origin_chain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scope and origin chain: count, total, average and median in ETH."""
    return reports.origin_chain_report(_amount_stats(_workload(spark, tables_dir)))


def origin_chain_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined per-chain report with transaction and amount shares."""
    return reports.origin_chain_shares(origin_chain_report(spark, tables_dir))


def round_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donation count and percentage per scope and round id."""
    return reports.round_report(_workload(spark, tables_dir).scoped)


def donation_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share per scope by origin chain, destination chain and round."""
    return reports.donation_distribution(_workload(spark, tables_dir).scoped)


def top_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent donors per scope."""
    return reports.top_entities(_workload(spark, tables_dir).scoped, "donor")


def top_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent recipients per scope."""
    return reports.top_entities(_workload(spark, tables_dir).scoped, "recipient_id")


def donation_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five donations of each table in a fixed order."""
    return reports.donation_preview(_workload(spark, tables_dir).scoped)


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixty equal-width amount bins per scope."""
    return reports.amount_histogram(_workload(spark, tables_dir).scoped)


def chain_flow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations per origin and destination chain pair."""
    return reports.chain_flow_edges(_workload(spark, tables_dir).combined_table)


def flow_graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered, labelled source and target nodes of the chain flow graph."""
    w = _workload(spark, tables_dir)
    return reports.flow_graph_nodes(reports.chain_flow_edges(w.combined_table), w.raw.chain_labels)


def flow_graph_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted links between the numbered flow nodes."""
    w = _workload(spark, tables_dir)
    edges = reports.chain_flow_edges(w.combined_table)
    nodes = reports.flow_graph_nodes(edges, w.raw.chain_labels)
    return reports.flow_graph_links(edges, nodes, w.raw.chain_labels)


def distinct_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chain seen in the combined table with its label and side counts."""
    w = _workload(spark, tables_dir)
    return reports.distinct_chains(w.combined_table, w.raw.chain_labels)


def round_totals_by_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations per (destination chain, round id) with donors, recipients and exact amount."""
    w = _workload(spark, tables_dir)
    return reports.round_totals_by_chain(w.combined_table, w.raw.grant_rounds)


def token_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations and raw amount per route and token."""
    return reports.token_breakdown(_workload(spark, tables_dir).combined_table)


def origin_round_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined count and ETH per origin chain and round."""
    return reports.origin_round_matrix(_workload(spark, tables_dir).combined_table)


def donor_route_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors by the routes they used."""
    return reports.donor_route_overlap(_workload(spark, tables_dir).combined_table)


# Audits.

def unmatched_attestations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible attestations that found no deposit, with the likely reason."""
    return audits.unmatched_attestations(_workload(spark, tables_dir).fill_matches)


def unmatched_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits no decoded attestation points to."""
    w = _workload(spark, tables_dir)
    return audits.unmatched_deposits(w.corrected_deposits, w.attestations.valid)


def deposit_value_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each matched deposit paid in, against the amount attested for it."""
    w = _workload(spark, tables_dir)
    return reconciliation.deposit_value_reconciliation(w.corrected_deposits, w.attestations.valid)


def suggest_bridge_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections proposed by pairing lost deposits with lost attestations."""
    w = _workload(spark, tables_dir)
    return reconciliation.suggest_bridge_corrections(w.corrected_deposits, w.attestations.valid)


def bridge_delivery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long donations take from the deposit to the attestation, per pair of chains."""
    w = _workload(spark, tables_dir)
    return payments.bridge_delivery_times(w.fill_matches, w.raw.wrapper_txs)


def raw_row_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row counted as a donation or under the reason why it is none."""
    return outcomes.raw_row_outcomes(_workload(spark, tables_dir))


def late_bridge_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits first answered as pending and later as filled."""
    return reconciliation.late_bridge_fills(_workload(spark, tables_dir).raw.bridge_responses)


def bridge_answer_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit lookups per origin chain and outcome."""
    w = _workload(spark, tables_dir)
    return audits.bridge_answer_quality(w.deposits, w.bridge_answers, w.raw.bridge_corrections)


def decode_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable payloads and calls by source, chain and reason."""
    w = _workload(spark, tables_dir)
    decoded = att_ops.decode_attestation_payloads(w.raw.attestations)
    return audits.decode_error_report(decoded, w.traced_calls)


def duplicate_fill_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill hashes claimed by more than one deposit."""
    return audits.duplicate_fill_hashes(_workload(spark, tables_dir).corrected_deposits)


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each correction applied and what it changed."""
    w = _workload(spark, tables_dir)
    return audits.correction_audit(w.enriched_deposits, w.raw.bridge_corrections)


def address_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses spelled in more than one letter case in the raw inputs."""
    w = _workload(spark, tables_dir)
    return audits.address_spelling_variants(w.raw.attestations, w.raw.wrapper_txs, w.raw.pool_calls)


def ineligible_round_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded donations dropped for an ineligible (chain, round) pair."""
    w = _workload(spark, tables_dir)
    return audits.ineligible_round_counts(w.attestations.valid, w.traced_calls, w.raw.grant_rounds)


def call_fetch_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocate calls whose stored input, receipt or log is missing or not final."""
    return audits.call_fetch_gaps(_workload(spark, tables_dir).traced_calls)


# Streaming jobs: each call streams the raw files that have landed since the last call into the job's store.

def _stream_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where a job keeps its tables and progress for one folder of raw tables."""
    return f"{output_root(spark)}/streams/{job}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _read_or_empty(spark: SparkSession, store: VersionedStore, name: str, ddl: str) -> DataFrame:
    stored = store.read(name)
    return stored if stored is not None else spark.createDataFrame([], ddl)


def streaming_attestation_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode attestation files as they land; distinct valid rows go to the typed table, others to a quarantine."""
    root = _stream_root(spark, "attestation_decode", tables_dir)
    source = stream_sources.stream_table(spark, tables_dir, "attestations")
    for q in stream_jobs.decode_attestations_stream(source, f"{root}/table", f"{root}/quarantine", f"{root}/_progress"):
        q.awaitTermination()
    return spark.read.parquet(f"{root}/table").select(stream_jobs.DECODED_ATTESTATION_COLUMNS)


def streaming_bridge_answer_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the current bridge answer per deposit up to date from streamed lookup results."""
    root = _stream_root(spark, "bridge_answers", tables_dir)
    store = VersionedStore(spark, root)
    source = stream_sources.stream_table(spark, tables_dir, "bridge_responses")
    stream_jobs.bridge_answer_upsert_stream(source, store, "bridge_answers", f"{root}/_progress").awaitTermination()
    return store.read("bridge_answers")


FILL_MATCH_COLUMNS = [
    "uid", "donor", "recipient_id", "round_id", "amount", "origin_chain", "destination_chain",
    "tx_hash_origin", "tx_hash_destination",
]


def streaming_fill_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match streamed attestations to streamed deposits and answers; late deposits complete earlier rows."""
    root = _stream_root(spark, "fill_matching", tables_dir)
    store = VersionedStore(spark, root)
    streams = {n: stream_sources.stream_table(spark, tables_dir, n) for n in ("attestations", "wrapper_txs", "bridge_responses")}
    raw = RawTables(spark, tables_dir)
    static = {"bridge_corrections": raw.bridge_corrections, "grant_rounds": raw.grant_rounds}
    stream_jobs.donation_merge_stream(spark, streams, store, f"{root}/_progress", static).awaitTermination()
    table = IncrementalDonationLoader(spark, store).table()
    return table.where(F.col("route") == "cross_chain").select(FILL_MATCH_COLUMNS)


STREAMED_RAW = [
    "attestations", "wrapper_txs", "bridge_responses", "bridge_corrections", "pool_calls", "call_inputs",
    "call_receipts", "grant_rounds",
]


def streaming_round_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running donations and exact amount per route, destination chain and round from streamed raw tables."""
    root = _stream_root(spark, "round_totals", tables_dir)
    store = VersionedStore(spark, root)
    streams = {n: stream_sources.stream_table(spark, tables_dir, n) for n in STREAMED_RAW}
    step = stream_jobs.round_totals_delta(store, "round_totals")
    stream_jobs.donation_merge_stream(spark, streams, store, f"{root}/_progress", on_batch=step).awaitTermination()
    ddl = "route string, destination_chain bigint, round_id bigint, donations bigint, amount_wei decimal(38,0)"
    return _read_or_empty(spark, store, "round_totals", ddl)


def streaming_hourly_attestations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count and amount of distinct decoded attestations per destination chain, late records included."""
    root = _stream_root(spark, "hourly_attestations", tables_dir)
    store = VersionedStore(spark, root)
    source = stream_sources.stream_table(spark, tables_dir, "attestations")
    stream_jobs.hourly_attestations_stream(source, store, "hourly", f"{root}/_progress").awaitTermination()
    ddl = "destination_chain bigint, hour_start timestamp, attestations bigint, amount_wei decimal(38,0), late bigint"
    return _read_or_empty(spark, store, "hourly", ddl)


# Approximate views and wallet groups.

def approx_unique_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct donors and recipients per scope and round, from mergeable theta sketches."""
    scoped = _workload(spark, tables_dir).scoped.where(F.col("round_id").isNotNull())
    return approx.approx_distinct(scoped, ["scope", "round_id"], {"donors": "donor", "recipients": "recipient_id"})


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p10, p50, p90 and p99 amounts in ETH per origin chain, with exact counts."""
    combined = _workload(spark, tables_dir).combined_table
    rows = combined.where(F.col("origin_chain").isNotNull()).withColumn("amount_eth", wei_to_eth(F.col("amount")))
    return approx.approx_quantiles(rows, ["origin_chain"], "amount_eth", [0.1, 0.5, 0.9, 0.99], ["p10", "p50", "p90", "p99"])


def approx_top_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors with at least 0.5% of combined donations, from one pass that tracks frequent values."""
    combined = _workload(spark, tables_dir).combined_table
    return approx.heavy_hitters(combined.select("donor"), "donor", 0.005)


def linked_wallet_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses linked by donating on behalf of another origin address, grouped into connected components."""
    combined = _workload(spark, tables_dir).combined_table
    linked = combined.where(
        F.col("donor").isNotNull() & F.col("origin_address").isNotNull() & (F.col("donor") != F.col("origin_address"))
    )
    comp = components.connected_components(linked, "donor", "origin_address")
    per_donor = combined.where(F.col("donor").isNotNull()).groupBy(F.col("donor").alias("node")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per component, so the join back is the only step in which a giant group meets, and Spark can split that.
    totals = comp.join(per_donor, "node", "left").groupBy("component").agg(
        F.count(F.lit(1)).alias("group_size"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("donations")
    )
    return comp.join(totals, "component").select(F.col("node").alias("address"), F.col("component").alias("group_id"), "group_size", "donations")


def similar_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of donors who share at least three grantees and a fifth of all that either gave to."""
    pairs = similar_sets.similar_sets(_workload(spark, tables_dir).combined_table, "donor", "recipient_id", min_common=3, min_likeness=0.2)
    return pairs.select(F.col("first").alias("donor_a"), F.col("second").alias("donor_b"), F.col("common").alias("common_grantees"), "likeness")
