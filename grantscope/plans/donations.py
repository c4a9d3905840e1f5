"""Build the cross-chain, same-chain and combined donation tables.

Cross-chain: eligible decoded attestations, each traced through its bridge
fill to the origin-chain deposit.  Same-chain: successful pool ``Allocate``
calls with their calldata round and allocation event.  Both share one
21-column shape, so the combined table is a plain union.

:class:`DonationWorkload` builds each intermediate DataFrame once per
instance, so one plan reuses the same subtrees (and Spark reuses their
exchanges) instead of re-deriving them.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import attestations as att_ops
from grantscope.operators import bridge, calls, explorer, matching
from grantscope.plans.materialize import materialize
from grantscope.sources.tables import RAW_COLUMNS, RawTables, table_path

CROSS_CHAIN = "cross_chain"
SAME_CHAIN = "same_chain"
COMBINED = "combined"
ROUTES = (CROSS_CHAIN, SAME_CHAIN)
SCOPES = (CROSS_CHAIN, SAME_CHAIN, COMBINED)

# Column name and type of every donation table, in order.
DONATION_SCHEMA: list[tuple[str, str]] = [
    ("route", "string"),
    ("uid", "string"),
    ("donor", "string"),
    ("recipient_id", "string"),
    ("round_id", "bigint"),
    ("token", "string"),
    ("amount", "decimal(38,0)"),
    ("origin_address", "string"),
    ("origin_chain", "bigint"),
    ("destination_chain", "bigint"),
    ("tx_hash_origin", "string"),
    ("tx_hash_destination", "string"),
    ("from_address", "string"),
    ("to_address", "string"),
    ("attester", "string"),
    ("attestation_recipient", "string"),
    ("data", "string"),
    ("message", "string"),
    ("fill_tx_hash", "string"),
    ("method", "string"),
    ("value_in_eth", "decimal(38,18)"),
]
DONATION_COLUMNS = [name for name, _ in DONATION_SCHEMA]


def to_donation_shape(df: DataFrame, values: dict) -> DataFrame:
    """Project ``df`` to the donation columns; ``values`` maps a column to an expression, missing ones are null."""
    cols = []
    for name, dtype in DONATION_SCHEMA:
        expr = values.get(name, F.col(name) if name in df.columns else F.lit(None))
        if isinstance(expr, str):
            expr = F.col(expr)
        cols.append(expr.cast(dtype).alias(name))
    return df.select(cols)


def cross_chain_from_matches(matches: DataFrame) -> DataFrame:
    """Donation rows from matched (or unmatched) eligible attestations."""
    return to_donation_shape(
        matches,
        {
            "route": F.lit(CROSS_CHAIN),
            "tx_hash_destination": "tx_hash",
            "method": F.lit(None),
            "value_in_eth": F.lit(None),
        },
    )


def eligible_calls(traced: DataFrame, grant_rounds: DataFrame) -> DataFrame:
    """Calls with a decoded allocation event in an eligible (chain, round)."""
    decoded = traced.where(F.col("has_log") & F.col("decode_ok"))
    return matching.filter_eligible(decoded, grant_rounds, "origin_chain")


def same_chain_from_calls(calls_df: DataFrame) -> DataFrame:
    """Donation rows from eligible decoded calls; both hashes are the call hash."""
    return to_donation_shape(
        calls_df,
        {
            "route": F.lit(SAME_CHAIN),
            "tx_hash_origin": "tx_hash",
            "tx_hash_destination": "tx_hash",
            "to_address": F.lit(None),
            "message": F.lit(None),
            "fill_tx_hash": F.lit(None),
        },
    )


def combine_donations(cross: DataFrame, same: DataFrame) -> DataFrame:
    """Stack both donation tables; nothing is removed or merged."""
    return cross.unionByName(same, allowMissingColumns=True).select(DONATION_COLUMNS)


def with_scopes(donations: DataFrame) -> DataFrame:
    """Emit each donation once for its route and once for ``combined``, tagged ``scope``.

    Reports over all three tables then need one scan and one aggregation
    keyed by scope instead of three separate plans.
    """
    return donations.withColumn("scope", F.explode(F.array(F.col("route"), F.lit(COMBINED))))


_MATERIALIZED: dict[tuple, DataFrame] = {}
_MATERIALIZED_LOCK = threading.RLock()


def raw_fingerprint(spark: SparkSession, tables_dir: str) -> tuple:
    """Number, size and hash of path, size and modification time of the raw input files (listing only, no content read)."""
    paths = [table_path(tables_dir, name) for name in RAW_COLUMNS]
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    )
    return tuple(listing.first())


class DonationWorkload:
    """All intermediate tables of the donation workload over one folder of raw tables."""

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, raw=None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.raw = raw if raw is not None else RawTables(spark, tables_dir)

    # Cross-chain side.
    @cached_property
    def attestations(self) -> att_ops.IngestedAttestations:
        """Distinct attestations decoded into valid rows and a quarantine.

        For a folder of raw tables the deduplicated rows are written once with
        their decoded payloads, so the typed table, the quarantine and the
        audits share one shuffle and filter stored columns.
        """
        if self.tables_dir is None:
            return att_ops.ingest_attestations(self.raw.attestations)
        distinct = lambda: att_ops.distinct_attestations(self.raw.attestations)
        return att_ops.split_decoded(self.shared_table("decoded_attestations", lambda: att_ops.with_decoded_payload(distinct())))

    @cached_property
    def deposits(self) -> DataFrame:
        return explorer.ingest_deposits(self.raw.wrapper_txs)

    @cached_property
    def bridge_answers(self) -> DataFrame:
        return bridge.latest_bridge_answers(self.raw.bridge_responses)

    @cached_property
    def enriched_deposits(self) -> DataFrame:
        return bridge.enrich_deposits(self.deposits, self.bridge_answers)

    @cached_property
    def corrected_deposits(self) -> DataFrame:
        return bridge.apply_bridge_corrections(self.enriched_deposits, self.raw.bridge_corrections)

    @cached_property
    def eligible_attestations(self) -> DataFrame:
        return matching.filter_eligible(self.attestations.valid, self.raw.grant_rounds, "destination_chain")

    @cached_property
    def fill_matches(self) -> DataFrame:
        """Eligible attestations paired with their deposits; shared by the cross-chain table and its audits."""
        return self._shared_join("fill_matches", lambda: matching.match_fills(self.eligible_attestations, self.corrected_deposits))

    @cached_property
    def cross_chain(self) -> DataFrame:
        return cross_chain_from_matches(self.fill_matches)

    # Same-chain side.
    @cached_property
    def allocations(self) -> DataFrame:
        return explorer.ingest_allocations(self.raw.pool_calls)

    @cached_property
    def traced_calls(self) -> DataFrame:
        """Allocations with their latest input, receipt and decoded event; shared by the same-chain table and its audits."""
        return self._shared_join("traced_calls", lambda: calls.trace_calls(self.allocations, self.raw.call_inputs, self.raw.call_receipts))

    @cached_property
    def call_quarantine(self) -> DataFrame:
        """Calls whose allocation log exists but cannot be decoded."""
        return self.traced_calls.where(F.col("has_log") & ~F.col("decode_ok"))

    @cached_property
    def same_chain(self) -> DataFrame:
        return same_chain_from_calls(eligible_calls(self.traced_calls, self.raw.grant_rounds))

    # Both.
    @cached_property
    def combined(self) -> DataFrame:
        return combine_donations(self.cross_chain, self.same_chain)

    def shared_table(self, name: str, build) -> DataFrame:
        """``build()`` written once to the checkpoint folder and read back.

        Within one application, a folder whose raw files are unchanged (same
        paths, sizes and modification times) reuses the table already written
        under ``name``, so a series of reports builds each shared table once.
        """
        if self.tables_dir is None:
            return materialize(build())
        key = (
            self.spark.sparkContext.applicationId,
            self.tables_dir,
            name,
            raw_fingerprint(self.spark, self.tables_dir),
        )
        with _MATERIALIZED_LOCK:
            table = _MATERIALIZED.get(key)
            if table is None:
                table = materialize(build())
                _MATERIALIZED[key] = table
        return table

    def _shared_join(self, name: str, build) -> DataFrame:
        """A join result many reports read: written once for a folder of raw tables, a plain plan otherwise."""
        return build() if self.tables_dir is None else self.shared_table(name, build)

    @cached_property
    def combined_table(self) -> DataFrame:
        """The combined table for reports that read it many times.

        For a folder of raw tables both sides are stored already, so it is a
        view of them, which reads only the columns a report needs.
        """
        return self.combined if self.tables_dir is not None else self.shared_table("combined", lambda: self.combined)

    @cached_property
    def scoped(self) -> DataFrame:
        """Scoped rows over the stored donations, for reports that read them many times."""
        return with_scopes(self.combined_table)

    def donations(self, scope: str) -> DataFrame:
        """The donation table of one scope."""
        return {CROSS_CHAIN: self.cross_chain, SAME_CHAIN: self.same_chain, COMBINED: self.combined}[scope]
