"""Donations straight from a folder of downloaded CSV files.

The files give the attestations and transactions; what bridge and chain nodes
answered for them comes from stored tables.  From there on the build is that of
:class:`DonationWorkload`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.functions.amounts import WEI_DIGITS
from grantscope.plans.donations import DonationWorkload
from grantscope.plans.materialize import materialize
from grantscope.sources import exports
from grantscope.sources.tables import RAW_COLUMNS, RawFrames


def as_raw(df: DataFrame, name: str) -> DataFrame:
    """``df`` with all columns of the raw table ``name``; those it lacks are null."""
    return df.select([(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in RAW_COLUMNS[name]])


def downloaded_workload(spark: SparkSession, folder: str, stored: dict[str, DataFrame]) -> DonationWorkload:
    """The donation build over the CSV files below ``folder``, laid out as ``exports.folder_lines`` says.

    ``stored`` gives ``bridge_responses``, ``call_inputs``, ``call_receipts``, ``bridge_corrections`` and
    ``grant_rounds``; one that is missing counts as empty.  Each file is parsed once.
    """
    lines = exports.folder_lines(spark, folder)
    transactions = materialize(exports.read_explorer_csv(lines))
    in_eth = F.concat(F.col("value_wei").cast("string"), F.lit(f"E-{WEI_DIGITS}"))
    renamed = transactions.withColumnsRenamed({"tx_hash": "txhash", "tx_status": "status"}).withColumn("value_in_eth", in_eth)
    raw = {
        "attestations": materialize(as_raw(exports.read_attestation_csv(lines), "attestations")),
        "wrapper_txs": as_raw(renamed.where(F.col("source") == "wrapper"), "wrapper_txs"),
        "pool_calls": as_raw(renamed.where(F.col("source") == "pool"), "pool_calls"),
    }
    work = DonationWorkload(spark, raw=RawFrames(spark, {name: as_raw(df, name) for name, df in stored.items()} | raw))
    work.traced_calls = materialize(work.traced_calls)  # read for the donations and for the quarantine
    return work
