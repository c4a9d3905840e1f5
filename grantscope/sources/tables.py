"""Read the raw input tables of the donation workload.

Each table lives in ``<tables_dir>/<name>.parquet``.  Readers select columns by
name with fixed types, so a scan reads only the columns a plan needs and later
joins never depend on inferred types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_TYPE = "array<struct<log_index:int,address:string,topics:array<string>,data:string>>"

# Column name and Spark type of every raw table, in storage order.
RAW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "attestations": [
        ("uid", "string"), ("chain_id", "bigint"), ("attester", "string"), ("recipient", "string"),
        ("txid", "string"), ("data", "string"), ("time", "bigint"), ("time_created", "bigint"),
    ],
    "wrapper_txs": [
        ("txhash", "string"), ("chain_id", "bigint"), ("blockno", "bigint"), ("unix_timestamp", "bigint"),
        ("datetime_utc", "string"), ("from_address", "string"), ("to_address", "string"),
        ("contract_address", "string"), ("value_in_eth", "string"), ("value_out_eth", "string"),
        ("value_wei", "string"), ("txn_fee_eth", "string"), ("txn_fee_wei", "string"),
        ("status", "string"), ("err_code", "string"), ("method", "string"),
    ],
    "bridge_responses": [
        ("origin_chain", "bigint"), ("tx_hash", "string"), ("http_status", "int"), ("body", "string"),
        ("fetched_at", "timestamp"),
    ],
    "bridge_corrections": [
        ("origin_chain", "bigint"), ("tx_hash", "string"), ("bridge_status", "string"), ("message", "string"),
        ("fill_tx_hash", "string"), ("destination_chain", "bigint"),
    ],
    "pool_calls": [
        ("txhash", "string"), ("chain_id", "bigint"), ("blockno", "bigint"), ("unix_timestamp", "bigint"),
        ("datetime_utc", "string"), ("from_address", "string"), ("to_address", "string"),
        ("contract_address", "string"), ("value_in_eth", "string"), ("value_out_eth", "string"),
        ("txn_fee_eth", "string"), ("status", "string"), ("err_code", "string"), ("method", "string"),
    ],
    "call_inputs": [("chain_id", "bigint"), ("tx_hash", "string"), ("input", "string"), ("fetched_at", "timestamp")],
    "call_receipts": [
        ("chain_id", "bigint"), ("tx_hash", "string"), ("status", "int"), ("logs", LOG_TYPE),
        ("fetched_at", "timestamp"),
    ],
    "grant_rounds": [("chain_id", "bigint"), ("round_id", "bigint"), ("name", "string")],
    "chain_labels": [("chain_id", "bigint"), ("name", "string"), ("color", "string")],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its columns cast to the fixed types."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return conform(df, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a raw table's columns by name and cast them to the fixed types."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in RAW_COLUMNS[name]])


class RawTables:
    """Lazily opened raw tables of one folder; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_COLUMNS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]


class RawFrames:
    """Raw tables given as DataFrames (for example accumulated batches); missing tables are empty."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        self.spark = spark
        self._frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_COLUMNS:
            raise AttributeError(name)
        if name not in self._frames:
            ddl = ", ".join(f"{c} {t}" for c, t in RAW_COLUMNS[name])
            self._frames[name] = self.spark.createDataFrame([], ddl)
        return self._frames[name]
