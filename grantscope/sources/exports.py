"""Typed tables from downloaded CSV exports, read from a folder or stored line by line.

Columns are found by the names in each file's header, so files of different
layouts can be read together.  Files overlap, and a record that several of them
hold is kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.functions.amounts import AMOUNT_TYPE, eth_text_to_wei, wei_text_to_wei

BYTE_ORDER_MARK = "﻿"
#: One field of a CSV line and what ends it; a quoted field doubles the quotes inside it.
FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*)(?:,|$)'
#: Columns that every header of some layout has, and no row has as a value.
HEADER_NAMES = ("Txhash", "txid")


def _fields(line: Column) -> Column:
    """Fields of a CSV line, quotes included, however many there are; a carriage return at its end belongs to none of them."""
    return F.regexp_extract_all(F.regexp_replace(line, r"\r\z", ""), F.lit(FIELD), F.lit(1))


def _unquoted(field: Column) -> Column:
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) > 1)
    return F.when(quoted, F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)


def _names(line: Column) -> Column:
    return F.transform(_fields(F.regexp_replace(line, f"\\A{BYTE_ORDER_MARK}", "")), _unquoted)


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_id, source, chain_id, line_no, line)`` for the CSV files below ``folder``.

    Files lie in ``source=<wrapper, pool or attestations>/chain_id=<chain>`` or deeper, under any name.  ``line_no`` is 1
    for a file's header, which is known by its names, and 2 for all other lines.
    """
    files = spark.read.option("lineSep", "\n").text(folder)
    maybe = F.lit(False)
    for name in HEADER_NAMES:
        maybe = maybe | F.contains("value", F.lit(name))
    header = maybe & F.arrays_overlap(_names(F.col("value")), F.array(*map(F.lit, HEADER_NAMES)))
    return files.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("source").cast("string").alias("source"),
        F.col("chain_id").cast("bigint").alias("chain_id"),
        F.when(header, 1).otherwise(2).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def by_header(lines: DataFrame) -> DataFrame:
    """``lines(file_id, source, chain_id, line_no, line)`` without headers, and with the ``names`` and ``fields`` of each line."""
    headers = lines.where(F.col("line_no") == 1).groupBy("file_id").agg(F.min(_names(F.col("line"))).alias("names"))
    return lines.where(F.col("line_no") > 1).join(headers, "file_id").select("source", "chain_id", "names", _fields(F.col("line")).alias("fields"))


def value(name: str) -> Column:
    """The field below the first column called ``name``; null if it is empty or the file has no such column."""
    at = F.array_position("names", F.lit(name)).cast("int") - 1
    return F.nullif(_unquoted(F.get("fields", at)), F.lit(""))


def read_explorer_csv(lines: DataFrame) -> DataFrame:
    """Transactions of wrapper and pool exports, one row per source, chain and hash, whatever their method or status."""
    rows = by_header(lines.where(F.col("source").isin("wrapper", "pool"))).select(
        "source",
        "chain_id",
        F.lower(value("Txhash")).alias("tx_hash"),
        value("UnixTimestamp").try_cast("bigint").alias("unix_timestamp"),
        F.lower(value("From")).alias("from_address"),
        F.lower(value("To")).alias("to_address"),
        F.coalesce(eth_text_to_wei(value("Value_IN(ETH)")), wei_text_to_wei(value("Value"))).cast(AMOUNT_TYPE).alias("value_wei"),
        value("Status").alias("tx_status"),
        value("Method").alias("method"),
    )
    return rows.where(F.col("tx_hash").isNotNull()).dropDuplicates(["source", "chain_id", "tx_hash"])


def read_attestation_csv(lines: DataFrame) -> DataFrame:
    """Attestation records as downloaded, one row per id."""
    rows = by_header(lines.where(F.col("source") == "attestations")).select(
        value("id").alias("uid"),
        "chain_id",
        *[value(x).alias(x) for x in ("attester", "recipient", "txid", "data")],
        value("time").try_cast("bigint").alias("time"),
        value("timeCreated").try_cast("bigint").alias("time_created"),
    )
    return rows.where(F.col("uid").isNotNull()).dropDuplicates(["uid"])
