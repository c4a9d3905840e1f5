"""Streaming reads of raw tables landing as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.sources.tables import RAW_COLUMNS


def raw_ddl(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in RAW_COLUMNS[name])


TABLE_TAG = "_table"


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one raw table from ``folder``: files, or folders of files, named ``<name>*.parquet``."""
    reader = spark.readStream.schema(raw_ddl(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{name}*.parquet")


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream holding rows of several raw tables: ``_table`` names the table, one struct column per table."""
    struct_types = {name: "struct<" + ",".join(f"{c}:{t}" for c, t in RAW_COLUMNS[name]) + ">" for name in streams}
    parts = []
    for name, df in streams.items():
        cols = [F.lit(name).alias(TABLE_TAG)]
        for other in streams:
            if other == name:
                cols.append(F.struct(*df.columns).alias(other))
            else:
                cols.append(F.lit(None).cast(struct_types[other]).alias(other))
        parts.append(df.select(cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def split_tagged(batch: DataFrame, names) -> dict[str, DataFrame]:
    """The per-table DataFrames of one micro-batch of a tagged union."""
    return {name: batch.where(F.col(TABLE_TAG) == F.lit(name)).select(f"{name}.*") for name in names}
