"""Write the donation tables as header-bearing CSV folders and report their row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.plans.donations import COMBINED, CROSS_CHAIN, SAME_CHAIN
from grantscope.plans.store import VersionedStore


def label_chains(donations: DataFrame, chain_labels: DataFrame) -> DataFrame:
    """Add name and colour of the origin and destination chains; unknown ids give null.

    The labels table is a fixed dimension; Spark broadcasts it from its size
    statistics.
    """
    labels = chain_labels.select("chain_id", "name", "color")
    out = donations
    for side in ("origin_chain", "destination_chain"):
        renamed = labels.select(
            F.col("chain_id").alias(side), F.col("name").alias(f"{side}_name"), F.col("color").alias(f"{side}_color")
        )
        out = out.join(renamed, side, "left")
    return out.select(*donations.columns, "origin_chain_name", "origin_chain_color", "destination_chain_name", "destination_chain_color")


def export_donation_files(store: VersionedStore, combined: DataFrame, chain_labels: DataFrame) -> DataFrame:
    """Write cross-chain, same-chain and labelled combined tables as CSV; return ``(name, rows)``.

    ``combined`` should already be materialized so the three writes share one
    build.  Rows are counted as they are written.  All folders become current together.  A rerun writes fresh folders, and
    ``store.latest_path("exports/<name>")`` names the current one; earlier ones are never deleted here.
    """
    tables = {
        CROSS_CHAIN: combined.where(F.col("route") == CROSS_CHAIN),
        SAME_CHAIN: combined.where(F.col("route") == SAME_CHAIN),
        COMBINED: label_chains(combined, chain_labels),
    }
    value = F.col("value_in_eth")
    plain = F.replace(F.format_number(value, 18), F.lit(","), F.lit(""))  # a cast would print small values as 1E-9
    written = {name: store.stage_counted(f"exports/{name}", df.withColumn("value_in_eth", plain), fmt="csv", header="true") for name, df in tables.items()}
    store.commit([("table", f"exports/{name}", x.version, x.path) for name, x in written.items()])
    return store.spark.createDataFrame([(name, x.rows) for name, x in written.items()], "name string, rows bigint")
