"""Cut long lineages by writing an intermediate table to the cluster's shared folder.

Reports fan one donation table out into many aggregations.  Writing that
table once as Parquet keeps each report's plan small, lets every reader scan
only the columns and row groups it needs, and means that a lost executor's
work is re-read instead of recomputed from the raw inputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
#: Halves hex text, which most donation columns hold.
COMPRESSION = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """A fresh folder name below the session's checkpoint folder, or below its warehouse if none is set."""
    parent = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{parent.rstrip('/')}/stored/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str = COMPRESSION) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder now and return a DataFrame that reads it back."""
    spark = df.sparkSession
    folder = shared_folder(spark)
    df.write.option("compression", compression).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
