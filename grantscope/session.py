"""Build a SparkSession with settings suited to this workload.

On a cluster, pass the cluster's own master and settings; the defaults here
only fill in what is unset.  ``spark.checkpoint.dir`` must name shared
storage; it is never invented here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming deduplication keeps one entry per attestation uid; RocksDB keeps that state on local
    # disk per partition instead of in executor memory, and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "grantscope", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the workload defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
