"""A versioned table store on shared storage, using only DataFrame reads and writes.

Every write goes to a fresh folder; a write becomes visible only when a row
naming it is added to the store's ledger.  Each commit is a folder of its own
in the ledger, so writers never touch each other's files.  Readers take the
newest committed version, so a rerun replaces what readers see without deleting
anything, and a job stopped half-way leaves nothing visible.
"""

from __future__ import annotations

import datetime
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

OUTPUT_SETTING = "spark.grantscope.output.dir"
LEDGER_SCHEMA = "kind string, name string, version string, path string, committed_at timestamp"


def output_root(spark: SparkSession) -> str:
    """Where jobs write: ``spark.grantscope.output.dir``, else ``grantscope`` under the warehouse folder."""
    configured = spark.conf.get(OUTPUT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/grantscope"


def new_version() -> str:
    """A version id that sorts by time and never repeats."""
    now = datetime.datetime.now(datetime.timezone.utc)
    return now.strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class Written(NamedTuple):
    """A version written but not committed, its rows, and the nulls of each column that has any."""

    version: str
    path: str
    rows: int
    nulls: dict[str, int]


class VersionedStore:
    """Named tables under one root, each with committed versions listed in a ledger."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/_ledger"

    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.ledger_path}/*")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def commit(self, entries: list[tuple[str, str, str, str]]) -> None:
        """Add ledger rows ``(kind, name, version, path)``, which become visible together."""
        now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        rows = [(k, n, v, p, now) for k, n, v, p in entries]
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.parquet(f"{self.ledger_path}/{new_version()}")

    def stage(self, name: str, df: DataFrame, fmt: str = "parquet", **options) -> tuple[str, str]:
        """Write ``df`` to a fresh version folder without committing it; returns (version, path)."""
        version = new_version()
        path = f"{self.root}/{name}/v={version}"
        df.write.format(fmt).options(**options).mode("errorifexists").save(path)
        return version, path

    def stage_counted(self, name: str, df: DataFrame, fmt: str = "parquet", **options) -> Written:
        """Like :meth:`stage`, with rows and nulls counted by the write itself, so nothing is read again for them."""
        seen = Observation()
        nulls = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls_{i}") for i, c in enumerate(df.columns)]
        version, path = self.stage(name, df.observe(seen, F.count(F.lit(1)).alias("rows"), *nulls), fmt, **options)
        found = seen.get
        counts = {c: found[f"nulls_{i}"] for i, c in enumerate(df.columns)}
        return Written(version, path, found["rows"], {c: n for c, n in counts.items() if n})

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", **options) -> str:
        """Write and commit a new version of ``name``; returns its path."""
        version, path = self.stage(name, df, fmt, **options)
        self.commit([("table", name, version, path)])
        return path

    def latest_path(self, name: str) -> str | None:
        row = (
            self.ledger()
            .where((F.col("kind") == "table") & (F.col("name") == name))
            .agg(F.max(F.struct("version", "path")).alias("v"))
            .first()
        )
        return row["v"]["path"] if row and row["v"] else None

    def newest(self, kind: str) -> str | None:
        """Version of the newest ledger row of one kind."""
        return self.ledger().where(F.col("kind") == kind).agg(F.max("version")).first()[0]

    def current_parts(self, name: str) -> dict[int, str]:
        """Folder of each part of a table that is stored in parts; empty parts are left out."""
        rows = self.ledger().where((F.col("kind") == "part") & F.startswith("name", F.lit(f"{name}#")))
        latest = rows.groupBy("name").agg(F.max(F.struct("version", "path")).alias("v")).select("name", "v.path").collect()
        return {int(r["name"].rpartition("#")[2]): r["path"] for r in latest if r["path"]}

    def read(self, name: str, fmt: str = "parquet", schema: str | None = None, **options) -> DataFrame | None:
        path = self.latest_path(name)
        if path is None:
            return None
        reader = self.spark.read.format(fmt).options(**options)
        if schema:
            reader = reader.schema(schema)
        return reader.load(path)
