"""Merge newly arrived raw rows into the stored combined donation table.

Everything is stored in parts by a hash of the key it is joined on, and a batch
reads and rewrites only the parts that its own keys fall into:

* raw rows are appended, by deposit, by call, or by the transaction that an
  attestation names;
* deposits with a bridge fill are kept by that fill, next to the attestations
  they belong to;
* donations are rebuilt part by part: cross-chain ones from the attestations
  and fills of a part, same-chain ones from its calls, inputs and receipts.

So a late answer or correction changes its deposit's part, and that the parts
of the fills it had and has.  Newly eligible rounds touch all parts.

A part is written by as many tasks as its size asks for, so that no task grows
with the store.

All folders of a batch become visible with one ledger append.  A batch already
in the ledger is skipped, and a run stopped before that leaves nothing visible,
so reruns and restarts converge on the table a full build gives.  A batch
remembers the newest batch it was merged after.  If another loader has committed
one meanwhile, it is merged again.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import matching
from grantscope.plans.donations import (
    DONATION_SCHEMA,
    DonationWorkload,
    cross_chain_from_matches,
)
from grantscope.plans.materialize import COMPRESSION
from grantscope.plans.store import VersionedStore, new_version
from grantscope.sources.tables import RAW_COLUMNS, RawFrames, conform

#: Names how many parts each side is stored in, which has to stay the same for the life of a store.
PARTS_SETTING = "spark.grantscope.parts"
PARTS = 16
RAW_WRITERS = 4
CROSS, SAME, FILLS = "donations/cross_chain", "donations/same_chain", "fills"
DEPOSIT_TABLES = ("wrapper_txs", "bridge_responses", "bridge_corrections")
CALL_TABLES = ("pool_calls", "call_inputs", "call_receipts")
FILL_COLUMNS = list(matching.DEPOSIT_SIDE)
#: ``part`` is that of the fill; the folder is that of the deposit.
FILL_SCHEMA = [(c, {"origin_chain": "bigint", "corrected": "boolean"}.get(c, "string")) for c in FILL_COLUMNS] + [("part", "int")]


def raw_key(name: str) -> list[Column]:
    """What decides the part of a raw row: the key by which it is joined."""
    if name == "attestations":
        return [F.lower(F.coalesce("txid", "uid"))]
    if name == "grant_rounds":
        return [F.lit(0)]
    chain, tx = ("origin_chain", "tx_hash") if name.startswith("bridge") else ("chain_id", "tx_hash" if name.startswith("call") else "txhash")
    return [F.col(chain), F.lower(tx)]


def schema_of(columns: Iterable[tuple[str, str]]) -> str:
    return ", ".join(f"{c} {t}" for c, t in columns)


class PendingBatch:
    """A batch whose data is written but not yet visible; ``commit`` publishes it.

    ``removed`` and ``added`` are the donation rows the batch takes out of and
    puts into the stored table, for maintaining aggregates incrementally.  They
    are those of whole parts, so a donation that stays as it was is in both.
    """

    def __init__(self, store: VersionedStore, entries: list[tuple[str, str, str, str]], removed: DataFrame, added: DataFrame, base: str | None):
        self.store = store
        self.entries = entries
        self.removed = removed
        self.added = added
        self.base = base

    def commit(self) -> bool:
        """Publish the batch, unless another one has been published since it was merged."""
        if self.store.newest("batch") != self.base:
            return False
        self.store.commit(self.entries)
        return True


class IncrementalDonationLoader:
    """The stored combined donation table, kept current batch by batch."""

    def __init__(self, spark: SparkSession, store: VersionedStore, static: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.store = store
        self.parts = int(spark.conf.get(PARTS_SETTING, str(PARTS)))
        self._appended: set[str] = set()  # raw tables of the batch being merged, which the ledger may not name yet
        self.static = {name: conform(df, name) for name, df in (static or {}).items() if name in RAW_COLUMNS}

    def is_processed(self, batch_id: str) -> bool:
        return not self.store.ledger().where((F.col("kind") == "batch") & (F.col("name") == batch_id)).isEmpty()

    def _part_of(self, *key: Column) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.parts)).cast("int")

    def _read(self, name: str, paths: Iterable[str], columns: list[tuple[str, str]]) -> DataFrame:
        """Rows in some of the folders of a table that is stored in parts."""
        paths, schema = list(paths), schema_of(columns)
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.store.root}/{name}").parquet(*paths)
        return rows.select([c for c, _ in columns])

    def _donations(self, paths: dict[str, Iterable[str]]) -> DataFrame:
        return self._read(CROSS, paths[CROSS], DONATION_SCHEMA).unionByName(self._read(SAME, paths[SAME], DONATION_SCHEMA))

    def table(self) -> DataFrame:
        return self._donations({name: self.store.current_parts(name).values() for name in (CROSS, SAME)})

    def _append(self, name: str, rows: DataFrame, version: str) -> set[int]:
        """Store a batch's rows of one raw table; returns the parts they fall into."""
        root = f"{self.store.root}/raw/{name}"
        # Each task sorts its own rows into the parts: raw rows are the longest there are, so they aren't exchanged for fewer files.
        conform(rows, name).withColumn("part", self._part_of(*raw_key(name))).withColumn("version", F.lit(version)).write.option(
            "compression", COMPRESSION
        ).partitionBy("version", "part").mode("append").parquet(root)
        written = self.spark.read.schema(schema_of([("version", "string"), ("part", "int")])).parquet(root).where(F.col("version") == version)
        return {r["part"] for r in written.select("part").distinct().collect()}

    def _raw(self, names: Iterable[str], parts: set[int], version: str) -> dict[str, DataFrame]:
        """Visible rows of raw tables in some parts, and those of the batch being merged."""
        found = {}
        ledger = self.store.ledger()
        visible = ledger.where(F.col("kind") == "batch").select("version").unionByName(self.spark.createDataFrame([(version,)], "version string"))
        stored = {r["name"] for r in ledger.where(F.col("kind") == "raw").select("name").distinct().collect()} | self._appended
        for name in names:
            if name in self.static:
                found[name] = self.static[name].where(self._part_of(*raw_key(name)).isin(*parts))
            elif name in stored:
                schema = schema_of([*RAW_COLUMNS[name], ("version", "string"), ("part", "int")])
                rows = self.spark.read.schema(schema).parquet(f"{self.store.root}/raw/{name}").where(F.col("part").isin(*parts))
                found[name] = rows.join(visible, "version", "left_semi").drop("version", "part")
        return found

    def _replace(self, name: str, rows: DataFrame, parts: set[int], version: str) -> tuple[list[tuple[str, str, str, str]], dict[int, str]]:
        """Write ``rows``, which have a ``stored`` column, as the new content of ``parts``; returns ledger entries and paths."""
        path = f"{self.store.root}/{name}/version={version}"
        rows.hint("rebalance", "stored").write.option("compression", COMPRESSION).partitionBy("stored").parquet(path)
        filled = {r["stored"] for r in self.spark.read.schema("stored int").parquet(path).distinct().collect()}
        paths = {part: f"{path}/stored={part}" if part in filled else "" for part in parts}
        return [("part", f"{name}#{part}", version, to) for part, to in paths.items()], {p: x for p, x in paths.items() if x}

    def prepare(self, batch_id: str, batch: dict[str, DataFrame]) -> PendingBatch | None:
        """Write the batch's raw rows and the parts it changes; return the pending commit, or None if already done."""
        if self.is_processed(batch_id):
            return None
        base, version = self.store.newest("batch"), new_version()
        names = [n for n in batch if n in RAW_COLUMNS and n != "chain_labels" and n not in self.static]
        with ThreadPoolExecutor(max_workers=RAW_WRITERS) as pool:
            touched = dict(zip(names, pool.map(lambda n: self._append(n, batch[n], version), names)))
        self._appended = set(names)
        entries = [("raw", name, version, f"{self.store.root}/raw/{name}") for name in names]
        of = lambda tables: set().union(*(touched.get(x, set()) for x in tables))
        every = set(range(self.parts)) if touched.get("grant_rounds") else set()
        rounds = self._raw(["grant_rounds"], set(range(self.parts)), version)

        fill_entries, fills, moved = self._merge_fills(batch, of(DEPOSIT_TABLES), version)
        cross_parts, same_parts = of(["attestations"]) | moved | every, of(CALL_TABLES) | every
        removed, added = {CROSS: [], SAME: []}, {CROSS: [], SAME: []}
        for name, parts, build in ((CROSS, cross_parts, lambda x: self._cross(x, rounds, fills, version)), (SAME, same_parts, lambda x: self._same(x, rounds, version))):
            if parts:
                new, paths = self._replace(name, build(parts), parts, version)
                entries += new
                added[name] = list(paths.values())
                removed[name] = [path for part, path in self.store.current_parts(name).items() if part in parts]
        entries += [*fill_entries, ("batch", batch_id, version, self.store.root)]
        return PendingBatch(self.store, entries, self._donations(removed), self._donations(added), base)

    def load(self, batch_id: str, batch: dict[str, DataFrame]) -> DataFrame:
        """Merge one batch (skipped if already processed) and return the stored table."""
        while (pending := self.prepare(batch_id, batch)) and not pending.commit():
            pass
        return self.table()

    def _merge_fills(self, batch: dict[str, DataFrame], parts: set[int], version: str) -> tuple[list[tuple[str, str, str, str]], list[str], set[int]]:
        """Rebuild the deposits of ``parts``.

        Returns ledger entries, all current folders of deposits by fill, and the parts of the fills that the batch's own
        deposits had or have.
        """
        current = self.store.current_parts(FILLS)
        if not parts:
            return [], list(current.values()), set()
        deposits = DonationWorkload(self.spark, raw=RawFrames(self.spark, self._raw(DEPOSIT_TABLES, parts, version))).corrected_deposits
        filled = deposits.where(F.col("fill_tx_hash").isNotNull()).select(
            *FILL_COLUMNS, self._part_of(F.col("fill_tx_hash")).alias("part"), self._part_of(F.col("origin_chain"), F.col("tx_hash")).alias("stored")
        )
        entries, new = self._replace(FILLS, filled, parts, version)
        keys = None
        for name in DEPOSIT_TABLES:
            if name in batch and name not in self.static:
                chain, tx = ("chain_id", "txhash") if name == "wrapper_txs" else ("origin_chain", "tx_hash")
                # A number in place of the hash text; two deposits with the same one only rebuild a part too many.
                own = batch[name].select(F.xxhash64(F.col(chain).cast("bigint"), F.lower(tx)).alias("deposit"))
                keys = own if keys is None else keys.unionByName(own)
        both = self._read(FILLS, [*new.values(), *(current[x] for x in parts if x in current)], FILL_SCHEMA)
        both = both.select("part", F.xxhash64("origin_chain", "tx_hash").alias("deposit"))
        moved = {r["part"] for r in both.join(keys.distinct(), "deposit", "left_semi").select("part").distinct().collect()}
        return entries, [*new.values(), *(path for part, path in current.items() if part not in parts)], moved

    def _cross(self, parts: set[int], rounds: dict[str, DataFrame], fills: list[str], version: str) -> DataFrame:
        work = DonationWorkload(self.spark, raw=RawFrames(self.spark, self._raw(["attestations"], parts, version) | rounds))
        deposits = self._read(FILLS, fills, FILL_SCHEMA).where(F.col("part").isin(*parts))
        matches = cross_chain_from_matches(matching.match_fills(work.eligible_attestations, deposits))
        return matches.withColumn("stored", self._part_of(F.coalesce("tx_hash_destination", F.lower("uid"))))

    def _same(self, parts: set[int], rounds: dict[str, DataFrame], version: str) -> DataFrame:
        work = DonationWorkload(self.spark, raw=RawFrames(self.spark, self._raw(CALL_TABLES, parts, version) | rounds))
        return work.same_chain.withColumn("stored", self._part_of(F.col("origin_chain"), F.col("tx_hash_origin")))
