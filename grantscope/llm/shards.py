"""Cut documents into shards of nearly equal bytes by a histogram sort.

Documents are ordered by a hash of their text and then by id, so equal texts
stand together.  The bytes below candidate boundaries are counted exactly,
over all partitions at once, for a grid of boundaries.  Only the grid cells
that hold a wanted boundary are divided again, until every shard is as near
to its share as asked.  Then the documents are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.plans.materialize import materialize, shared_folder

SHARDS = 24
ROW_BYTES = 8
#: How far a boundary may lie from its ideal place, as a part of a shard.
TOLERANCE = 0.001
#: A grid divides a cell by as many bits of the key; a key has two 64-bit halves.
PROBE_BITS = 12
KEY_BITS = 128
#: Rows that one task numbers, on average.
CELL_ROWS = 5000


def row_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def sort_key(doc_id: Column, text: Column) -> Column:
    """32 hex digits whose text order is the sort order."""
    half = lambda x: F.lpad(F.hex(x), 16, "0")
    return F.concat(half(F.xxhash64(F.coalesce(text, F.lit("")))), half(F.coalesce(doc_id, F.lit(0))))


def splitters(keys: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[str]:
    """Key prefixes that begin shards 1, 2, ...; ``keys`` has ``(key, size)`` per row.

    Each round brings one row per grid cell to the driver: 4,096 for the first, and as many for each of the
    cells that still hold a boundary, which are fewer than there are shards.
    """
    digits = PROBE_BITS // 4
    total = keys.agg(F.sum("size")).first()[0] or 0
    ideal = {n: total * n / shards for n in range(1, shards)}
    found, open_cells, below = {}, {"": list(ideal)}, {"": 0}
    for width in range(digits, KEY_BITS // 4 + digits, digits):
        if not open_cells:
            break
        parent = F.substring("key", 1, width - digits)
        rows = keys if width == digits else keys.where(parent.isin(*open_cells))
        cells = sorted(tuple(r) for r in rows.groupBy(F.substring("key", 1, width)).agg(F.sum("size")).collect())
        deeper: dict[str, list[int]] = {}
        for up, wanted in open_cells.items():
            start = below[up]
            inner = [(c, s) for c, s in cells if c[: width - digits] == up]
            at = 0
            for n in wanted:
                while at < len(inner) - 1 and start + inner[at][1] <= ideal[n]:
                    start += inner[at][1]
                    at += 1
                cell, held = inner[at] if inner else ("", 0)
                near = min(ideal[n] - start, start + held - ideal[n])
                if near <= tolerance * total / shards or width >= KEY_BITS // 4:
                    first = ideal[n] - start <= start + held - ideal[n]
                    found[n] = cell if first else cell + "g"  # "g" sorts after every key of the cell
                else:
                    deeper.setdefault(cell, []).append(n)
                    below[cell] = start
        open_cells = deeper
    return [found[n] for n in sorted(found)]


def shard_of(key: Column, bounds: list[str]) -> Column:
    return sum((key >= F.lit(b)).cast("int") for b in bounds) if bounds else F.lit(0)


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, tolerance: float = TOLERANCE) -> None:
    """Write ``docs`` below ``folder``, one sub-folder ``shard=N`` for each shard, with a ``slot`` column.

    Slots count from 0 in each shard without gaps.  A null text counts as empty.  A document larger than a
    shard fills one alone.  Rows that repeat text and doc_id fall into one shard, whatever its size.
    """
    keys = materialize(docs.select("doc_id", sort_key(F.col("doc_id"), F.col("text")).alias("key"), row_size(F.col("text")).alias("size")))
    bounds = splitters(keys, shards, tolerance)
    cells = keys.count() // (shards * CELL_ROWS) + 1
    cell = lambda key: F.pmod(F.xxhash64(key), F.lit(cells))
    held = keys.groupBy(shard_of(F.col("key"), bounds).alias("shard"), cell(F.col("key")).alias("cell")).count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select(F.col("shard").alias("_shard"), F.col("cell").alias("_cell"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    keyed = docs.select(F.struct(*[docs[c] for c in own]).alias("row"), sort_key(docs["doc_id"], docs["text"]).alias("key"))
    placed = keyed.select("row", "key", shard_of(F.col("key"), bounds).alias("shard"), cell(F.col("key")).alias("cell"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key")) - 1
    numbered = placed.withColumn("within", within).join(starts, (F.col("shard") == F.col("_shard")) & (F.col("cell") == F.col("_cell")))
    numbered.select("row.*", (F.col("_start") + F.col("within")).alias("slot"), "shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark, tables_dir: str) -> DataFrame:
    """Shard and slot of every row of the ``documents`` table, read back from the shards written."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), shared_folder(spark)
    write_shards(docs.select("doc_id", "text"), folder)
    written = spark.read.schema("doc_id long, text string, slot long, shard int").parquet(folder)
    return written.select(
        "doc_id",
        row_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
