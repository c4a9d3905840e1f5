"""Context-triggered piecewise hashing: fingerprints that show how alike two texts are.

A hash of the last few bytes decides where a piece of text ends, so an edit
moves only the boundaries near it.  Each piece becomes one letter.  A
fingerprint holds the letters for several block sizes, each twice the one
before, and two fingerprints are compared by edit distance at the smallest
block size that both have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.words import slices

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
WINDOW = 8
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MOST_PIECES = 64
#: Letters in a row that two signatures must share to be alike at all; half of a signature under twice as many.
COMMON_RUN = 4
#: Block sizes of a fingerprint.
LEVELS = 4
#: Runs of neighbouring ids per shuffle partition.
RANGES = 4


def fingerprint(text: str | None) -> str:
    """``level:letters:letters:...``: a piece ends where a window hash starts with ``level`` zero bits, one more, and so on.

    ``level`` is the lowest, from 1, that gives at most 64 pieces.  A null text counts as empty.
    """
    data = (text or "").encode()
    size = max(0, len(data) - WINDOW + 1)
    rolled = np.empty(size, np.uint64)
    for start in range(min(WINDOW, size)):
        part = rolled[start::WINDOW]
        part[:] = np.frombuffer(data, "<u8", len(part), start)
    rolled *= MULTIPLIER
    first = max(1, (size // MOST_PIECES).bit_length() - 2)
    while True:
        ends = np.flatnonzero(rolled < np.uint64(1 << (64 - first)))
        if len(ends) >= MOST_PIECES or first == 1:
            break
        first -= 1
    zeros = 64 - np.ceil(np.log2(rolled[ends].astype(np.float64) + 1)).astype(np.int64)
    level = first
    while np.count_nonzero(zeros >= level) >= MOST_PIECES:
        level += 1
    return ":".join([str(level), *(_letters(data, ends[zeros >= x] + WINDOW) for x in range(level, level + LEVELS))])


def _letters(data: bytes, ends: np.ndarray) -> str:
    """One letter for each piece of ``data`` between the places in ``ends``."""
    cuts = [0, *ends.tolist()]
    if cuts[-1] < len(data):
        cuts.append(len(data))
    return "".join(LETTERS[xxhash.xxh32_intdigest(data[a:b]) & 63] for a, b in zip(cuts, cuts[1:]))


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1: the share of letters that edits would leave, at the block size that both fingerprints have.

    0 if they have none in common, or no run of letters.  Two empty texts are alike.
    """
    parts = [F.split(x, ":") for x in (one, other)]
    levels = [x[0].cast("int") for x in parts]
    shared = F.greatest(*levels)
    a, b = (F.get(x, shared - level + 1) for x, level in zip(parts, levels))
    shorter = F.least(F.length(a), F.length(b))
    run = F.least(F.lit(COMMON_RUN), F.ceil(shorter / 2)).cast("int")
    runs = lambda x: F.transform(F.sequence(F.lit(1), F.length(x) - run + 1), lambda i: F.substring(x, i, run))
    share = 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))
    return F.when(a == b, 1.0).when((shorter > 0) & F.arrays_overlap(runs(a), runs(b)), share).otherwise(0.0)


def with_next(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` dealt out in runs of neighbouring ids, each followed by the row after it.

    ``(run, border, doc_id, text)``, sorted within partitions; ``border`` is 1 for the copy of the next run's
    first document, and the first run follows the last.  A null doc_id comes before all others.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"))
    count = RANGES * partitions
    cuts = rows.stat.approxQuantile("key", [n / count for n in range(1, count)], 0.25 / count)
    cuts = sorted({int(x) for x in cuts}) or [0]
    # A run is found in two steps, so that the work for each row grows with the square root of their number.
    step = int(len(cuts) ** 0.5) + 1
    groups = [cuts[at : at + step] for at in range(0, len(cuts), step)]
    longs = lambda values: F.array(*[F.lit(x).cast("long") for x in values])
    passed = lambda values: F.size(F.filter(values, lambda x: x <= F.col("key")))
    group = F.greatest(F.lit(1), passed(longs([g[0] for g in groups])))
    placed = rows.withColumn("group", group).withColumn("run", (F.col("group") - 1) * step + passed(F.element_at(F.array(*map(longs, groups)), F.col("group"))))
    first = sorted(tuple(r) for r in placed.groupBy("run").agg(F.min("key")).collect())  # one row per run
    before = [(key, first[at - 1][0]) for at, (_, key) in enumerate(first)]
    links = F.broadcast(spark.createDataFrame(before, "first long, before int"))  # one row per run
    homes = F.array(F.struct("run", F.lit(0).alias("border")))
    copied = F.when(F.col("before").isNull(), homes).otherwise(F.concat(homes, F.array(F.struct(F.col("before").alias("run"), F.lit(1).alias("border")))))
    dealt = placed.join(links, F.col("key") == F.col("first"), "left").select(F.explode(copied).alias("to"), "doc_id", "text")
    return dealt.select("to.*", "doc_id", "text").repartition(partitions, "run").sortWithinPartitions("run", "border", "doc_id", "text")


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints per row of ``docs(doc_id, text)``, and how alike they are to an edited text's and the next one's.

    The edited text is half the document and half the next one in order of doc_id; the first follows the
    last.  Null texts are empty, rows that repeat a doc_id follow each other in order of text, and an only
    document follows itself.  Other columns are ignored.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, last = None, None
        for part in slices(batches, "text"):
            done: list[tuple] = []
            for new_run, border, doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                text = text or ""
                mark = fingerprint(text)
                if last and new_run == run:
                    changed = edited(last[1], text)
                    done.append((last[0], len(last[1]), hashlib.sha256(changed.encode()).hexdigest(), last[2], fingerprint(changed), mark))
                run, last = new_run, None if border else (doc_id, text, mark)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], pa.int64() if i < 2 else pa.string()) for i in range(len(names))], names)

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marks = with_next(chosen).mapInArrow(compute, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string")
    return marks.select(
        *names[:5],
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark, tables_dir: str) -> DataFrame:
    """Fingerprints of every row of the ``documents`` table."""
    return compare_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
