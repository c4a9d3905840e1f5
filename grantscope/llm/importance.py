"""Draws documents whose words are distributed like those of a target corpus.

Words and pairs of neighbouring words are hashed to buckets.  A bucket gains by being more frequent in the target
than among the documents; a document's weight is its mean gain.  Adding seeded Gumbel noise to the weight and taking
the highest scores draws without replacement in proportion to importance.  The lowest score that is drawn is found
by halving the range of scores, each time with one exact count over all documents.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm.words import slices, split_words
from grantscope.plans.materialize import materialize

BUCKETS = 10_000
PERCENT = 25
LEAST_WORDS = 20
SEED = 7
#: Gains, weights and scores are whole thousandths.
SCALE = 1000

#: Lower-cases A-Z and blanks every other ASCII character that is no letter or digit.
PLAIN = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in bytes(range(256)).lower())
#: Longest word, with the space before it, whose checksum is joined to that of the word before by table.
TABLED = 48


def _appended_zeros() -> np.ndarray:
    """``[n, k, b]``: what byte ``k`` of a CRC-32, holding ``b``, turns into when ``n`` zero bytes are appended."""
    step = np.array([zlib.crc32(bytes([x ^ 255])) ^ 0xFF000000 for x in range(256)], np.uint32)
    table = np.empty((TABLED + 1, 4, 256), np.uint32)
    table[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(TABLED):
        table[n + 1] = step[table[n] & 255] ^ (table[n] >> 8)
    return table


ZEROS = _appended_zeros()


def plain_texts(texts: pa.Array) -> pa.Array:
    """``texts`` as runs of letters, digits and non-ASCII characters between spaces; null becomes empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    flat = data.slice(bounds[0], bounds[-1] - bounds[0]).to_pybytes() if data else b""
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer((bounds - bounds[0]).tobytes()), pa.py_buffer(flat.translate(PLAIN)))


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words, then bucket and text of every feature.

    Features are words and pairs of neighbours joined by a space; a bucket is the feature's CRC-32 modulo ``buckets``.
    """
    words = split_words(plain_texts(texts))
    counts = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    if not len(owner):
        return counts, owner, owner
    listed = [x.as_py().encode() for x in words.vocabulary]
    alone = np.array([zlib.crc32(x) for x in listed], np.uint32)[words.codes]
    spaced = np.array([zlib.crc32(b" " + x) for x in listed], np.uint32)
    first = np.flatnonzero(owner[1:] == owner[:-1])
    left, following = alone[first], words.codes[first + 1]
    length = np.array([len(x) + 1 for x in listed])[following]
    short = np.minimum(length, TABLED)
    pairs = spaced[following]
    for k in range(4):
        pairs = pairs ^ ZEROS[short, k, (left >> np.uint32(8 * k)) & np.uint32(255)]
    for at in np.flatnonzero(length > TABLED):
        pairs[at] = zlib.crc32(b" " + listed[following[at]], int(left[at]))
    return counts, np.concatenate([alone, pairs]) % np.uint32(buckets), np.concatenate([owner, owner[first]])


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts of ``docs(text)`` fall into each bucket."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for part in slices(batches, "text"):
            totals += np.bincount(feature_buckets(part.column(0), buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(totals)], ["bucket", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    totals = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():  # one row per bucket
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of each bucket's share in the target over its share in the source, with one more of each bucket in both."""
    whole_source, whole_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratios = (((t + 1) * whole_source) / ((s + 1) * whole_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(SCALE * math.log(x)) for x in ratios], np.int64)


def gumbel_noise(doc_id: int | None, seed: int = SEED) -> int:
    """The same for every run with one seed and id."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((h + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` per row of ``docs(doc_id, text)``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts, buckets, owner = feature_buckets(part.column(1), len(gains))
            features = np.bincount(owner, minlength=len(counts))
            order = np.argsort(owner, kind="stable")
            summed = np.concatenate([[0], np.cumsum(gains[buckets[order]])])[np.concatenate([[0], np.cumsum(features)])]
            weight = np.diff(summed) // np.maximum(features, 1)
            noise = np.array([gumbel_noise(x, seed) for x in part.column(0).to_pylist()], np.int64)
            columns = [part.column(0), *map(pa.array, (counts, features, weight, weight + noise))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def smallest(low: int, high: int, enough: Callable[[int], bool]) -> int:
    """Smallest number from ``low`` to ``high`` that is ``enough``; all above it are too, and ``high`` is."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, ... in ``order``: parts of the order are sorted apart, and each starts after those before it."""
    parts = materialize(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per part
    before = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.withColumn("place", place).join(before, "part").withColumn("rank", (F.col("place") + F.col("before")).cast("long"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` per row of ``docs(doc_id, text)``, to resemble ``target(text)``.

    Of the documents with at least ``least_words`` words, ``percent`` are drawn (rounded down); ``rank`` counts them
    from the highest score, ties by smaller doc_id, and is null for all others.  Null texts have no words, and texts
    without words weigh 0.  Rows that repeat a doc_id compete one by one; a null doc_id comes last among ties.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    scored = materialize(score_documents(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)), seed))
    tie, score = F.coalesce("doc_id", F.lit(2**63 - 1)), F.col("score")
    able = F.col("n_words") >= least_words
    low, high, first, last, among = scored.where(able).agg(F.min(score), F.max(score), F.min(tie), F.max(tie), F.count("*")).first()
    wanted = among * percent // 100
    drawn = F.lit(False)
    if wanted:
        count = lambda condition: scored.where(able & condition).count()
        # Scores are negated, since fewer are drawn the higher the lowest score.
        lowest = -smallest(-high, -low, lambda x: count(score >= -x) >= wanted)
        missing = wanted - count(score > lowest)
        last_tied = smallest(first, last, lambda x: count((score == lowest) & (tie <= x)) >= missing)
        drawn = able & ((score > lowest) | ((score == lowest) & (tie <= last_tied)))
    ranked = numbered(scored.where(drawn), F.desc("score"), F.asc_nulls_last("doc_id"))
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))  # rows that repeat the last document may be too many
    kept = ["doc_id", "n_features", "weight", "score"]
    rest = scored.where(~drawn).select(*kept, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*kept, rank.alias("rank")).unionByName(rest)


def resampled_documents(spark, tables_dir: str) -> DataFrame:
    """Draws from ``documents`` what resembles the texts of ``benchmark``."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
