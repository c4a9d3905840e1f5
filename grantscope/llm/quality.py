"""Quality rules: plain text statistics, then a likelihood ratio between trusted text and the whole corpus.

Runs of letters and digits, runs of other signs, and pairs of neighbours among
both are hashed to buckets.  Their counts in trusted documents
and in all documents give two multinomials, and a document's score is the mean
log ratio of the two over these features.  Every document is held against
the same threshold, so a verdict never depends on chance or on other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.words import Words, extend, hash_words, mix, slices, split_words

SIGNS = r"([^\p{L}\p{M}\p{N}_\s]+)"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
BUCKETS = 1 << 14
#: Most trusted documents whose text the target multinomial is counted on.
TRUSTED_DOCUMENTS = 20_000
#: Lowest mean log ratio of a document that is kept.
THRESHOLD = -0.15
#: Added to the trusted count of a bucket and to the one expected, so that rare features say little.
SMOOTHING = 5


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of word values within each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _starts(words: Words, size: int) -> np.ndarray:
    """Places where ``size`` words of one text begin."""
    room = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(words.codes))
    return np.flatnonzero(room >= size)


def repeated_words(words: Words, size: int = WINDOW) -> np.ndarray:
    """Per text, the words that lie in a window of ``size`` words found twice or more in it."""
    starts = _starts(words, size)
    each = mix(words.codes.astype(np.uint64) + np.uint64(1))
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds)).astype(np.uint64)
    keys = mix(text[starts] + np.uint64(1))
    for ahead in range(size):
        keys = extend(keys, each[starts + ahead])
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(words.bounds) - 1, np.int64)
    found = starts[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
    edges = np.bincount(found, minlength=len(words.codes) + size) - np.bincount(found + size, minlength=len(words.codes) + size)
    return _per_text((np.cumsum(edges)[: len(words.codes)] > 0).astype(np.int64), words.bounds)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def features(texts: pa.Array, count: int = BUCKETS) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of each text, the bucket of each, that of each pair of neighbours, and where those pairs begin."""
    words = split_words(pc.replace_substring_regex(texts, SIGNS, r" \1 "))
    hashes, starts = hash_words(words), _starts(words, 2)
    pairs = extend(hashes[starts], hashes[starts + 1]) if len(starts) else np.empty(0, np.uint64)
    within = lambda x: (x % np.uint64(count)).astype(np.int64)
    return words, within(hashes), within(pairs), starts


def log_ratios(docs: DataFrame, labels: DataFrame, trusted_documents: int = TRUSTED_DOCUMENTS, count: int = BUCKETS) -> np.ndarray:
    """Log of the trusted count over the one that the corpus lets expect, for each bucket.

    The corpus counts cover every row of ``docs(doc_id, text)``.  The trusted ones cover documents that
    ``labels(doc_id, quality, toxic)`` calls good and not toxic, at most ``trusted_documents`` of them, chosen
    by a hash of their id.  Without trusted documents all ratios are 0.
    """
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select(F.col("doc_id").alias("trusted")).distinct()
    chosen = good.orderBy(F.xxhash64("trusted"), "trusted").limit(trusted_documents)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("trusted"), "left")  # bounded by trusted_documents

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, count), np.int64)
        for part in slices(batches, "text"):
            words, single, pairs, starts = features(part.column(0), count)
            trusted = np.repeat(part.column(1).to_numpy(zero_copy_only=False), np.diff(words.bounds))
            totals[0] += np.bincount(single, minlength=count) + np.bincount(pairs, minlength=count)
            totals[1] += np.bincount(single[trusted], minlength=count) + np.bincount(pairs[trusted[starts]], minlength=count)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count)), *map(pa.array, totals)], ["bucket", "corpus", "target"])

    counted = marked.select("text", F.col("trusted").isNotNull().alias("trusted")).mapInArrow(tally, "bucket long, corpus long, target long")
    table = np.zeros((2, count))
    for row in counted.groupBy("bucket").agg(F.sum("corpus"), F.sum("target")).collect():  # one row per bucket
        table[:, row[0]] = row[1:]
    if not table[1].sum():
        return np.zeros(count)
    corpus, target = table
    expected = corpus * target.sum() / corpus.sum()
    return np.log(target + SMOOTHING) - np.log(expected + SMOOTHING)


def measure(texts: pa.Array, ratios: np.ndarray, threshold: float = THRESHOLD) -> dict[str, np.ndarray]:
    """Statistics, score and verdict of each text.

    ``base_failed`` is true for a text with fewer than 10 words or with over a fifth of its words in repeated
    windows; ``kept`` is false for those and for a score below ``threshold``.  A null text has no words.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    of_each = lambda values: _per_text(values.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes], words.bounds)
    pieces, single, pairs, starts = features(texts, len(ratios))
    gains = ratios[single]
    gains[starts] += ratios[pairs]
    score = _per_text(gains, pieces.bounds) / np.maximum(1, 2 * np.diff(pieces.bounds) - 1)
    repeated = repeated_words(words)
    failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": of_each(pc.utf8_length(words.vocabulary)),
        "n_symbols": of_each(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        "n_dup_lines": np.array([repeated_lines(x) for x in texts.to_pylist()], np.int64),
        "n_repeat_words": repeated,
        "score": score,
        "base_failed": failed,
        "kept": ~failed & (score >= threshold),
    }


def judge_quality(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id`` and what ``measure`` tells, per row of ``docs(doc_id, text)``; other columns are ignored."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            told = measure(part.column(1), ratios, threshold)
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, told.values())], ["doc_id", *told])

    longs = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(judge, f"doc_id long, {longs}, score double, base_failed boolean, kept boolean")


def good_documents(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` whose text is kept, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.filter(pa.array(measure(part.column("text"), ratios, threshold)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def quality_verdicts(spark, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict for every row of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_quality(docs, log_ratios(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
