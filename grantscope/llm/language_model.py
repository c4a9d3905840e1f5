"""Language-model scores by stupid backoff, from n-gram counts over the whole corpus.

Documents are written once in blocks.  Each block asks for the count of every
distinct n-gram in it.  The requests are shuffled by n-gram hash, so each
partition holds its share of the count table; it adds up the counts of all
blocks and answers each block in the order of its request.  A block then looks
up its words and sums their scores per document.

A document is scored by what the others say: its own n-grams don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.words import MULTIPLIER, Words, extend, hash_words, mix, slices, split_words
from grantscope.plans.materialize import materialize

ORDER = 3
#: Weight of a shorter context each time the longer one is unknown.
BACKOFF = 0.4
#: A hash has as many bits more than are needed to number all words, so fewer than one n-gram in four million shares its own.
SPARE_BITS = 24
#: Text in one block; larger blocks ask less often for the same n-gram.
BLOCK_BYTES = 8 << 20
#: N-grams whose counts one group adds up, on average.
GROUP_NGRAMS = 4_000_000


def _pack(values: np.ndarray) -> bytes:
    """Compress integers byte by byte of equal weight, which makes small ones short."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def ngrams(words: Words, order: int, bits: int) -> list[np.ndarray]:
    """For 1 to ``order`` words, the hash of the n-gram that ends at each word; 0 where the text is too short."""
    hashes = hash_words(words)
    place = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
    found, running = [], mix(hashes)
    for n in range(order):
        if n:  # the n-gram one shorter that ended a word earlier, and this word
            running = np.concatenate([running[:1], extend(running[:-1], hashes[1:])])
        found.append(np.where(place >= n, (running >> np.uint64(64 - bits)) | np.uint64(1), np.uint64(0)))
    return found


def _blocks(docs: DataFrame) -> DataFrame:
    """``(block, words, rows)``: documents in blocks of a few megabytes, compressed."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(slices(batches, "text", BLOCK_BYTES)):
            sink = pa.BufferOutputStream()
            # Texts are stored and then shuffled, so they are worth compressing well.
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))) as writer:
                writer.write_batch(part)
            rows = [[first + number], [len(split_words(part.column("text")).codes)], [sink.getvalue().to_pybytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[1]), pa.array(rows[2], pa.binary())], ["block", "words", "rows"])

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(gather, "block long, words long, rows binary")


def _open(rows: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows).read_next_batch()


def backoff_scores(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """``(doc_id, n_words, log_score, mean_log_score)`` per row of ``docs(doc_id, text)``.

    The score of a word is its n-gram's count over that of the words before it, for the longest n-gram that
    another document has too, times ``backoff`` for each word dropped.  A word that no other document has
    counts once.  ``log_score`` is the sum of natural logarithms: 0 for a null or empty text, whose mean is
    null.  Rows that repeat a document count as others.  Other columns are ignored.
    """
    blocks = materialize(_blocks(docs), compression="none")
    total = blocks.agg(F.sum("words")).first()[0] or 0
    bits = min(63, max(33, SPARE_BITS + (order * total).bit_length()))
    groups = order * total // GROUP_NGRAMS + 1
    limits = np.array([-(-(n << bits) // groups) for n in range(1, groups)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                every = np.concatenate(ngrams(split_words(_open(rows.as_py()).column("text")), order, bits))
                wanted, counts = np.unique(every[every > 0], return_counts=True)
                cuts = [0, *np.searchsorted(wanted, limits).tolist(), len(wanted)]
                spans = [(n, a, b) for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                packed = [[_pack(np.diff(wanted[a:b], prepend=np.uint64(0))) for _, a, b in spans], [_pack(counts[a:b].astype(np.uint32)) for _, a, b in spans]]
                columns = [pa.array([n for n, _, _ in spans], pa.int64()), pa.array([block] * len(spans), pa.int64()), *(pa.array(x, pa.binary()) for x in packed)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "ngrams", "counts"])

    def answer(group: pa.Table) -> pa.Table:
        asked = [np.cumsum(_unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in group["ngrams"]]
        counts = np.concatenate([_unpack(x.as_py(), np.uint32) for x in group["counts"]])
        table, place = np.unique(np.concatenate(asked), return_inverse=True)
        sums = np.bincount(place, counts, len(table)).astype(np.uint64)[place]
        told = [_pack(x) for x in np.split(sums, np.cumsum([len(x) for x in asked])[:-1])]
        return pa.table({"part": group["part"], "block": group["block"], "counts": pa.array(told, pa.binary())})

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        batch = _open(own["rows"][0].as_py())
        words = split_words(batch.column("text"))
        sizes = np.diff(words.bounds)
        sums = np.zeros(len(sizes))
        if len(words.codes):
            counts = np.concatenate([_unpack(x.as_py(), np.uint64) for x in answers.sort_by("part")["counts"]]).astype(np.int64)
            text = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
            grams = ngrams(words, order, bits)
            known, place = np.unique(np.concatenate(grams), return_inverse=True)
            if not known[0]:  # stands for a text that is too short, and was not asked for
                counts = np.concatenate([[0], counts])
            others = []
            for hashes, corpus_counts in zip(grams, np.split(counts[place], order)):
                # What is left of the corpus count without the document's own n-grams.
                _, own, repeats = np.unique(mix(hashes ^ (text * MULTIPLIER)), return_inverse=True, return_counts=True)
                others.append(np.where(hashes > 0, corpus_counts - repeats[own], 0))
            everywhere = total - sizes[text.astype(np.int64)]
            # The longest n-gram that ends at a word is short at the beginning of a text; dropping words from it costs.
            context_words = np.minimum(np.arange(len(text)) - np.repeat(words.bounds[:-1], sizes), order - 1)
            best = np.log(np.maximum(others[0], 1)) - np.log(np.maximum(everywhere, 1)) + context_words * np.log(backoff)
            for n in range(1, order):
                context = np.concatenate([[0], others[n - 1][:-1]])
                with np.errstate(divide="ignore"):
                    longer = np.log(others[n]) - np.log(np.maximum(context, 1)) + (context_words - n) * np.log(backoff)
                best = np.where(others[n] > 0, longer, best)
            sums = np.diff(np.concatenate([[0.0], np.cumsum(best)])[words.bounds])
        return pa.table({"doc_id": batch.column("doc_id"), "n_words": sizes, "log_score": sums})

    requests = blocks.select("block", "rows").mapInArrow(ask, "part long, block long, ngrams binary, counts binary")
    answers = requests.groupBy("part").applyInArrow(answer, "part long, block long, counts binary")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))


def document_scores(spark, tables_dir: str) -> DataFrame:
    """Backoff scores of every row of the ``documents`` table."""
    return backoff_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"))
