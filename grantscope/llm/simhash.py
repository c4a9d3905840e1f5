"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Each text becomes a 64-bit fingerprint of its word shingles.  Two
fingerprints that differ in at most ``radius`` bits meet in the middle: some
value lies within ``radius / 2`` bits of both.  So each distinct fingerprint
stands for all its variants within half the radius, variants are grouped, and
fingerprints that share a variant are linked once their distance is verified.

Variants are dealt out by their leading bits.  Only the fingerprint itself is
shuffled to each group that some variant of it falls into, and the variants
are made there; the shuffle stays small although every fingerprint has about
two thousand of them.  Within a group, links are reduced to a spanning forest,
so a large cluster of near copies never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.components import connected_components
from grantscope.plans.materialize import materialize

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS_APART = 4
#: Variants that one group holds on average, and the most that are compared at a time.
GROUP_VARIANTS = 1 << 22


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of a text.

    A-Z are lower-cased.  Each run of ``shingle_words`` words, joined by spaces, counts once for each
    time it occurs; a text with fewer words is one shingle, and a text without words has fingerprint 0.
    """
    flat = b" ".join((text or "").encode().lower().split())
    if not flat:
        return 0
    spaces = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(flat)]
    ends = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(flat[i:j], 42) for i, j in zip(starts, ends)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(bits)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` per row of ``docs``: its fingerprint as a signed 64-bit number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, bits long")


def _flips(width: int, most: int) -> list[np.ndarray]:
    """Masks over the lowest ``width`` bits that flip at most 0, 1, ... ``most`` of them."""
    found, masks = [], []
    for n in range(most + 1):
        masks += [sum(1 << b for b in chosen) for chosen in combinations(range(width), n)]
        found.append(np.array(masks, np.uint64))
    return found


def meeting_edges(values: np.ndarray, prefix: int, width: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(first, other)`` of fingerprints that share a variant whose leading ``width`` bits are ``prefix``.

    Each group of fingerprints around one variant is linked as a star around its first member.
    """
    half, rest = (radius + 1) // 2, BITS - width
    away = np.bitwise_count((values >> np.uint64(rest)) ^ np.uint64(prefix)) if width else np.zeros(len(values), np.uint8)
    flips = _flips(rest, half)
    near = [np.flatnonzero(away == n) for n in range(half + 1)]
    if sum(len(x) * len(flips[half - n]) for n, x in enumerate(near)) > 4 * GROUP_VARIANTS and width < 60 and len(values) > 1:
        inside = np.flatnonzero(away <= half)
        parts = [meeting_edges(values[inside], prefix << 2 | sub, width + 2, radius) for sub in range(4)]
        return tuple(inside[np.concatenate(x)] for x in zip(*parts))
    low = values & np.uint64((1 << rest) - 1)
    variants = np.concatenate([(low[x, None] ^ flips[half - n]).ravel() for n, x in enumerate(near)])
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    owners = np.concatenate([np.repeat(x, len(flips[half - n])) for n, x in enumerate(near)])
    place = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
    met = shared[place] == variants
    pairs = np.unique(np.stack([place[met], owners[met]], axis=1), axis=0)
    first = pairs[np.searchsorted(pairs[:, 0], pairs[:, 0]), 1]
    edges = np.unique(np.stack([first, pairs[:, 1]], axis=1)[first != pairs[:, 1]], axis=0)
    close = np.bitwise_count(values[edges[:, 0]] ^ values[edges[:, 1]]) <= radius
    return edges[close, 0], edges[close, 1]


def _forest(n: int, first: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``n`` positions reaches."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in zip(first.tolist(), other.tolist()):
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return np.array([find(x) for x in range(n)], np.int64)


def near_links(marked: DataFrame, radius: int = MAX_BITS_APART) -> DataFrame:
    """``(src, dst)`` doc ids that connect all fingerprints at most ``radius`` bits apart.

    ``marked`` has one row ``(doc_id, bits)`` per distinct fingerprint.
    """
    half = (radius + 1) // 2
    variants = marked.count() * len(_flips(BITS, half)[half])
    width = min(40, max(4, int(variants / GROUP_VARIANTS).bit_length()))
    near = F.array(*[F.lit(int(x)) for x in _flips(width, half)[half]])
    dealt = marked.select("doc_id", "bits", F.explode(near).alias("flip")).select(
        F.shiftrightunsigned("bits", BITS - width).bitwiseXOR(F.col("flip")).alias("lead"), "doc_id", "bits"
    )

    def link(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        ids = group["doc_id"].to_numpy()
        edges = meeting_edges(group["bits"].to_numpy().view(np.uint64), key[0].as_py(), width, radius)
        linked = np.unique(np.concatenate(edges))
        roots = linked[_forest(len(linked), *(np.searchsorted(linked, x) for x in edges))]
        keep = roots != linked
        return pa.table({"src": ids[linked[keep]], "dst": ids[roots[keep]]})

    return dealt.groupBy("lead").applyInArrow(link, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS_APART) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that chains of fingerprints at most ``radius`` bits apart
    reach.  Null and empty texts share fingerprint 0.  Rows that repeat a doc_id each get a row; a null
    doc_id stays null, and its group is named by the others.  An empty table gives an empty result.
    Other columns are ignored.
    """
    marks = materialize(fingerprints(docs, shingle_words))
    first = materialize(marks.groupBy("bits").agg(F.min("doc_id").alias("doc_id")).where(F.col("doc_id").isNotNull()))
    reached = connected_components(near_links(first, radius))
    named = first.join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id")
    )
    return marks.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), BITS // 4, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates(spark, tables_dir: str) -> DataFrame:
    """SimHash groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each group, the document with the smallest doc_id stays.

    Rows that repeat one doc_id count as one document and stay together; rows without a doc_id stay.
    """
    copies = near_duplicate_groups(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
