"""Words of whole texts as numpy arrays, a bounded slice of an Arrow batch at a time.

A word is a run of characters other than ASCII white space, ``[^\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text that is worked on at a time; a Python worker needs some fifty times as much memory.
SLICE_BYTES = 2 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``codes`` index ``vocabulary``; text ``i`` owns ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``size`` bytes of ``column``, and at least one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            past = int(ends[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, past + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def split_words(texts: pa.Array) -> Words:
    """Words of each text, repeats included; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
    blank = pc.index(encoded.dictionary, "").as_py()
    if blank >= 0:  # white space at an end of a text leaves an empty piece
        full = codes != blank
        bounds = np.concatenate([[0], np.cumsum(full)])[bounds]
        codes = codes[full]
    return Words(codes, bounds, encoded.dictionary)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, in text order."""
    digest = xxhash.xxh3_64_intdigest
    table = np.fromiter(map(digest, words.vocabulary.to_numpy(zero_copy_only=False)), np.uint64, len(words.vocabulary))
    return table[words.codes]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def extend(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hash of an n-gram from the hash of its first words and that of the word after them."""
    return mix(prefix * np.uint64(3) + following)
