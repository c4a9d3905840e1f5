"""Jobs over a whole documents table against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from grantscope.llm import fuzzy, mixing, shards
from grantscope.plans.materialize import shared_folder


@pytest.fixture
def stored(spark, documents):
    """Stores a documents table of made-up texts, copies and odd rows among them; returns its folder and rows."""
    draw = random.Random(11)
    texts = [" ".join(f"w{draw.randint(0, 300)}" for _ in range(draw.choice([3, 40, 400, 900]))) for _ in range(300)]
    texts += [None, "", " \n", "é漢🙂 ñ", *texts[:5], "x" * 9000]
    rows = [(7 * n, text, ["b", None, "a", "b"][n % 4]) for n, text in enumerate(texts)]
    folder = shared_folder(spark)
    documents(rows).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def test_shards_of_a_table(spark, stored):
    folder, rows = stored
    told = {r.doc_id: r for r in shards.document_shards(spark, folder).collect()}
    assert len(told) == len(rows)
    held, slots = Counter({n: 0 for n in range(24)}), defaultdict(list)
    for doc_id, text, _ in rows:
        data, row = (text or "").encode(), told[doc_id]
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        held[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert len(held) == 24 and max(held.values()) - min(held.values()) <= 2 * max(r.size for r in told.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def plain_fingerprint(text: str) -> str:
    data = text.encode()
    hashes = [int.from_bytes(data[a : a + 8], "little") * 0x9E3779B97F4A7C15 % 2**64 for a in range(len(data) - 7)]
    ends = lambda level: [a + 8 for a, x in enumerate(hashes) if x >> (64 - level) == 0]
    level = next(x for x in range(1, 64) if len(ends(x)) < 64)
    parts = [str(level)]
    for x in range(level, level + 4):
        cuts = [0, *ends(x)]
        cuts += [len(data)] * (cuts[-1] < len(data))
        parts.append("".join(fuzzy.LETTERS[xxhash.xxh32_intdigest(data[a:b]) % 64] for a, b in zip(cuts, cuts[1:])))
    return ":".join(parts)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_likeness(one: str, other: str) -> float:
    (m, *a), (n, *b) = one.split(":"), other.split(":")
    level = max(int(m), int(n))
    if level - int(m) > 3 or level - int(n) > 3:
        return 0.0
    x, y = a[level - int(m)], b[level - int(n)]
    if x == y:
        return 1.0
    run = min(4, (min(len(x), len(y)) + 1) // 2)
    common = run and any(x[i : i + run] in y for i in range(len(x) - run + 1))
    return 1 - edit_distance(x, y) / max(len(x), len(y)) if common else 0.0


def test_fingerprints_of_a_table(spark, stored):
    folder, rows = stored
    told = {r.doc_id: r for r in fuzzy.document_fingerprints(spark, folder).collect()}
    assert len(told) == len(rows)
    texts = [text or "" for _, text, _ in rows]
    for at, (doc_id, _, _) in enumerate(rows):
        text, following, row = texts[at], texts[(at + 1) % len(rows)], told[doc_id]
        half = len(text) // 2
        changed = text[: len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (plain_fingerprint(text), plain_fingerprint(changed))
        assert row.near_edited == pytest.approx(plain_likeness(row.fingerprint, row.edited_fingerprint))
        assert row.near_next == pytest.approx(plain_likeness(row.fingerprint, plain_fingerprint(following)))


def test_mix_of_a_table(spark, stored):
    folder, rows = stored
    sizes, source_of = {doc_id: len((text or "").split()) for doc_id, text, _ in rows}, {doc_id: source for doc_id, _, source in rows}
    held = Counter()
    for doc_id, size in sizes.items():
        held[source_of[doc_id]] += size
    weights = dict(zip(("a", "b", None), (3, 1, 2)))
    # The common level rises until all words are shared out.
    low, high = 0.0, 2.0 * sum(held.values())
    for _ in range(100):
        level = (low + high) / 2
        full = sum(min(2 * held[x], w * level) for x, w in weights.items()) >= 1.5 * sum(held.values())
        low, high = (low, level) if full else (level, high)
    taken = Counter()
    told = mixing.mixed_documents(spark, folder).collect()
    assert Counter(r.doc_id for r in told) == Counter(sizes.keys())
    for row in told:
        source = source_of[row.doc_id]
        assert (row.size, row.source_size) == (sizes[row.doc_id], held[source])
        assert row.target == pytest.approx(min(2 * held[source], weights[source] * high))
        whole = int(row.target / row.source_size) * row.size
        assert row.taken in (whole, min(whole + row.size, 2 * row.size))
        taken[source] += row.taken
    assert all(abs(taken[r] - min(2 * held[r], weights[r] * high)) <= 0.02 * held[r] for r in weights)
