from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa

from grantscope.llm.importance import feature_buckets, resample, resampled_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_resample(docs, target):
    """The same result one document at a time."""
    bucket = lambda x: zlib.crc32(x.encode()) % 10_000
    source, wanted = (Counter(bucket(f) for x in texts for f in plain_features(x)[1]) for texts in ([t for _, t in docs], target))
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))
    rows, able = {}, []
    for doc_id, text in docs:
        words, found = plain_features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if len(words) >= 20:
            able.append((-score, doc_id))
    for at, (_, doc_id) in enumerate(sorted(able)[: len(able) * 25 // 100]):
        rows[doc_id][3] = at + 1
    return {k: tuple(v) for k, v in rows.items()}


def test_buckets_of_odd_words():
    texts = ["", None, "One", "Ça va, ça VA!", "x" * 60 + " y " + "z" * 47 + "é-" + "q" * 48, "a b c_d\x7fe"]
    counts, buckets, owner = feature_buckets(pa.array([*texts, "cut off"]).slice(1, 5))
    for at, text in enumerate(texts[1:]):
        words, found = plain_features(text)
        assert counts[at] == len(words)
        assert sorted(buckets[owner == at]) == sorted(zlib.crc32(x.encode()) % 10_000 for x in found)


def test_equals_plain_version_on_stored_tables(spark, tables_sf001):
    read = lambda sql: duckdb.sql(sql.format(os.path.join(tables_sf001, "documents.parquet"), os.path.join(tables_sf001, "benchmark.parquet"))).fetchall()
    expected = plain_resample(read("SELECT doc_id, text FROM '{0}'"), [x for x, in read("SELECT text FROM '{1}'")])
    found = resampled_documents(spark, tables_sf001).collect()
    assert len(found) == len(expected)
    assert {r[0]: tuple(r)[1:] for r in found} == expected


def test_repeated_documents_and_ties(spark, documents):
    text = "seven words repeat in every such text " * 4
    docs = documents([(5, text, "a")] * 7 + [(None, text, "a"), (6, None, "b")])
    rows = resample(docs, docs).collect()
    assert len(rows) == 9
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]


def test_odd_and_empty_tables(spark, odd_documents):
    rows = resample(odd_documents.withColumnsRenamed({"lang": "score", "source": "part"}), odd_documents).collect()
    assert len(rows) == odd_documents.count()
    empty = odd_documents.limit(0)
    assert resample(empty, empty).count() == 0
