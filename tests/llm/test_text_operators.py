"""Near duplicates, language model, quality rules and fingerprints against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from grantscope.llm import fuzzy, language_model, quality, simhash
from grantscope.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_text(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(1, 6))) for _ in range(words))


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(documents):
    base = [made_up_text(n, 200) for n in range(6)]
    texts = [None, "", "One two", "one TWO"] + base + [x + " end" for x in base] + ["start " + x for x in base] + [base[0]] * 20
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(texts)).collect()}
    marks = [plain_fingerprint(x) for x in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[b] for b in range(len(texts)) if (marks[a] ^ marks[b]).bit_count() <= 4) for a in range(len(texts))]
    assert [int(got[n].fingerprint, 16) for n in range(len(texts))] == marks
    assert [got[n].component_id for n in range(len(texts))] == group


@pytest.mark.parametrize("width", [0, 3, 6])
def test_every_pair_within_the_radius_meets(width):
    draw = random.Random(5)
    centre = draw.getrandbits(64)
    values = np.array([centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(60)], np.uint64)
    linked = list(range(60))
    for prefix in range(1 << width):
        for a, b in zip(*simhash.meeting_edges(values, prefix, width, 4)):
            assert (int(values[a]) ^ int(values[b])).bit_count() <= 4
            low, high = sorted((linked[a], linked[b]))
            linked = [low if x == high else x for x in linked]
    for a in range(60):
        for b in range(60):
            if (int(values[a]) ^ int(values[b])).bit_count() <= 4:
                assert linked[a] == linked[b]


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_fingerprints_at_the_radius_are_linked(spark, radius):
    marks = spark.createDataFrame([(1, 0), (2, (1 << radius) - 1), (3, (1 << 50) - 1)], "doc_id long, bits long")
    assert [tuple(r) for r in simhash.near_links(marks, radius).distinct().collect()] == [(2, 1)]


def test_one_document_of_each_group_stays(documents):
    text = made_up_text(1, 300)
    kept = simhash.one_of_each_group(documents([text, text, text + " end", made_up_text(2)]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3]


def test_backoff_scores_match_counts(documents):
    texts = ["a b c d", "a b c", "b c d d d", None, "zz", "a b c d"]
    words = [WORD.findall(x or "") for x in texts]
    own = [Counter(tuple(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)) for w in words]
    everything, total = sum(own, Counter()), sum(map(len, words))
    for row in language_model.backoff_scores(documents(texts)).collect():
        w, others = words[row.doc_id], everything.copy()
        others.subtract(own[row.doc_id])
        want = 0.0
        for end in range(1, len(w) + 1):
            for n in (3, 2, 1):
                gram = tuple(w[end - n : end]) if end >= n else ()
                dropped = min(end, 3) - n  # a text's first words have no longer context to drop
                if n == 1:
                    want += dropped * math.log(0.4) + math.log(max(1, others[gram]) / (total - len(w)))
                elif gram and others[gram] > 0:
                    want += dropped * math.log(0.4) + math.log(others[gram] / others[gram[:-1]])
                    break
        assert row.log_score == pytest.approx(want)


def test_quality_statistics_match_plain_counts():
    texts = ["a b c d e x a b c d e", "$$ one\n\none\n$$ one\n \n", None, "a a a a a a", "<b> 漢字 &\n", made_up_text(3)]
    told = quality.measure(pa.array(texts), np.zeros(64))
    for at, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
        assert tuple(int(told[x][at]) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_quality_keeps_clean_text_and_drops_noise(spark, documents):
    vocabulary = made_up_text(0, 300).split()
    clean = [" ".join(random.Random(n).choices(vocabulary, k=100)) for n in range(40)]
    noisy = [" ".join(x + "%$#"[n % 3] * 3 for x in text.split()) for n, text in enumerate(clean[:12])]
    docs = documents(clean + noisy)
    labels = spark.createDataFrame([(n, 1, 0) for n in range(0, 40, 2)] + [(41, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    kept = quality.good_documents(docs, quality.log_ratios(docs, labels))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))


def test_edited_texts_are_half_alike(documents):
    texts = [made_up_text(n, 400) for n in range(8)] + ["", None]
    rows = sorted(fuzzy.compare_with_edits(documents(texts)).collect(), key=lambda r: r.doc_id)
    plain = [x or "" for x in texts]
    for row, text, following in zip(rows, plain, plain[1:] + plain[:1]):
        half = len(text) // 2
        assert row.edited_sha256 == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
        assert row.n_chars == len(text)
    assert all(0.3 < r.near_edited < 0.75 and r.near_next < 0.1 for r in rows[:7])
    assert rows[8].near_next == 1.0


def test_words_split_at_ascii_white_space_only():
    words = split_words(pa.array(["a\x0b\x0cb\r\n", None, " ", "x y \x1cz"]))
    assert np.diff(words.bounds).tolist() == [2, 0, 0, 2]


def test_odd_rows_and_empty_tables(spark, documents, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for docs in (odd_documents, documents([])):
        ratios, count = quality.log_ratios(docs, labels), docs.count()
        for result in (simhash.near_duplicate_groups(docs), language_model.backoff_scores(docs), quality.judge_quality(docs, ratios), fuzzy.compare_with_edits(docs)):
            assert result.count() == count
