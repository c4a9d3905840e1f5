"""Shards, mixing, packing, archives, page texts and URL verdicts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantscope.llm import mixing, pages, shards, urls, warc
from grantscope.llm.layouts import labelled_pages
from grantscope.plans.materialize import shared_folder

PAGES = "page_id long, url string, html string"


def test_shards_are_even_and_lose_nothing(spark, documents):
    draw = random.Random(2)
    texts = ["x" * draw.randint(0, 400) + str(n) for n in range(900)] + ["hot text"] * 600 + [None]
    folder = shared_folder(spark)
    shards.write_shards(documents(texts), folder, 5)
    rows = spark.read.parquet(folder).select("doc_id", "text", "shard", "slot").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(enumerate(texts))
    sizes = [sum(len(r.text or "") + 8 for r in rows if r.shard == n) for n in range(5)]
    assert max(sizes) - min(sizes) < 2 * 420
    for n in range(5):
        slots = sorted(r.slot for r in rows if r.shard == n)
        assert slots == list(range(len(slots)))


def test_mix_meets_targets(documents):
    draw = random.Random(3)
    rows = [(n, "w " * draw.randint(1, 90), "abc"[min(2, n % 5)] if n % 7 else None) for n in range(700)]
    docs = documents(rows)
    _, sources = mixing.plan_mix(docs)
    plan = {r.of: r for r in sources.collect()}
    total = sum(r.source_size for r in plan.values())
    assert sum(r.target for r in plan.values()) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r.source_size + 1e-6 for r in plan.values())
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    for row in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("words")).collect():
        assert row.words == pytest.approx(plan[row.source].target, rel=0.01)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_archives_give_back_pages_and_revisits(spark):
    html = ["<p>a</p>", "x\r\n\r\ny", "<p>a</p>", None, "", "é漢🙂", "<p>a</p>"]
    table = spark.createDataFrame([(n, f"http://a/{n}\r\nb" if n else None, x) for n, x in enumerate(html)], PAGES)
    folder = shared_folder(spark)
    warc.write_archives(table, folder, archive_bytes=20)
    rows = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    data = [(x or "").encode() for x in html]
    for n, payload in enumerate(data):
        last = max(i for i, x in enumerate(data) if x == payload)
        assert rows[n].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[n].record_type, rows[n].refers_to) == (("response", None) if n == last else ("revisit", last))
        assert rows[n].payload == (payload if n == last else None)


def test_repeated_pages_stay_as_many(spark):
    rows = [(1, "http://a/1", "<p>same</p>"), (1, "http://a/1", "<p>same</p>"), (0, "http://a/0", "<p>same</p>")]
    folder = shared_folder(spark)
    spark.createDataFrame(rows, PAGES).write.parquet(f"{folder}/pages.parquet")
    stored = warc.archived_pages(spark, folder).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type) for r in stored) == [(0, 11, "revisit"), (1, 11, "response"), (1, 11, "response")]


def test_mix_keeps_columns_that_its_plan_also_uses(documents):
    docs = documents([(n, "some words", "a") for n in range(4)]).withColumnsRenamed({"lang": "rate", "n_chars": "seed"})
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == 6


def regions(page: pages.Page) -> list[bool]:
    sides = [True]
    for node in range(1, len(page.parents)):
        sides.append(sides[page.parents[node]] if page.labels[node] is None else page.labels[node] == "main")
    return sides


def test_main_text_of_held_out_layouts():
    layouts = labelled_pages()
    right = total = 0
    for fold in range(4):
        model = pages.train([x for n, x in enumerate(layouts) if n % 4 != fold])
        for html in layouts[fold::4]:
            page = pages.read_page(html)
            found = [x >= 0.5 for x in pages.marginals(page, model)]
            nodes = [node for node, texts in page.runs if "".join(texts).strip()]
            right += sum(found[x] == regions(page)[x] for x in nodes)
            total += len(nodes)
    assert right / total > 0.9


def test_marginals_equal_those_of_all_labellings():
    model = pages.train(labelled_pages())
    page = pages.read_page("<div class='text'><p>a</p><div class='ad'><p>b</p></div></div>")
    n, weights = len(page.parents), {}
    for number in range(1 << (n - 1)):
        sides = [1, *(number >> k & 1 for k in range(n - 1))]
        weight = 1.0
        for node in range(1, n):
            odds = np.exp(sum(model.leaves.get(x, 0.0) for x in page.features[node] | {""}))
            stays = np.exp(sum(model.stays.get(x, 0.0) for x in page.features[node]))
            above = sides[page.parents[node]]
            weight *= (1 / (1 + odds) if sides[node] else odds / (1 + odds)) if above else (0.0 if sides[node] else stays)
        weights[tuple(sides)] = weight
    whole = sum(weights.values())
    want = [sum(w for s, w in weights.items() if s[node]) / whole for node in range(n)]
    assert pages.marginals(page, model) == pytest.approx(want)


def test_page_text_blocks(spark):
    # Made-up page.
    html = "<body><nav><a href=x>Menu</a></nav><article><h1>T &amp; x</h1><p>One\n two<p>Three<script>1</script></article><footer>end</footer>"
    rows = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "<p")], PAGES)
    found = {r.page_id: (r.text, r.n_chars) for r in pages.extract_main_text(rows).collect()}
    assert found[1] == ("T & x\n\nOne two\n\nThree", 21)
    assert found[2] == ("", 0)


@pytest.mark.parametrize("body", ["<p>One</p><p>Two</p>", "One<p>Two</p>", "</head><p>One</p><p>Two</p>", "<body><p>One</p><p>Two</p>"])
def test_head_ends_without_its_end_tag(body):
    # Made-up page.
    page = pages.read_page(f"<html><head>\n<meta charset=utf-8><title>T</title><noscript><img src=x>no</noscript><style>p {{}}</style>\n{body}")
    assert [x for x in ("".join(texts).strip() for _, texts in page.runs) if x] == ["One", "Two"]


LONG = "<p>The rain had fallen for a week, and nobody in the valley, it seems, had slept well since.</p>"


@pytest.mark.parametrize(
    ("body", "kept"),
    [
        ("<p>So <math><mi>E</mi><mo>=</mo><mi>m</mi><annotation>no</annotation></math> holds.</p>", "So E=m holds."),
        ("<svg><path d='x'><text>no</text><p>After it.</p>", "After it."),
        ("<p>a<template><div>no</div><div>no</template>b</p>", "ab"),
        ("<div><video><source src=x>no</div><p>Next.</p>", "Next."),
    ],
)
def test_unseen_elements_end_where_browsers_end_them(body, kept):
    # Made-up pages.
    found = pages.main_text(f"<body><article>{body}{LONG}</article><footer>no</footer>", pages.train(labelled_pages()))
    assert found.split("\n\n")[:-1] == [kept] and "The rain" in found


def test_regions_with_unknown_and_foreign_names():
    # Made-up pages; the first one's class names say nothing.
    model, post = pages.train(labelled_pages()), "<div class='z'><span>{}</span><p>I was there too, no.</p></div>"
    posts = "".join(map(post.format, ("Ann", "Bo", "Cy")))
    for html in (
        f"<body><div class='q1'><h1>T</h1>{4 * LONG}</div><div class='q7'>{posts}</div></body>",
        f"<body><div class='inhalt'><h1>T</h1>{4 * LONG}</div><div class='kommentare'><p>no</p></div></body>",
        f"<body><article><h1>T</h1>{LONG}<div class='werbung'>no</div>{3 * LONG}</article><div id='pied-de-page'>no</div></body>",
        f"<body><article><h1>T</h1>{''.join(f'<section class=part><h2>T</h2>{LONG}</section>' for _ in range(4))}</article></body>",
    ):
        blocks = pages.main_text(html, model).split("\n\n")
        assert [x for x in blocks if x != "T"] == 4 * [LONG[3:-4]]


def test_path_rules_and_mined_rules(spark):
    address = {
        1: "https://A.Example.ORG/es/1", 2: "http://example.org/en/12?x", 3: "http://other.org", 4: "http://b.org/es/", 5: "http://x.com/de/1",
        6: "http://xcom/fr/", 7: None, 8: "no scheme", 9: "http://bad-shop.net/a?ref=1", 10: "http://fine.net/a",
    }
    pages_table = spark.createDataFrame([*address.items(), (1, address[1])], "page_id long, url string")
    seen = [(f"http://bad-shop.net/{n}", True) for n in range(30)] + [(f"http://fine.net/{n}", False) for n in range(60)] + [(None, True), ("http://a/", None)]
    mined = urls.mine_rules(spark.createDataFrame(seen, "url string, unwanted boolean"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages_table, mined).collect()}
    assert got == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"), 3: ("other.org", "", None, "allow"),
        4: ("b.org", "/es/", "org/", "allow"), 5: ("x.com", "/de/1", "com/de/", "block"), 6: ("xcom", "/fr/", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("bad-shop.net", "/a", None, "block"), 10: ("fine.net", "/a", None, "allow"),
    }


def test_the_same_evidence_gives_a_rule_among_any_number_of_pages(spark):
    for others in (60, 20_000):
        seen = [(f"http://bad-shop.net/{n}", True) for n in range(12)] + [(f"http://fine{n % 7}.net/{n}", False) for n in range(others)]
        mined = urls.mine_rules(spark.createDataFrame(seen, "url string, unwanted boolean"))
        asked = spark.createDataFrame([(1, "http://bad-shop.net/x"), (2, "http://fine1.net/x")], "page_id long, url string")
        assert {r.page_id: r.verdict for r in urls.judge_urls(asked, mined).collect()} == {1: "block", 2: "allow"}
