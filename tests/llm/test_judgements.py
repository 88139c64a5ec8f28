"""Language, quality, licences, URLs, leaked items and mixing on made-up and given tables."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandflow.llm import jobs
from demandflow.llm.decontaminate import align, drop_leaks, leaked_items
from demandflow.llm.language import identify_language
from demandflow.llm.licences import scan_licences
from demandflow.llm.mixing import mix_sources, mixed_documents
from demandflow.llm.quality import keep_good, score_quality
from demandflow.llm.url_filter import Rule, judge_urls


def test_held_out_languages(spark, data_root):
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = jobs.predict_languages(spark, f"{data_root}/sf0.01").filter("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_language_of_odd_texts(make_docs, spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 !", "en"), (3, "the cat", None), (4, "", None), (None, "le chat", None)], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in identify_language(docs, F.lit(False)).collect()} == {("und", 0.0)}
    assert identify_language(docs.limit(0), F.lit(False)).collect() == []


def test_held_out_quality(spark, data_root):
    truth = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = jobs.score_documents(spark, f"{data_root}/sf0.1").filter("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.95


def test_quality_without_labels(make_docs, spark):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    docs = make_docs([(1, None), (2, ""), (3, "some words"), (3, "some words")], "words")
    assert [r.score for r in score_quality(docs, labels, F.lit(False)).collect()] == [0.5] * 4
    assert keep_good(docs, labels).columns == docs.columns


def test_licences(make_docs):
    rows = [
        (1, "Licensed under CC BY-NC 4.0. cc-by"), (2, "GNU General\nPublic License all rights  reserved"), (3, None), (4, "general license"),
        (5, "released under an mit license"), (5, "released under an mit license"), (6, "a " * 50_000 + "All rights reserved"),
    ]
    got = {r.doc_id: r for r in scan_licences(make_docs(rows, "row")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (9, 2, 2, 7, "cc-by")
    assert got[1].labels == "cc-by,cc-by-nc" and got[2].base_labels == "gpl,reserved" and got[2].n_words == 7
    assert (got[3].n_words, got[3].n_base, got[3].first_word, got[3].labels) == (0, 0, None, "") and got[4].n_base == 0
    assert got[5].base_labels == "" and got[6].first_word == 50_000
    assert len(scan_licences(make_docs(rows)).collect()) == len(rows)


def test_licences_that_differ_in_one_word(make_docs):
    want = {
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc", "Licensed under CC BY-NC 3.0.": "cc-by,cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa", "licensed under cc by-nc-nd": "cc-by,cc-by-nc-nd", "Text: CC BY-SA 4.0": "cc-by,cc-by-sa",
        "Licensed under CC BY 4.0, not CC BY-NC 4.0": "cc-by,cc-by-nc",
        "It is shorter than the MIT license.": "", "Released under the MIT license": "mit", "Released under an MIT license": "mit",
        "Use it under the terms and conditions of the MIT license": "mit",
        "Licensed under the Apache License, Version 2.0": "apache", "Licensed under the Example License, Version 2.0": "",
        "subject to the terms of the Example Public License": "", "subject to the terms of the Mozilla Public License": "mozilla",
    }
    docs = make_docs([(i, f"{'word ' * (i * 9)}{t} {'word ' * i}") for i, t in enumerate(want)])
    got = {r.doc_id: r.labels for r in scan_licences(docs).collect()}
    assert {t: got[i] for i, t in enumerate(want)} == want


def test_url_templates_of_any_depth_merge_like_branches(spark):
    rules = [Rule("a.org", f"/x/y/z/{part}/{k}1", v) for part, v in (("bad", "block"), ("worse", "block"), ("good", "allow")) for k in "pq"]
    urls = [f"http://a.org/x/y/z/{part}/{k}{n}" for part in ("bad", "worse", "good") for k in "pqr" for n in range(10, 20)]
    urls += ["http://a.org/" + "deep/" * 300, "http://a.org", None, "http://b.org/x/y/z/bad/r1"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls)))
    unruled = {r.path.split("/")[4]: r for r in rows if r.rule is None and r.host == "a.org" and r.path.startswith("/x/")}
    assert {part: r.verdict for part, r in unruled.items()} == {"bad": "block", "worse": "block", "good": "allow"}
    assert unruled["bad"].template == unruled["worse"].template and unruled["bad"].share == unruled["worse"].share > unruled["good"].share


def test_urls(spark):
    urls = [
        "http://A.example.ORG/es/1?x", "https://example.org/en/12", "https://example.org/en/2#t", "x://b.com/de/1", "x://b.com/fr/", "x://b.com",
        "notexample.org/es/", None, "x://com.net/de/1", "x://b.com/de/1", "x://forg/es/", "x://q.net/a?b=://c/d", "x://",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge_urls(pages).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("example.org", "/en/2", "org/"),
        ("b.com", "/de/1", "com/de/"), ("b.com", "/fr/", "com/fr/"), ("b.com", "", None), ("", "", None), ("", "", None),
        ("com.net", "/de/1", None), ("b.com", "/de/1", "com/de/"), ("forg", "/es/", None), ("q.net", "/a", None), ("", "", None),
    ]
    assert judge_urls(pages.limit(0)).collect() == []


def test_templates_learn_from_ruled_pages(spark):
    rows = [(i, f"http://a.com/de/{i}") for i in range(40)] + [(100, "http://a.com/it/1"), (101, "http://b.net/it/1")]
    verdict = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert verdict[100] == "block" and verdict[0] == "block"


def test_leaked_items(make_docs, spark):
    rng = random.Random(3)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [text(40), text(20), text(3)]
    edited = [w for i, w in enumerate(items[0]) if i not in (7, 19)]
    edited[12], edited[25] = "other", "word"
    rows = [(1, " ".join([*text(100), *items[0], *text(30)])), (2, " ".join([*text(9), *edited])), (3, " ".join(text(400))), (4, None), (5, " ".join(items[1]).upper()), (5, " ".join(items[1]))]
    rows += [(6, " ".join([*text(50), *items[1][:6], *text(50)])), (None, "")]
    bench = spark.createDataFrame([*enumerate(map(" ".join, items)), (7, None), (8, "")], "item_id int, text string")
    docs = make_docs(rows, "gram")
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, bench).collect()} == {(1, 0), (2, 0), (5, 1)}
    assert sorted(r.doc_id or 0 for r in drop_leaks(docs, bench).collect()) == [0, 3, 4, 6]
    assert leaked_items(docs, bench.limit(0)).collect() == []


def test_leaked_items_with_a_changed_word_every_few_words(make_docs, spark):
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [text(n) for n in (20, 30, 40, 60)]
    copies = [(i, [f"new{k}" if k % every == every - 1 else w for k, w in enumerate(item)]) for i, item in enumerate(items) for every in (6, 7, 8)]
    docs = make_docs([(k, " ".join([*text(50), *words, *text(50)])) for k, (_, words) in enumerate(copies)])
    bench = spark.createDataFrame(list(enumerate(map(" ".join, items))), "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, bench).collect()} == {(k, i) for k, (i, _) in enumerate(copies)}


def test_alignment_equals_plain_dynamic_programming():
    rng = np.random.default_rng(1)
    a, b = rng.integers(2, 6, (20, 9)).astype(np.uint64), rng.integers(2, 6, (20, 14)).astype(np.uint64)
    for x, y, score in zip(a, b, align(a, b)[0], strict=True):
        h = np.zeros((10, 15), int)
        for i in range(9):
            for j in range(14):
                h[i + 1, j + 1] = max(0, h[i, j] + (2 if x[i] == y[j] else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        assert score == h.max()


def test_mixing(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 50), rng.choice(["a", "b", "c", None, "é", ""])) for i in range(400)] + [(400, "w " * 9, "tiny"), (401, None, "nil"), (1, "w", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("slice", F.lit(1))
    got = mix_sources(docs, slices=8).collect()
    size = {}
    for _, t, s in rows:
        size[s] = size.get(s, 0) + len(re.findall("w", t or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    want, open_ = {}, set(size)
    while True:
        level = (sum(size.values()) - sum(want.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 3 * size[s]}
        if not over:
            break
        want |= {s: 3 * size[s] for s in over}
        open_ -= over
    want |= {s: weight[s] * level for s in open_}
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in got)
    assert sorted({round(r.target, 6) for r in got}) == pytest.approx(sorted({round(t, 6) for t in want.values()}))
    for source, target in want.items():
        ids = {i for i, _, s in rows if s == source} - {1}
        assert abs(sum(r.taken for r in got if r.doc_id in ids) - target) <= 160
    first = [r.positions[0] for r in got if r.positions]
    assert first == sorted(first) and 0 <= min(first) and max(p for r in got for p in r.positions) <= 1
    assert got == mix_sources(docs, slices=8).collect()
    assert mixed_documents(docs.limit(0)).collect() == []
