"""Ranked search against scoring every document by the formula."""

import math
import re
import uuid
from collections import Counter

import pytest

from freightlens.llm import queries, ranking
from freightlens.session import work_location

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def score_all(docs, items, k=10):
    """Rows (item, rank, id, score) by scoring each document on its own."""
    counted = [(i, Counter(terms_of(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    total, length = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    rows = []
    for item, text in items:
        ranked = []
        for i, c, n in counted:
            m = 25 + 75 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text) if t in c)
            if score > 0:
                ranked.append((-score, i))
        rows += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(ranked)[:k], 1)]
    return sorted(rows)


def search(spark, docs, items, segment_terms=ranking.SEGMENT_TERMS, **options):
    index = ranking.lexical_index(spark.createDataFrame(docs, "doc_id long, text string"),
                                  work_location(spark, uuid.uuid4().hex), segment_terms=segment_terms)
    found = ranking.best_documents(index, spark.createDataFrame(items, "item_id long, text string"), **options)
    return sorted(map(tuple, found.collect()))


def test_small_documents(spark):
    docs = [(5, "Red fox, red den"), (2, "red fox den"), (3, "red fox den"), (4, None), (6, "..."), (7, "ÉTÉ été 42"),
            (9, "owl " * 5000), (1, "owl")]
    items = [(1, "red red fox"), (2, "ÉTÉ"), (3, "nothing"), (4, None), (5, "owl RED 42")]
    for size in (1, 5, 10**6):
        assert search(spark, docs, items, segment_terms=size) == score_all(docs, items)
    assert search(spark, docs, items, k=1, block_terms=2) == score_all(docs, items, k=1)


def test_empty_tables(spark):
    assert search(spark, [], [(1, "red")]) == []
    assert search(spark, [(1, "red")], []) == []


def test_repeated_rows(spark):
    found = search(spark, [(1, "red fox")] * 2 + [(2, "owl")] * 3, [(1, "fox")] * 2)
    assert [row[:3] for row in found] == [(1, 1, 1), (1, 2, 1)]


@pytest.mark.parametrize("step", [64, 2048])
def test_whole_tables(spark, tiny, step, monkeypatch):
    monkeypatch.setattr(ranking, "STEP", step)
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{tiny}/benchmark.parquet").select("item_id", "text")
    found = sorted(map(tuple, queries.best_documents_per_item(spark, tiny).collect()))
    assert found == score_all([tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()])
