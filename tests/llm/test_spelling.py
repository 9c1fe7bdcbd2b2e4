"""Spelling groups against deleting and replacing every letter of every word."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np

from freightlens.llm import spelling


def all_near(words):
    """The near words of each word, by joining words that are equal without one letter."""
    near, holes = {w: set() for w in words}, {}
    for w in words:
        for i in range(len(w)):
            holes.setdefault((i, w[:i] + w[i + 1:]), set()).add(w)
            if w[:i] + w[i + 1:] in near:
                near[w].add(w[:i] + w[i + 1:])
                near[w[:i] + w[i + 1:]].add(w)
    for group in holes.values():
        for w in group:
            near[w] |= group - {w}
    return near


def expected_groups(counts, lead=2):
    near, form, rows = all_near(counts), {}, []
    for w in counts:
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= lead * counts[w]:
            form[w] = best
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return sorted(rows)


def grouped(spark, counts, **options):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return sorted(map(tuple, spelling.spelling_groups(words, **options).collect()))


def test_small_table(spark):
    counts = {"letter": 90, "leter": 9, "lettre": 3, "lettr": 4, "better": 45, "bettér": 3, "bettèr": 3, "leteer": 3,
              "other": 6, "othar": 3, "othir": 6, "aaaaaaaa": 5, "aaaaaaa": 20, "aaaaaab": 5, "a": 7, "ab": 3}
    assert grouped(spark, counts) == expected_groups(counts)
    assert grouped(spark, {}) == []


def test_words_of_a_table(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("text")
    found = dict(map(tuple, spelling.word_counts(docs).collect()))
    texts = Counter()
    for (text,) in docs.collect():
        for run in "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "").split():
            texts["".join(c.lower() if c.isascii() else c for c in run)] += 1
    assert found == {w: n for w, n in texts.items() if len(w) >= 5 and n >= 3}
    expected = expected_groups(found)
    assert grouped(spark, found) == expected
    assert grouped(spark, found, region_words=200) == expected


@settings(max_examples=50, deadline=None)
@given(st.lists(st.text("abé", min_size=6, max_size=6), min_size=1, max_size=40, unique=True),
       st.lists(st.text("abé", min_size=5, max_size=5), min_size=1, max_size=40, unique=True))
def test_pairs_of_two_lengths(members, queries):
    def pairs(other, size, radius, alike):
        found = spelling._near_pairs(spelling._codes(members, 6), spelling._codes(other, size), radius, alike)
        return {(other[q], members[m]) for left, right in found for q, m in zip(left, right)}

    assert pairs(members, 6, 2, spelling._one_replaced) == {
        (q, m) for q in members for m in members if sum(a != b for a, b in zip(q, m)) == 1}
    assert pairs(queries, 5, 1, spelling._one_inserted) == {
        (q, m) for q in queries for m in members if q in {m[:i] + m[i + 1:] for i in range(6)}}


def test_counts_beyond_the_points(spark):
    words = ["a" * 9 + "b" * i for i in range(6)] + ["ñ" * 5, "ñ" * 6, "a" * 4000, "a" * 4001]
    counts = {w: 3 * 2 ** i for i, w in enumerate(words)}
    assert grouped(spark, counts) == expected_groups(counts)
    assert np.array_equal(spelling._points(spelling._codes(["abc"], 3)), spelling._points(spelling._codes(["cba"], 3)))
