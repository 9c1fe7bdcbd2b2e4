"""Removal of repeated strings against brute force; all texts are made up."""

import random
from collections import Counter

from freightlens.llm.substrings import without_repeated_strings

LENGTH = 40


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        hit = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                hit[i:i + length] = [True] * length
        runs = sum(h and not before for h, before in zip(hit, [False, *hit]))
        out.append((bytes(b for b, h in zip(d, hit) if not h), sum(hit), runs))
    return out


def check(spark, texts, length=LENGTH, **options):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r.rest for r in without_repeated_strings(df, length=length, **options).collect()}
    for i, (kept, removed, runs) in enumerate(expected(texts, length)):
        assert (bytes(found[i].kept), found[i].n_bytes - len(kept), len(found[i].removed)) == (kept, removed, runs), i


def test_same_result_as_brute_force(spark):
    draw = random.Random(5)
    parts = ["".join(draw.choices("abcé\n ", k=draw.randrange(1, 90))) for _ in range(25)]
    texts = [None, "", "a" * 39, "a" * 40, "b" * 41, "c" * 300, "abc" * 100]
    for _ in range(150):
        text = "".join(draw.choices(parts, k=draw.randrange(0, 7)))
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(text) + 1)
            text = text[:at] + draw.choice("xyz") + text[at + draw.randrange(2):]
        texts.append(text)
    check(spark, texts)
    check(spark, texts, most_pieces=1)


def test_long_texts_and_full_length(spark):
    draw = random.Random(6)
    long = "".join(draw.choices("abcdefgh ", k=300_000))
    check(spark, [long, "x" + long[262_000:262_500], long[100:499], long[5_000:5_400] + "é" * 500], 400)


def test_no_rows(spark):
    assert without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
