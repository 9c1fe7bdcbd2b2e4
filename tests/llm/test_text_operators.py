"""Text operators against brute force on small made-up texts with odd rows."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from freightlens.llm import near_copies
from freightlens.llm.bpe import BytePairCodec, with_decoded_text, with_token_ids
from freightlens.llm.clusters import linked_items
from freightlens.llm.decontamination import hit_words, is_contaminated, with_benchmark_hits
from freightlens.llm.near_copies import band_count, near_copy_classes, one_of_each_class
from freightlens.llm.quality import with_quality

DOCS = "doc_id long, text string, bucket string"
ODD = [None, "", " ", "\n\n", "<|endoftext|>a", "a" * 9_000, "é́ ñ　x \t", "don't 12345 ½", " " * 500 + "x "]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(draw, n):
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def test_tokens_are_those_of_the_tokenizer_library(spark, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices("ab AB.,'\n é1<|", k=200)) for _ in range(200)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    for row in with_decoded_text(with_token_ids(df, tokenizer), tokenizer).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_long_pieces_need_only_the_lookahead(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        codec = BytePairCodec.from_json(file.read())
    draw = random.Random(2)
    for letters in ("ab", "the", "ing", "-="):
        piece = "".join(draw.choices(letters, k=3_000)).encode()
        assert codec._encode_piece(piece) == codec._merged(piece)


def test_benchmark_windows_are_found(spark):
    draw = random.Random(3)
    items = [("b", " ".join(words(draw, 20))), ("a", "Two words"), ("c", None), ("d", "..."), (None, "odd")]
    text = " ".join(words(draw, 30))
    docs = [(1, text + " " + " ".join(items[0][1].upper().split()[3:17]) + " two, WORDS", "x"), (2, text, "x"),
            (3, None, "x"), (4, items[0][1][:40], "x")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    for size in (1, 1 << 20):
        found = with_benchmark_hits(spark.createDataFrame(docs, DOCS), bench, block_bytes=size)
        rows = found.select("doc_id", "hits.n_words", hit_words(found.hits), "hits.items", is_contaminated(found.hits)).collect()
        assert [tuple(r) for r in rows] == [(1, 46, 16, ["a", "b"], True), (2, 30, 0, [], False), (3, 0, 0, [], False),
                                            (4, 7, 0, [], False)]


def test_quality_counts(spark):
    texts = ["a b c\na b c\n\na b c x", None, "", "  \n ", "#*$ <|> é", "one two"]
    rows = with_quality(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)).collect()
    counts = [(r.quality.n_words, r.quality.word_chars, r.quality.n_symbols, r.quality.n_dup_lines,
               r.quality.n_repeat_words) for r in rows]
    assert counts == [(10, 10, 0, 1, 9), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (3, 7, 6, 0, 0),
                      (2, 6, 0, 0, 0)]
    good = "the man and the dog went to a house on the hill " + " ".join(words(random.Random(4), 60))
    assert with_quality(spark.createDataFrame([(1, good, "x"), (2, good.replace(" ", " # "), "x")], DOCS)) \
        .select("quality.kept").collect() == [(True,), (False,)]


def shingles(text):
    w = text.lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_copies_form_the_classes_of_all_pairs(spark):
    draw = random.Random(5)
    texts = []
    for _ in range(25):
        base = words(draw, 120)
        for _ in range(draw.randrange(1, 6)):
            copy = list(base)
            for _ in range(draw.randrange(0, 4)):
                copy[draw.randrange(120)] = "edited"
            texts.append(" ".join(copy))
    texts += [None, "", "...", "few words", "Few, words", texts[0]]
    group = list(range(len(texts)))
    sets = [shingles((t or "").replace(",", "").replace(".", "")) for t in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in near_copy_classes(df).collect()}
    assert [found[i].class_id for i in range(len(texts))] == group
    assert all((found[i].n_links > 0) == (group.count(g) > 1) for i, g in enumerate(group))
    assert {r.doc_id for r in one_of_each_class(df).collect()} == set(group)
    assert near_copy_classes(df.where("false")).collect() == []
    assert 1 - (1 - 0.8 ** 6) ** band_count() >= 0.999


def test_every_link_between_texts_is_counted(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CLASS_BLOCK", 5)
    base = words(random.Random(8), 120)
    texts = [" ".join(base[:5 * i] + ["edited"] + base[5 * i + 1:]) for i in range(1, 21)] + [" ".join(base)] * 2
    sets = [shingles(t) for t in texts[:21]]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    found = {r.doc_id: r.n_links for r in near_copy_classes(
        spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)).collect()}
    assert min(links) == 20 and found == dict(enumerate(links[:20])) | {20: links[20] + 1, 21: links[20] + 1}


def test_links_in_large_buckets_are_found(spark):
    members = spark.range(1200).selectExpr("id % 2 as bucket", "id")
    _, classes = linked_items(members, lambda ids: ids, lambda pairs, _: pairs.where("b - a = 600"),
                              lambda ids: ids.selectExpr("id", "id % 600 as traits"), lambda a, b: a == b)
    assert {(r.id, r.class_id) for r in classes.collect()} == {(i, i % 600) for i in range(1200)}


def test_a_large_group_of_edited_copies_keeps_the_classes_of_all_pairs(spark):
    random = np.random.default_rng(5)
    base, texts = [f"w{i}" for i in range(100)], []
    for _ in range(1100):
        words = list(base)
        for at in random.integers(0, 100, random.integers(0, 7)):
            words[at] = f"x{random.integers(1 << 40)}"
        texts.append(words)
    grams = [{tuple(t[i:i + 5]) for i in range(96)} for t in texts]
    parent = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if parent[a] != parent[b] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    assert 1 < len(set(parent)) < 900
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copy_classes(df).collect()} == dict(enumerate(parent))
