"""Groups spelling variants: words that differ by one letter, led by the most frequent.

Words are points of letter counts.  One inserted or deleted letter moves a word
by 1 in L1 distance, one replaced letter by 2, so all near words of a word lie
in a small ball around it.  K-d trees over the words of one length find the
points in that ball, skipping every subtree whose box is too far, and the order
of the letters decides.  The upper levels of a tree cut large lengths into regions,
one per group, so that no task holds all words of a length.

A count is written as so many ones, which makes the L1 distance of two points,
and of a point and a box, the number of bits that differ.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.session import checkpoint_root

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A form must be so many times as frequent as its variant.
LEAD = 2
#: Words of one length per region, about; it bounds the memory of a task.
REGION_WORDS = 50_000
#: Words per region in the sample that places the cuts; the cuts never change the result.
SAMPLED = 64
#: Distinct points per leaf of a tree.
_LEAF = 8
_QUERIES = 4096
_COMPARED = 1 << 22
_KINDS, _LEVELS = 32, 4


def word_counts(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for the words of all texts, A-Z in lower case; null text has none."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    run = F.col("run")
    # Only A-Z change case; lower() does that, and faster, for words without other letters.
    word = F.when(F.length(run) == F.octet_length(run), F.lower(run)).otherwise(F.translate(run, upper, lower))
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("run"))
    return runs.where(F.length("run") >= least_length).groupBy(word.alias("word")).agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count)


def _codes(words, length):
    """Code points of words of one length, one row each."""
    codes = np.array(words, dtype=f"U{length}").view(np.uint32).reshape(len(words), length)
    return codes.astype(np.uint8) if not codes.size or codes.max() < 256 else codes


def _points(codes):
    """Letter counts as 128 bits: a to z count on their own, other letters in six kinds, up to four each."""
    kinds = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % 6).astype(np.intp)
    counts, rows = np.zeros((len(codes), _KINDS), dtype=np.int32), np.arange(len(codes))
    for column in kinds.T:
        counts[rows, column] += 1
    bits = counts[:, :, None] > np.arange(_LEVELS)
    return np.packbits(bits.reshape(len(codes), -1), axis=1).view(np.uint64)


class _Tree:
    """A k-d tree: every node has the bits that all its points have (``ones``) and that none has (``zeros``)."""

    def __init__(self, points, leaf, fitted=True):
        """``fitted`` boxes are as small as their points allow; others reach to the cuts and cover all space."""
        bits = np.unpackbits(points.view(np.uint8), axis=1)
        self.points, self.order = points, np.arange(len(points))
        ones, zeros, self.children, self.spans = [], [], [], []
        none = np.zeros(bits.shape[1], dtype=np.uint8)
        todo = [(0, len(points), none, none, None)]
        while todo:
            start, end, has, lacks, parent = todo.pop()
            if parent is not None:
                self.children[parent[0]][parent[1]] = len(self.spans)
            inside = bits[self.order[start:end]]
            share = inside.sum(axis=0, dtype=np.int64)
            if fitted:
                has, lacks = (share == end - start).astype(np.uint8), (share == 0).astype(np.uint8)
            at = int(np.argmin(np.abs(2 * share - (end - start))))
            ones.append(has)
            zeros.append(lacks)
            self.children.append([-1, -1])
            self.spans.append((start, end))
            if end - start > leaf and 0 < share[at] < end - start:
                above = inside[:, at] == 1
                self.order[start:end] = np.concatenate((self.order[start:end][~above], self.order[start:end][above]))
                cut, node = end - int(share[at]), len(self.spans) - 1
                mark = none.copy()
                mark[at] = 1
                todo += [(start, cut, has, lacks | mark, (node, 0)), (cut, end, has | mark, lacks, (node, 1))]
        self.ones, self.zeros = (np.packbits(np.array(x), axis=1).view(np.uint64) for x in (ones, zeros))
        self.children, self.spans = np.array(self.children), np.array(self.spans)

    def leaves(self, queries, radius):
        """(query, node) for the leaves whose boxes come within ``radius`` of a query."""
        at, node, found = np.arange(len(queries)), np.zeros(len(queries), dtype=np.intp), []
        while len(at):
            asked = queries[at]
            apart = np.bitwise_count((self.ones[node] & ~asked) | (self.zeros[node] & asked)).sum(axis=1)
            at, node = at[apart <= radius], node[apart <= radius]
            last = self.children[node, 0] < 0
            found.append((at[last], node[last]))
            at, node = np.repeat(at[~last], 2), self.children[node[~last]].ravel()
        return tuple(map(np.concatenate, zip(*found))) if found else (at, node)

    def within(self, queries, radius):
        """(query, point) for the points within ``radius`` of a query."""
        at, node = self.leaves(queries, radius)
        at, place = _spread(at, *self.spans[node].T)
        point = self.order[place]
        near = np.bitwise_count(queries[at] ^ self.points[point]).sum(axis=1) <= radius
        return at[near], point[near]


def _spread(values, starts, ends):
    """Every value repeated for each number from its start up to its end, and those numbers."""
    sizes = ends - starts
    offsets = np.cumsum(sizes) - sizes
    return np.repeat(values, sizes), np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)


def _one_replaced(left, right):
    return (left != right).sum(axis=1) == 1


def _one_inserted(short, long):
    """Whether ``long`` is ``short`` with one more letter: they agree before and after some place."""
    def agreed(same):
        return np.where(same.all(axis=1), same.shape[1], np.argmin(same, axis=1))

    return agreed(short == long[:, :-1]) + agreed((short == long[:, 1:])[:, ::-1]) >= short.shape[1]


def _near_pairs(members, queries, radius, alike):
    """(query, member) numbers of all words that are ``alike``, given as codes."""
    points, of = np.unique(_points(members), axis=0, return_inverse=True)
    by_point, ends = np.argsort(of, kind="stable"), np.cumsum(np.bincount(of))
    starts, tree, asked = np.append(0, ends[:-1]), _Tree(points, _LEAF), _points(queries)
    step = max(1, _COMPARED // members.shape[1])
    for low in range(0, len(asked), _QUERIES):
        query, point = tree.within(asked[low:low + _QUERIES], radius)
        total = np.cumsum(ends[point] - starts[point])
        for cut in np.split(np.arange(len(query)), np.searchsorted(total, np.arange(step, total[-1:].sum(), step))):
            left, place = _spread(query[cut] + low, starts[point[cut]], ends[point[cut]])
            right = by_point[place]
            near = alike(queries[left], members[right])
            yield left[near], right[near]


def _near_words(length, frame):
    """For each word of a group: its near words in the group, and the most frequent of them."""
    frame = frame.sort_values("word", key=lambda words: words.map(lambda w: w.encode("utf-8")), ignore_index=True)
    words, counts, is_member = frame["word"].to_numpy(dtype=object), frame["n"].to_numpy(), frame["member"].to_numpy()
    sizes, members = frame["word"].str.len().to_numpy(), np.flatnonzero(is_member)
    links = [(members[:0], members[:0])]
    for size, radius, alike in ((length, 2, _one_replaced), (length - 1, 1, _one_inserted)):
        queries = np.flatnonzero(~is_member & (sizes == size))
        if not len(members) or not len(queries):
            continue
        for left, right in _near_pairs(_codes(words[members], length), _codes(words[queries], size), radius, alike):
            links.append((queries[left], members[right]))
            if size < length:
                links.append((members[right], queries[left]))
    word, near = map(np.concatenate, zip(*links))
    order = np.lexsort((near, -counts[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.concatenate((word[:1] >= 0, word[1:] != word[:-1])))
    return pd.DataFrame({"word": pd.Series(words[word[first]], dtype=object), "n_near": np.diff(np.append(first, len(word))),
                         "form_n": counts[near[first]], "form": pd.Series(words[near[first]], dtype=object)})


def _regions(words, region_words):
    """A tree of cuts for each length with more than ``region_words`` words."""
    large = words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).where(
        F.col("n") > region_words)
    sample = words.join(F.broadcast(large.select("length")), F.length("word") == F.col("length")).where(
        F.pmod(F.xxhash64("word"), F.lit(max(1, region_words // SAMPLED))) == 0).select("word").toPandas()["word"]
    return {int(length): _Tree(_points(_codes(list(some), int(length))), SAMPLED, fitted=False)
            for length, some in sample.groupby(sample.str.len())}


def _dealt(words, region_words):
    """Each word as a member of its region, and as a query in all regions that may hold near words."""
    trees = _regions(words, region_words)

    def deal(frames):
        for frame in frames:
            for size, some in frame.groupby(frame["word"].str.len()):
                word, n = some["word"].to_numpy(dtype=object), some["n"].to_numpy()
                points = _points(_codes(word, int(size)))
                for length, radius, member in ((size, 0, True), (size, 2, False), (size + 1, 1, False)):
                    at, region = (trees[length].leaves(points, radius) if length in trees
                                  else (np.arange(len(word)), np.zeros(len(word), dtype=np.int64)))
                    yield pd.DataFrame({"word": pd.Series(word[at], dtype=object), "n": n[at], "length": length,
                                        "region": region, "member": member})

    return words.select("word", "n").mapInPandas(deal, "word string, n long, length int, region long, member boolean")


def spelling_groups(words: DataFrame, lead: int = LEAD, region_words: int = REGION_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for a table of different words and their counts ``n``.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other; ``n_near`` counts them.  A word's ``form`` is its most
    frequent near word, the first in code-point order among equals, if that is
    ``lead`` times as frequent as the word; ``form_n`` is its count.  ``root``
    is where the forms end, the word itself if it has none.  Rows without a
    word or count are left out.
    """
    checkpoint_root(words.sparkSession)
    words = words.where("word != '' and n is not null").select("word", "n").checkpoint()
    near = _dealt(words, region_words).groupBy("length", "region").applyInPandas(
        lambda key, frame: _near_words(int(key[0]), frame), "word string, n_near long, form_n long, form string")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                    F.min(F.struct(-F.col("form_n"), F.col("form").alias("form"))).alias("best"))
    leads = -F.col("best.col1") >= lead * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.col1")).alias("form_n")).checkpoint()
    # Counts grow by ``lead`` from form to form, which bounds the steps; each round doubles those taken.
    low, high = found.agg(F.min("n"), F.max("n")).first()
    steps = math.log(high / max(low, 1), lead) + 1 if high else 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
