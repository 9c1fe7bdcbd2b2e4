"""Find benchmark passages inside documents by multi-pattern search.

Every 13-word window of a benchmark item is a pattern.  Documents are searched
word by word with a shift table (Wu and Manber, 1994): the table holds, for
each two-word block, how far the search may move on before an occurrence can
end; blocks that end a pattern lead to a bucket of patterns, which are compared
with the document's words directly.
"""

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.words import folded_words

WINDOW = 13
BLOCK = 2
#: Benchmark items are searched for in blocks of at most so many text bytes.
BLOCK_BYTES = 32 << 20

SPANS = "array<struct<start:long,end:long>>"
HITS = f"n_words long, spans {SPANS}, items array<string>"


class PatternSearch:
    """Shift tables and buckets over the word windows of benchmark items."""

    def __init__(self, items, window=WINDOW):
        """``items`` yields (item id, text); patterns of one length share a shift table."""
        self.items = []
        owners = defaultdict(list)
        for item_id, text in items:
            words = folded_words(text)
            if words:
                self.items.append(None if item_id is None else str(item_id))
                for i in range(max(1, len(words) - window + 1)):
                    owners[tuple(words[i:i + window])].append(len(self.items) - 1)
        by_length = defaultdict(list)
        for pattern in owners:
            by_length[len(pattern)].append(pattern)
        self.owners = dict(owners)
        self.tables = [(m, *self._table(m, patterns)) for m, patterns in sorted(by_length.items())]

    @staticmethod
    def _table(length, patterns):
        """Shift of each block, and the patterns by their last block (a single word if shorter)."""
        block = min(BLOCK, length)
        shifts, buckets = {}, defaultdict(list)
        for pattern in patterns:
            for end in range(block, length + 1):
                key = pattern[end - block:end]
                shifts[key] = min(shifts.get(key, length), length - end)
            buckets[pattern[length - block:]].append(pattern)
        return shifts, dict(buckets)

    def occurrences(self, words):
        """(start, end, pattern) of every occurrence, in word positions."""
        for length, shifts, buckets in self.tables:
            block = min(BLOCK, length)
            furthest = length - block + 1
            end, shift_of = length, shifts.get
            while end <= len(words):
                key = tuple(words[end - block:end])
                shift = shift_of(key, furthest)
                if shift:
                    end += shift
                    continue
                start = end - length
                for pattern in buckets[key]:
                    if words[start] == pattern[0] and tuple(words[start:end]) == pattern:
                        yield start, end, pattern
                end += 1

    def search(self, text):
        """Word count, merged spans of hit words and the ids of the items found."""
        words = folded_words(text)
        spans, found = [], set()
        for start, end, pattern in sorted(self.occurrences(words)):
            found.update(self.owners[pattern])
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
        ids = sorted({self.items[i] for i in found} - {None})
        return len(words), [{"start": a, "end": b} for a, b in spans], ids


def _blocks(benchmark, item_id, text, block_bytes):
    """Lists of (id, text) of bounded size, read partition by partition."""
    block, size = [], 0
    for row in benchmark.select(item_id, text).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_for(spark, patterns):
    """A column function that searches texts for broadcast patterns."""
    shared = spark.sparkContext.broadcast(patterns)

    @F.pandas_udf(HITS)
    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.search(t) for t in texts], columns=["n_words", "spans", "items"])

    return search


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "hits",
                        item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add a struct column with the document's word count, hit spans and item ids.

    ``spans`` are word positions covered by benchmark windows, one array per
    block of benchmark items merged into disjoint ascending runs; ``items`` are
    the distinct ids found, sorted.  A null or empty text has no words and no
    hits; items without words are never found, and an item without id counts as
    a hit but can't be listed.  Items are broadcast in blocks of bounded size,
    so a large benchmark collection costs more passes, not more memory.
    """
    spark = docs.sparkSession
    found = []
    for block in _blocks(benchmark, item_id, item_text, block_bytes):
        found.append(_search_for(spark, PatternSearch(block, window))(docs[text]))
    if not found:
        found.append(_search_for(spark, PatternSearch([], window))(docs[text]))
    if len(found) == 1:
        return docs.withColumn(into, found[0])
    parts = [f"{into}_{i}" for i in range(len(found))]
    searched = docs.select("*", *[c.alias(p) for c, p in zip(found, parts)])
    merged = F.struct(
        searched[parts[0]].n_words.alias("n_words"),
        F.pandas_udf(_merged_spans, SPANS)(F.flatten(F.array(*[searched[p].spans for p in parts]))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[searched[p]["items"] for p in parts])))).alias("items"))
    return searched.withColumn(into, merged).drop(*parts)


def _merged_spans(spans: pd.Series) -> pd.Series:
    """Join overlapping or touching spans into disjoint ascending ones."""
    def merge(row):
        out = []
        for start, end in sorted((s["start"], s["end"]) for s in row):
            if out and start <= out[-1]["end"]:
                out[-1]["end"] = max(out[-1]["end"], end)
            else:
                out.append({"start": start, "end": end})
        return out

    return spans.map(merge)


def hit_words(hits):
    """Words covered by the spans of a hits column."""
    return F.aggregate(hits.spans, F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)


def is_contaminated(hits, share: int = 20):
    """Whether at least one word in ``share`` lies inside a benchmark passage."""
    return (hit_words(hits) > 0) & (hit_words(hits) * share >= hits.n_words)
