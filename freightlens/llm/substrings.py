"""Exact removal of long byte strings that occur more than once.

Every run of ``length`` bytes has an anchor, its smallest 16-byte gram, so
equal strings have equal anchors at equal places.  Neighbouring strings with
one anchor form a piece.  Pieces that are equal repeat as a whole; the others
are lined up at their anchor as shards of one text, and the shards' orders are
interleaved by a positional Burrows-Wheeler transform (Durbin, 2014): each
further byte refines the interleave by a stable partition, which carries the
lengths of common strings along, so nothing is sorted anew.  Where very many
pieces have one anchor, their strings are counted one by one instead, so that
no task has to hold them all.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.columns import settled
from freightlens.llm.passages import running_extreme
from freightlens.llm.words import mix, power_tables
from freightlens.session import checkpoint_root

LENGTH = 400
GRAM = 16
#: Strings of a text that are looked at together, and pieces per interleave.
_SLICE = 1 << 18
_TOGETHER = 8_000

_ABSENT = 256


def _grams(data):
    """A 64-bit hash of every ``GRAM`` bytes."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64).ravel()
    return mix(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + mix(words[8:]))


def pieces(data, length=LENGTH):
    """(key, print, start, count, place) arrays: runs of strings with one anchor.

    A piece covers the strings that begin at ``start`` and the ``count - 1``
    positions after it; ``place`` is where the anchor lies behind ``start``.
    Equal pieces have equal keys and prints.
    """
    parts = []
    for begin in range(0, max(0, len(data) - length + 1), _SLICE):
        grams = _grams(np.frombuffer(data, np.uint8, min(_SLICE + length - 1, len(data) - begin), begin))
        ranked = grams & ~np.uint64(0xFFFFFFFF) | np.arange(len(grams), dtype=np.uint64)
        anchors = (running_extreme(ranked, length - GRAM + 1, True) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.diff(anchors, prepend=-1))
        count = np.diff(start, append=len(anchors))
        up, down = power_tables(len(grams) + 1)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(grams * up[:len(grams)])))
        prints = mix((sums[start + count + length - GRAM] - sums[start]) * down[start] + count.astype(np.uint64))
        anchor = anchors[start]
        parts.append((grams[anchor].view(np.int64), prints.view(np.int64), start + begin, count, anchor - start))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.empty(0, np.int64),) * 5


def string_prints(data, length=LENGTH):
    """A 64-bit hash of each string of ``length`` bytes, by its start."""
    grams = _grams(np.frombuffer(data, np.uint8))
    up, down = power_tables(len(grams) + 1)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(grams * up[:len(grams)])))
    count = len(data) - length + 1
    return mix((sums[length - GRAM + 1:] - sums[:count]) * down[:count]).view(np.int64)


def repeated_starts(groups, texts, places, length=LENGTH):
    """For each shard, at which of its positions begins a string that another shard of its group has too.

    Shards of a group are lined up at ``places``; the result is a boolean row
    per shard, with column 0 at the earliest possible start.
    """
    before = length - GRAM
    width = before + length
    table = np.full((len(texts), width), _ABSENT, np.int64)
    for row, (text, place) in enumerate(zip(texts, places)):
        table[row, before - place:before - place + len(text)] = np.frombuffer(text, np.uint8)
    order = np.argsort(groups, kind="stable")
    since = np.zeros(len(order), np.int64)
    since[np.flatnonzero(np.diff(groups[order], prepend=groups[order][:1] - 1))] = width
    found = np.zeros((len(texts), width - length + 1), bool)
    for column in range(width):
        symbols = groups[order] * (_ABSENT + 1) + table[order, column]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        same = np.zeros(len(order), bool)
        same[1:] = (symbols[1:] == symbols[:-1]) & (symbols[1:] % (_ABSENT + 1) != _ABSENT)
        fresh = np.full(len(order), column + 1)
        at = np.flatnonzero(same)
        if len(at):
            bounds = np.column_stack((moved[at - 1] + 1, moved[at] + 1)).ravel()
            fresh[at] = np.maximum.reduceat(np.append(since, 0), bounds)[::2]
        order, since = order[moved], fresh
        if column >= length - 1:
            long = column + 1 - since >= length
            long[:-1] |= long[1:]
            found[order[long], column + 1 - length] = True
    return found


def _counted_one_by_one(shards: DataFrame, length: int) -> DataFrame:
    """(id, start, end) of the strings in ``shards`` that occur more than once."""
    def spread(frames):
        for frame in frames:
            for id_, start, data in zip(frame["id"], frame["start"], frame["bytes"]):
                prints = string_prints(data, length)
                yield pd.DataFrame({"id": id_, "start": start + np.arange(len(prints)), "print": prints})

    kind = shards.schema["id"].dataType.simpleString()
    strings = shards.select("id", "start", "bytes").mapInPandas(spread, f"id {kind}, start long, print long")
    several = strings.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")
    return strings.join(several, "print").select("id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   most_pieces: int = _TOGETHER) -> DataFrame:
    """(doc_id, spans): byte ranges [start, end) covered by strings of ``length`` bytes that start elsewhere too.

    Texts are compared as UTF-8, within and across documents; spans may
    overlap.  Null and shorter texts and rows without id have none.  Ids should
    be unique: rows that share one also share their spans.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(docs[doc_id].alias("id"), docs[text].alias("text")).where("id is not null and text is not null")
    kind = docs.schema["id"].dataType.simpleString()

    def cut(frames):
        for frame in frames:
            found = [pieces(text.encode("utf-8"), length) for text in frame["text"]]
            columns = map(np.concatenate, zip(*found))
            rows = pd.DataFrame(dict(zip(("key", "print", "start", "count", "place"), columns)))
            rows.insert(0, "id", frame["id"].repeat([len(f[0]) for f in found]).to_numpy())
            yield rows

    cuts = docs.mapInPandas(cut, f"id {kind}, key long, print long, start long, count long, place long")
    kinds = cuts.groupBy("key", "print").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "start", "count", "place")).alias("at"))
    several = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("least"), F.max("n").alias("most")) \
        .where("kinds > 1 or most > 1")
    kinds = settled(kinds.join(several, "key"))
    whole = cuts.join(kinds.where("n > 1").select("key", "print"), ["key", "print"]).select(
        "id", "start", (F.col("start") + F.col("count") + length - 1).alias("end"))

    wanted = kinds.where("kinds > 1 and least = 1").select("key", "n", (F.col("kinds") > most_pieces).alias("hot"), "at.*")
    shards = docs.join(wanted.groupBy("id").agg(F.collect_list(F.struct("key", "n", "hot", "start", "count", "place"))
                                                .alias("wanted")), "id") \
        .select("id", F.encode("text", "UTF-8").alias("bytes"), "wanted") \
        .selectExpr("id", "inline(transform(wanted, w -> struct(w.key as key, w.n as n, w.hot as hot, w.start as start, "
                    f"w.place as place, substring(bytes, int(w.start + 1), int(w.count + {length - 1})) as bytes)))")
    bundles = wanted.count() // _TOGETHER + 1

    def interleave(frame: pd.DataFrame) -> pd.DataFrame:
        groups = np.unique(frame["key"].to_numpy(), return_inverse=True)[1]
        places = frame["place"].to_numpy()
        found = repeated_starts(groups, frame["bytes"].tolist(), places, length)
        found[frame["n"].to_numpy() > 1] = False
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        shift = (frame["start"].to_numpy() + places - (length - GRAM))[row]
        return pd.DataFrame({"id": frame["id"].to_numpy()[row], "start": begin + shift, "end": end + shift + length - 1})

    partly = shards.where("not hot").groupBy(F.pmod(F.xxhash64("key"), F.lit(bundles))).applyInPandas(
        interleave, f"id {kind}, start long, end long")
    if wanted.where("hot").first():
        partly = partly.union(_counted_one_by_one(shards.where("hot"), length))
    return whole.union(partly).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")) \
        .withColumnRenamed("id", doc_id)


def _rest(data, spans):
    """The bytes outside all spans, and the maximal runs inside."""
    runs = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    edges = [0, *(x for run in runs for x in run), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), runs


def without_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "rest",
                             length: int = LENGTH, **options) -> DataFrame:
    """Add a struct column with ``kept`` (remaining bytes), ``n_bytes`` and ``removed`` (maximal runs [start, end)).

    A cut may fall inside a character, so ``kept`` is binary.  A null text
    counts as empty.  See ``repeated_spans``.
    """
    spans = settled(repeated_spans(docs, doc_id, text, length, **options).select(F.col(doc_id).alias("_span_id"), "spans"))

    @F.pandas_udf("kept binary, n_bytes long, removed array<array<long>>")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, row in zip(texts, found):
            data = (text or "").encode("utf-8")
            kept, runs = _rest(data, [] if row is None else row)
            rows.append((kept, len(data), runs))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "removed"])

    joined = docs.join(spans, docs[doc_id] == spans["_span_id"], "left")
    return joined.select(*[docs[c] for c in docs.columns], cut(docs[text], spans["spans"]).alias(into))
