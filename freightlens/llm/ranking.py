"""Ranked lexical search: the best documents for each of many text queries.

Documents are indexed in segments.  A segment has one row per term with the
positions of the documents that hold it, and one row without a term that lists
all its documents and their lengths.  Spark joins the lists with the terms of
the queries and brings those of one segment and one block of queries together,
so neither the index nor the queries pass through the driver.

Inside a segment each query is answered in two steps.  Its short lists are
summed up term by term.  The sums then act as one more list with a known
highest score, and documents are visited in order across it and the long
lists, skipping those whose highest possible score cannot reach the best found.

Terms are runs of digits, ASCII letters in lower case and non-ASCII characters,
kept as 64-bit hashes: two of a billion terms share one with a chance of 3 %,
and a query term is affected far less often.
"""

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.words import word_hashes
from freightlens.session import checkpoint_root, work_location

#: A segment ends with the document that brings it to so many terms; it bounds the memory of a task.
SEGMENT_TERMS = 2_000_000
#: Different terms of the queries that are searched together.
BLOCK_TERMS = 50_000
#: Lists that together hold at most this share of a segment's documents are summed up first.
SHORT = 0.1
#: Documents that are visited at a time.
STEP = 2048


def _lists(offsets, values, kind):
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _segment(number, ids, hashes):
    """Two record batches: the segment's documents in order of their ids, and the list of each term."""
    order = pc.sort_indices(ids).to_numpy()
    lengths = np.array([len(hashes[i]) for i in order], dtype=np.int32)
    terms = np.concatenate([hashes[i] for i in order]).view(np.int64)
    docs = np.repeat(np.arange(len(order), dtype=np.int32), lengths)
    by_term = np.argsort(terms, kind="stable")
    terms, docs = terms[by_term], docs[by_term]
    first = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1]))))
    counts = np.diff(np.append(first, len(terms))).astype(np.int32)
    terms, docs = terms[first], docs[first]
    starts = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1])))
    ends = np.append(starts, len(terms))
    names = ["segment", "term", "n_docs", "n_terms", "docs", "counts", "ids"]
    yield pa.RecordBatch.from_arrays([
        pa.array([number], pa.int64()), pa.nulls(1, pa.int64()), pa.array([len(order)], pa.int64()),
        pa.array([int(lengths.sum())], pa.int64()), pa.nulls(1, pa.list_(pa.int32())),
        _lists([0, len(lengths)], lengths, pa.int32()),
        pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), ids.take(pa.array(order)))], names)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.full(len(starts), number)), pa.array(terms[starts]), pa.array(np.diff(ends)),
        pa.array(np.add.reduceat(counts, starts, dtype=np.int64)), _lists(ends, docs, pa.int32()),
        _lists(ends, counts, pa.int32()), pa.nulls(len(starts), pa.list_(ids.type))], names)


def lexical_index(docs: DataFrame, location: str, doc_id: str = "doc_id", text: str = "text",
                  segment_terms: int = SEGMENT_TERMS) -> DataFrame:
    """Write the term lists of all documents to ``location`` and return them as a table.

    Columns: segment, term (null in the row of the segment itself), n_docs,
    n_terms, docs (positions in the segment), counts (occurrences, or lengths
    of the documents) and ids.  A document without terms, null text included,
    is not indexed.  A repeated row is a document of its own.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def index(batches):
        number, ids, hashes, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for at, value in enumerate(batch.column(1)):
                found = word_hashes(value.as_py())
                if not len(found):
                    continue
                ids.append(batch.column(0).slice(at, 1))
                hashes.append(found)
                size += len(found)
                if size >= segment_terms:
                    yield from _segment(number, pa.concat_arrays(ids), hashes)
                    number, ids, hashes, size = number + 1, [], [], 0
        if hashes:
            yield from _segment(number, pa.concat_arrays(ids), hashes)

    docs.select(doc_id, text).mapInArrow(
        index, "segment long, term long, n_docs long, n_terms long, docs array<int>, counts array<int>, "
               f"ids array<{kind}>").write.parquet(location)
    return docs.sparkSession.read.parquet(location)


def _query_terms(queries: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item, term, times) for every different term of an item."""
    def split(batches):
        for batch in batches:
            for at, value in enumerate(batch.column(1)):
                terms, times = np.unique(word_hashes(value.as_py()).view(np.int64), return_counts=True)
                item = batch.column(0).take(pa.array(np.full(len(terms), at)))
                yield pa.RecordBatch.from_arrays([item, pa.array(terms), pa.array(times)], ["item", "term", "times"])

    kind = queries.schema[item_id].dataType.simpleString()
    found = queries.select(item_id, text).distinct().mapInArrow(split, f"item {kind}, term long, times long")
    return found.groupBy("item", "term").agg(F.sum("times").alias("times"))


def _impact(counts, damping):
    """What one unit of a term's weight adds to a document's score."""
    counts = counts.astype(np.int64)
    return counts * 1_000_000_000 // (counts * 1000 + damping * 8)


def _best(lists, damping, k):
    """Positions and scores of the ``k`` best documents for (docs, counts, weight) lists, best first.

    Of equal scores the document with the lower position comes first.
    """
    lists = sorted(lists, key=lambda x: len(x[0]))
    sums, used, summed = np.zeros(len(damping), dtype=np.int64), 0, 0
    for docs, counts, weight in lists:
        used += len(docs)
        if summed and used > SHORT * len(damping):
            break
        sums[docs] += weight * _impact(counts, damping[docs])
        summed += 1
    held, least = np.flatnonzero(sums), damping.min()
    # Every iterator: its highest possible score, its documents, and what scores them.
    runs = [(int(sums.max()), held, sums[held], None)]
    for docs, counts, weight in lists[summed:]:
        runs.append((int(weight * _impact(counts.max(), least)), docs, counts, weight))
    runs.sort(key=lambda run: run[0])
    below = np.concatenate(([0], np.cumsum([run[0] for run in runs])))
    # The sums alone are already a lower bound of the k-th best score.
    bar = max(0, int(np.partition(sums[held], len(held) - k)[len(held) - k]) - 1) if len(held) >= k else 0
    best, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    for start in range(0, len(damping), STEP):
        needed = int(np.searchsorted(below[1:], bar, side="right"))
        if needed == len(runs):
            break
        ranges = [run[1][slice(*np.searchsorted(run[1], (start, start + STEP)))] for run in runs[needed:]]
        docs = np.unique(np.concatenate(ranges)).astype(np.int64)
        total = np.zeros(len(docs), dtype=np.int64)
        for at in range(len(runs) - 1, -1, -1):
            reachable = total + below[at + 1] > bar
            docs, total = docs[reachable], total[reachable]
            if not len(docs):
                break
            _, members, values, weight = runs[at]
            place = np.minimum(np.searchsorted(members, docs), len(members) - 1)
            hit = members[place] == docs
            found = values[place[hit]]
            total[hit] += found if weight is None else weight * _impact(found, damping[docs[hit]])
        above = total > bar
        best, scores = np.concatenate((best, docs[above])), np.concatenate((scores, total[above]))
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
        if len(scores) == k:
            bar = max(bar, int(scores[-1]))
    return best, scores


def _search(table, n_docs, n_terms, k):
    """The best documents of one segment for each item of one block, as (item, doc_id, score)."""
    table = table.combine_chunks()
    own = pc.index(table["term"].is_null(), True).as_py()
    ids = table["ids"][own].values
    lengths = table["counts"][own].values.to_numpy().astype(np.int64)
    damping = 25 + 75 * lengths * n_docs // n_terms
    table = table.filter(table["term"].is_valid()).combine_chunks()
    queries = {}
    for docs, counts, uses in zip(table["docs"], table["counts"], table["uses"]):
        postings = docs.values.to_numpy(), counts.values.to_numpy()
        for item, weight in zip(uses.values.field("item").to_pylist(), uses.values.field("weight").to_pylist()):
            queries.setdefault(item, []).append((*postings, weight))
    items, found, scores = [], [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for item, lists in queries.items():
        docs, points = _best(lists, damping, k)
        items += [item] * len(docs)
        found.append(docs)
        scores.append(points)
    kind = table.schema.field("uses").type.value_type.field("item").type
    return pa.table({"item": pa.array(items, kind), "doc": ids.take(pa.array(np.concatenate(found))),
                     "score": pa.array(np.concatenate(scores))})


def best_documents(index: DataFrame, queries: DataFrame, item_id: str = "item_id", text: str = "text",
                   k: int = 10, doc_id: str = "doc_id", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents of ``index`` with the highest scores above 0 for each item.

    A term that ``df`` of N documents hold weighs floor(1000 ln((2N + 2) / (2 df + 1))).
    Each time an item names it, a document gains that weight times
    10^9 tf div (1000 tf + 8 m), where m is 25 plus 75 times the document's
    length over the mean length, rounded down.  Equal scores rank by id, null last.

    Items without terms have no rows.  Rows that repeat an item id are one item
    with the terms of all its different texts.
    """
    spark = index.sparkSession
    checkpoint_root(spark)
    size = index.where("term is null").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = size[0] or 0, size[1] or 1
    asked = _query_terms(queries, item_id, text).checkpoint()
    blocks = max(1, -(-asked.count() // block_terms))
    spread = index.where("term is not null").join(asked.select("term").distinct(), "term") \
        .groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    uses = asked.join(spread, "term").groupBy(F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"), "term") \
        .agg(F.collect_list(F.struct("item", (F.col("times") * weight).alias("weight"))).alias("uses"))
    # Spark knows the size of a written table, so it can spare the lists a shuffle where the queries are few.
    location = work_location(spark, f"query-terms-{uuid.uuid4().hex}")
    uses.write.parquet(location)
    uses = spark.read.parquet(location)
    lists = index.where("term is not null").join(uses, "term").select(
        "segment", "block", "term", "docs", "counts", "ids", "uses")
    segments = index.where("term is null").select(
        "segment", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "term", "docs",
        "counts", "ids", F.lit(None).cast(uses.schema["uses"].dataType).alias("uses"))
    doc_kind = index.schema["ids"].dataType.elementType.simpleString()
    item_kind = asked.schema["item"].dataType.simpleString()
    found = lists.union(segments).groupBy("segment", "block").applyInArrow(
        lambda table: _search(table, n_docs, n_terms, k), f"item {item_kind}, doc {doc_kind}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_id), "rank", F.col("doc").alias(doc_id), "score")
