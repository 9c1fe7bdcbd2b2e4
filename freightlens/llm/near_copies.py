"""Near-duplicate documents by n-gram Jaccard similarity.

Documents with the same words are one text.  MinHash values of a text's word
n-grams are cut into bands; texts that share a band are candidates, and their
full n-gram sets decide.
"""

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from freightlens.llm.clusters import linked_items
from freightlens.llm.columns import settled
from freightlens.llm.words import fold, mix, shingle_hashes, word_hashes
from freightlens.session import checkpoint_root

SIMILARITY = 0.8
SHINGLE = 5
#: Share of the pairs at exactly the similarity asked for that must share a band.
RECALL = 0.999
#: MinHash values per band; more make buckets smaller and ask for more bands.
ROWS = 6
#: Texts of a class that are compared with each other in one task.
CLASS_BLOCK = 256


def band_count(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = ROWS) -> int:
    """Bands needed so that a pair of the given similarity shares one with probability ``recall``."""
    if similarity >= 1:
        return 1
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)))


def minhash_bands(shingles, bands: int, rows: int):
    """A 64-bit hash for each band of MinHash values of a non-empty set of hashes."""
    random = np.random.Generator(np.random.PCG64(7))
    factors = random.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    lowest = np.array([(shingles * f).min() for f in factors], dtype=np.uint64).reshape(bands, rows)
    total = np.arange(1, bands + 1, dtype=np.uint64)
    for row in range(rows):
        total = mix(total * np.uint64(31) + lowest[:, row])
    return total.view(np.int64)


def _signatures(docs: DataFrame, bands: int, rows: int, size: int) -> DataFrame:
    """(id, words, bands): a fingerprint of the word sequence, null without words, and band hashes."""
    def sign(frames):
        for frame in frames:
            words, signed = [], []
            for text in frame["text"]:
                shingles = shingle_hashes(word_hashes(text), size)
                words.append(hashlib.blake2b(b" ".join(fold(text).split()), digest_size=16).digest()
                             if len(shingles) else None)
                signed.append(minhash_bands(shingles, bands, rows) if len(shingles) else None)
            yield pd.DataFrame({"id": frame["id"], "words": words, "bands": signed})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(sign, f"id {kind}, words binary, bands array<long>")


def _shingle_set(size: int):
    """The sorted distinct n-gram hashes of a text, as bytes."""
    @F.pandas_udf("binary")
    def shingle_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(shingle_hashes(word_hashes(t), size)).tobytes())

    return shingle_set


@F.pandas_udf(DoubleType())
def _jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    def similarity(a, b):
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        if not len(a) or not len(b):
            return 0.0
        at = np.searchsorted(a, b)
        both = int((a[np.minimum(at, len(a) - 1)] == b).sum())
        return both / (len(a) + len(b) - both)

    return pd.Series([similarity(a, b) for a, b in zip(left, right)], dtype="float64")


def _shared_grams(sets: DataFrame) -> DataFrame:
    """(id, traits): the number of n-grams of each text, and of those that another of these texts has too."""
    def spread(frames):
        for frame in frames:
            for start in range(0, len(frame), 500):
                some = frame.iloc[start:start + 500]
                grams = [np.frombuffer(s, np.int64) for s in some["set"]]
                yield pd.DataFrame({"id": np.repeat(some["id"].to_numpy(), [len(g) for g in grams]),
                                    "gram": np.concatenate(grams)})

    kind = sets.schema["id"].dataType.simpleString()
    lonely = sets.mapInPandas(spread, f"id {kind}, gram long").groupBy("gram").agg(
        F.min("id").alias("id"), F.count("*").alias("n")).where("n = 1").groupBy("id").agg(F.count("*").alias("lonely"))
    size = F.length("set") / 8
    return sets.join(lonely, "id", "left").select(
        "id", F.struct(size.alias("size"), (size - F.coalesce("lonely", F.lit(0))).alias("shared")).alias("traits"))


def _may_reach(similarity: float):
    """Whether two texts can have that Jaccard similarity: they have at most the n-grams in common that each shares with any text."""
    def possible(left, right):
        common = F.least(left["shared"], right["shared"])
        return common >= similarity * (left["size"] + right["size"] - common) - 1e-6

    return possible


def _links_within_classes(docs: DataFrame, classes: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """(id, n): the number of other texts that each text of ``classes`` is linked to.

    Linked texts are always in one class, so all pairs of a class are compared.
    A large class is dealt into blocks that meet each other in many tasks.
    """
    sizes = classes.groupBy("class_id").agg(F.ceil(F.count("*") / CLASS_BLOCK).alias("blocks"))
    members = docs.join(classes.join(sizes, "class_id").hint("merge"), "id").dropDuplicates(["id"]).select(
        "class_id", "id", F.pmod(F.xxhash64("id"), "blocks").alias("part"), "blocks", _shingle_set(shingle)("text").alias("set"))
    dealt = settled(members).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "class_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", "set")
    right = dealt.select("class_id", "low", "high", F.col("part").alias("part_b"), F.col("id").alias("b"), F.col("set").alias("set_b"))
    sizes = F.length("set"), F.length("set_b")
    pairs = dealt.join(right, ["class_id", "low", "high"]).where(
        F.expr("id < b and (low = high or part != part_b)") & (F.least(*sizes) >= F.greatest(*sizes) * similarity - 1e-6))
    return pairs.where(_jaccard("set", "set_b") >= similarity).select(
        F.explode(F.array("id", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n"))


def _classes(docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE, recall: float = RECALL,
             rows: int = ROWS) -> tuple[DataFrame, DataFrame]:
    """Each row of ``docs(id, text)`` with its text's first id, number of copies and class; and the classes of linked texts."""
    signed = _signatures(docs, band_count(similarity, recall, rows), rows, shingle).checkpoint()
    texts = signed.where("words is not null and id is not null").groupBy("words").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")).checkpoint()

    def candidates(shared):
        """N-gram sets of the texts that share a bucket; their ids grow with the data, so they are merged, not broadcast."""
        return settled(docs.join(shared.hint("merge"), "id", "left_semi").select("id", _shingle_set(shingle)("text").alias("set")))

    def verify(pairs, sets):
        return (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
                .where(_jaccard("set_a", "set_b") >= similarity).select("a", "b"))

    _, classes = linked_items(
        texts.select(F.explode("bands").alias("bucket"), F.col("first").alias("id")), candidates, verify,
        _shared_grams, _may_reach(similarity))
    found = texts.select("words", "first", "copies").join(classes.withColumnRenamed("id", "first"), "first", "left") \
        .withColumn("class_id", F.coalesce("class_id", "first")).checkpoint()
    found = signed.select("id", "words").join(found, "words", "left")
    return found.withColumn("class_id", F.coalesce("class_id", "id")), classes


def near_copy_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      similarity: float = SIMILARITY, shingle: int = SHINGLE,
                      recall: float = RECALL, rows: int = ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the class's smallest id) and ``n_links``.

    Texts whose sets of ``shingle`` consecutive words have a Jaccard similarity
    of ``similarity`` or more are linked, and linked texts form a class.
    ``n_links`` counts all links of the document's text to other texts, and those
    of documents with the same words to the first of them.

    A text of fewer words than ``shingle`` is one n-gram.  A document without
    words, null text included, is a class of its own.  Rows that repeat an id
    keep their own rows; a row without id takes the class of its text.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
    found, classes = _classes(docs, similarity, shingle, recall, rows)
    counts = _links_within_classes(docs, classes, similarity, shingle).withColumnRenamed("id", "linked")
    copies = F.when(F.col("id") == F.col("first"), F.col("copies") - 1).when(F.col("first").isNotNull(), 1)
    return found.join(counts, F.col("first") == F.col("linked"), "left").select(
        F.col("id").alias(doc_id), "class_id",
        (F.coalesce("n", F.lit(0)) + F.coalesce(copies, F.lit(0))).cast("long").alias("n_links"))


def one_of_each_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicate class.

    Columns stay as they are.  Rows without an id are kept.
    """
    checkpoint_root(docs.sparkSession)
    found, _ = _classes(docs.select(docs[doc_id].alias("id"), docs[text].alias("text")), **options)
    dropped = found.where("id != class_id").select(F.col("id").alias("_dropped_id")).distinct()
    return docs.join(dropped, docs[doc_id] == dropped["_dropped_id"], "left_anti")
