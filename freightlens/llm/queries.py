"""The operators applied to the tables of one folder.

Each function takes a session and the folder that holds ``documents``,
``benchmark``, ``pages`` or ``conversations`` as Parquet, and covers the whole
table.  Tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import bpe, decontamination, near_copies, pages, quality, ranking, \
    substrings, token_counts, warc
from freightlens.session import work_location

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's near-duplicate class and its number of links."""
    return near_copies.near_copy_classes(_table(spark, tables, "documents"))


def token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer after loading all documents as one batch."""
    counted = bpe.with_token_count(_table(spark, tables, "documents"), tokenizer_path()).select(
        "source", "lang", F.lit(TOKENIZER).alias("tokenizer"), "n_tokens")
    totals = token_counts.TokenTotals(spark, work_location(spark, f"token-totals-{uuid.uuid4().hex}"))
    totals.commit("documents", token_counts.inserted(counted))
    return totals.totals()


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_hits(docs, _table(spark, tables, "benchmark"))
    hits = found["hits"]
    return found.select("doc_id", hits["n_words"].alias("n_words"), decontamination.hit_words(hits).alias("n_hit"),
                        F.size(hits["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated(hits).alias("contaminated"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    docs = bpe.with_round_trip(_table(spark, tables, "documents").select("doc_id", "text"), tokenizer_path())
    ids, decoded = docs["tokens"]["ids"], docs["tokens"]["decoded"]
    return docs.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(decoded, 256).alias("decoded_sha256"))


def documents_without_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's text without repeated 400-byte strings, with sizes and the digest of the remaining bytes.

    A cut inside a character leaves a replacement character in ``text``.
    """
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    rest = substrings.without_repeated_strings(docs).select("doc_id", "rest.*")
    return rest.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and the quality verdict of each document."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return quality.with_quality(docs).select("doc_id", "quality.*")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each web page."""
    found = pages.with_main_text(_table(spark, tables, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def best_documents_per_item(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents for each benchmark item by lexical score."""
    index = ranking.lexical_index(_table(spark, tables, "documents"),
                                  work_location(spark, f"lexical-index-{uuid.uuid4().hex}"))
    return ranking.best_documents(index, _table(spark, tables, "benchmark"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The web pages as read back from archives in which equal payloads are stored once."""
    prefix, location = "urn:page:", work_location(spark, f"archives-{uuid.uuid4().hex}")
    pages = _table(spark, tables, "pages").select(
        F.col("page_id").alias("number"), F.col("url").alias("target_uri"), F.col("html").cast("binary").alias("payload"))
    warc.write_warc(warc.with_revisits(pages).select(
        F.concat(F.lit(prefix), "number").alias("record_id"), "record_type", "target_uri",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("recorded_at"),
        F.concat(F.lit(prefix), "refers_to").alias("refers_to"), "payload_digest", "payload"), location, compression="gzip")
    found = warc.read_warc(spark, location, "record_id", "record_type", "refers_to", "payload_digest", "payload_length", "payload")
    # The digest of a stored payload is taken anew, that of a revisit comes from its header.
    return found.select(
        F.substring_index("record_id", ":", -1).cast("long").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type",
        F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"))
