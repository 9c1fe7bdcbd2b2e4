"""Keep the validated shipment table current as invoice files load.

The table holds each package's shipment columns together with the state they
come from (see ``operators.package_state``), dealt into buckets by tracking id.
New lines are read and rolled up once, for all batches that they form.  Each
batch is then merged into the buckets that it touches; the others stay as they
are.  New buckets are written aside and
become part of the table with one commit, which lists the current folder of
every bucket and the latest load, so:

* after each batch the table holds the shipments of all lines loaded so far;
* a late fee or correction replaces its package's row, never adds one;
* a committed batch is skipped when it is run again, and a stopped one starts
  from the last committed table.

Folders that are no longer listed stay for readers that still use them.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.lines import clean_charge_lines, valid_zone_lines
from freightlens.operators.package_state import merge_states, package_states, shipments_from_states
from freightlens.operators.shipments import VALIDATED_COLUMNS
from freightlens.plans.store import OutputStore, open_partitions
from freightlens.session import work_location

TABLE = "shipment_buckets"
MARK_FORMAT = "%Y-%m-%dT%H:%M:%S.%f"
#: Buckets of a new table; one task merges a bucket, so choose more for tables beyond some hundred million packages.
BUCKETS = 64
LISTING = "bucket int, buckets int, folder string"


def load_marks(raw: DataFrame, batches: int) -> list:
    """Up to ``batches`` ascending load-time cut points taken from the data.

    ``percentile_approx`` returns values that occur in ``loaded_at``, so every
    batch (previous mark, mark] holds whole loads.  Only the marks reach the
    driver, never rows.
    """
    qs = [(i + 1) / batches for i in range(batches)]
    row = raw.agg(F.percentile_approx("loaded_at", qs, 10_000).alias("m"),
                  F.max("loaded_at").alias("top")).collect()[0]
    marks = sorted(set((row["m"] or []) + ([row["top"]] if row["top"] is not None else [])))
    return marks


def _ntz(value):
    """A wall-clock literal of the same type as ``loaded_at`` (no time zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _listing(store: OutputStore) -> dict:
    """The current folder of each bucket that has packages, and the table's number of buckets under None."""
    if store.latest_path(TABLE) is None:
        return {None: BUCKETS}
    rows = store.read(TABLE, schema=LISTING).collect()
    return {None: rows[0]["buckets"]} | {r["bucket"]: r["folder"] for r in rows if r["folder"]}


def _states(lines: DataFrame, marks: list) -> DataFrame:
    """Package states of raw lines for each ``batch``, the number of ascending ``marks`` that lie before its lines."""
    batch = sum([(F.col("loaded_at") > _ntz(m)).cast("int") for m in marks], F.lit(0))
    return package_states(valid_zone_lines(clean_charge_lines(lines)).withColumn("batch", batch), "batch", loads=len(marks))


def new_states(spark: SparkSession, raw: DataFrame, store: OutputStore, marks: list) -> DataFrame:
    """The states of the packages in lines loaded after the last committed load, for each ``batch`` that ends at a mark.

    One pass over the lines serves all batches.  The states are written by batch, so that a merge reads its own only.
    """
    window = F.col("loaded_at") <= _ntz(marks[-1])
    last = store.latest_mark(TABLE)
    if last is not None:
        window = window & (F.col("loaded_at") > _ntz(datetime.strptime(last, MARK_FORMAT)))
    states = _states(raw.where(window), marks)
    folder = work_location(spark, f"package_states-{uuid.uuid4().hex}")
    with open_partitions(spark, len(marks)):
        states.write.partitionBy("batch").parquet(folder)
    return spark.read.schema(states.schema).parquet(folder)


def _open_marks(store: OutputStore, marks: list) -> list:
    """Those of the ``marks`` that lie after the last committed load."""
    last = store.latest_mark(TABLE)
    return [m for m in marks if last is None or m.strftime(MARK_FORMAT) > last]


def merge_batch(spark: SparkSession, raw: DataFrame, store: OutputStore, upper, batch: DataFrame = None) -> None:
    """Bring the lines loaded after the last committed load and up to ``upper`` into the table.

    ``batch`` holds their package states, if they were rolled up before.
    """
    if not _open_marks(store, [upper]):
        return
    mark = upper.strftime(MARK_FORMAT)
    batch = new_states(spark, raw, store, [upper]).drop("batch") if batch is None else batch
    listing = _listing(store)
    buckets = listing.pop(None)
    bucket = F.pmod(F.xxhash64("tracking_id"), F.lit(buckets)).cast("int").alias("bucket")
    touched = [r["bucket"] for r in batch.select(bucket).distinct().collect()]
    if touched:
        folder = f"{store.root}/{TABLE}/data-{uuid.uuid4().hex}"
        old = [listing[b] for b in touched if b in listing]
        if old:
            batch = spark.read.schema(batch.schema).parquet(*old).union(batch)
        dealt = batch.select("*", bucket).repartition(len(touched), "bucket")
        merged = shipments_from_states(merge_states(dealt, "bucket"))
        merged.write.partitionBy("bucket").parquet(folder)
        listing |= {b: f"{folder}/bucket={b}" for b in touched}
    rows = [(b, buckets, listing[b]) for b in sorted(listing)] or [(0, buckets, None)]
    store.write(spark.createDataFrame(rows, LISTING).coalesce(1), TABLE, mark=mark)


def read_shipments(spark: SparkSession, output_root: str) -> DataFrame:
    """The shipment table as of its last committed load."""
    folders = [folder for bucket, folder in _listing(OutputStore(spark, output_root)).items() if bucket is not None]
    if not folders:
        raise FileNotFoundError(f"no shipments under {output_root}")
    return spark.read.parquet(*folders).select(*VALIDATED_COLUMNS)


def incremental_merge(spark: SparkSession, raw: DataFrame, output_root: str, batches: int = 4) -> DataFrame:
    """Feed new lines in ascending ``loaded_at`` batches and return the shipment
    table, equal to the validated shipments over all lines loaded so far."""
    store = OutputStore(spark, output_root)
    marks = _open_marks(store, load_marks(raw, batches))
    states = new_states(spark, raw, store, marks) if marks else None
    for n, upper in enumerate(marks):
        merge_batch(spark, raw, store, upper, states.where(F.col("batch") == n).drop("batch"))
    if len(_listing(store)) == 1:
        return shipments_from_states(_states(raw.limit(0), [])).select(*VALIDATED_COLUMNS)
    return read_shipments(spark, output_root)
