"""Streaming versions of the load-time jobs.

Lines arrive as an unbounded stream of Parquet files.  No line may be
dropped as late (corrections arrive weeks after the ship date), so the
aggregations run without a watermark in update mode and keep their state
in the checkpoint.  Updated rows are upserted into a keyed table: every
micro-batch writes its changed rows into its own ``batch_id`` partition with
dynamic partition overwrite, so a batch replayed after a restart replaces
its own output instead of adding to it, and the current table is the row
of each key from its latest batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from freightlens import rules
from freightlens.functions.measures import money
from freightlens.functions.parse import parse_amount, parse_timestamp
from freightlens.operators.lines import (
    checked_lines,
    clean_charge_lines,
    is_billable,
    split_quarantine,
    valid_zone_lines,
)
from freightlens.sources.tables import CHARGE_LINE_SCHEMA, with_null_tokens

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_folder(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory()


def read_line_stream(spark: SparkSession, table: str, files_per_trigger: int = None) -> DataFrame:
    """The charge line table at ``table`` as a stream, tokens as null.

    The table is a folder in which part files arrive, or a single file.
    """
    reader = spark.readStream.schema(CHARGE_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not _is_folder(spark, table):
        table, _, name = table.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return with_null_tokens(reader.parquet(table))


def _upsert_writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table_path))
    return write


def run_upsert(agg: DataFrame, table_path: str, checkpoint: str) -> None:
    """Run an aggregating stream to the end of the available input, upserting
    updated rows into the keyed table at ``table_path``."""
    use_rocksdb_state(agg.sparkSession)
    query = (agg.writeStream.outputMode("update")
             .foreachBatch(_upsert_writer(table_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_rows(agg: DataFrame, key: str, work: str) -> DataFrame:
    """Run an aggregating stream over the available input and return the current
    rows of its keyed table: each key's row from its latest batch."""
    run_upsert(agg, f"{work}/table", f"{work}/checkpoint")
    schema = StructType([*agg.schema, StructField("batch_id", LongType())])
    table = agg.sparkSession.read.schema(schema).parquet(f"{work}/table")
    columns = [x for x in agg.columns if x != key]
    latest = table.groupBy(key).agg(F.max_by(F.struct(*columns), "batch_id").alias("r"))
    return latest.select(key, *[F.col(f"r.{x}").alias(x) for x in columns])


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (for example every line key seen) in RocksDB."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


# --- per-package running totals ------------------------------------------------

def package_totals_stream(lines: DataFrame) -> DataFrame:
    """Running totals per package over valid-zone lines of a line stream."""
    c = F.col
    valid = valid_zone_lines(clean_charge_lines(lines))
    zero = F.lit(0).cast("decimal(18,2)")

    def cls_sum(code: str) -> Column:
        return money(F.coalesce(F.sum(F.when(c("charge_class") == code, c("net_amount"))), zero))

    agg = valid.groupBy("tracking_id").agg(
        F.count(F.lit(1)).alias("lines"),
        cls_sum(rules.FREIGHT).alias("freight"),
        cls_sum(rules.FUEL).alias("fuel"),
        cls_sum(rules.ACCESSORIAL).alias("accessorial"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return agg.select("tracking_id", "lines", "freight", "fuel", "accessorial",
                      money(c("freight") + c("fuel") + c("accessorial")).alias("total"),
                      "last_loaded_at")


def stream_package_totals(spark: SparkSession, table: str, work: str) -> DataFrame:
    """Run the package-totals stream over the available files; return the keyed table."""
    return current_rows(package_totals_stream(read_line_stream(spark, table)), "tracking_id", work)


# --- per ship date ---------------------------------------------------------------

def daily_volume_stream(lines: DataFrame) -> DataFrame:
    """Billable lines and money per calendar ship date."""
    c = F.col
    billed = (lines.where(is_billable())
              .select(parse_timestamp(c("txn_date")).cast("date").alias("ship_date"),
                      parse_amount(c("net_amount")).alias("amount"))
              .where(c("ship_date").isNotNull()))
    return billed.groupBy("ship_date").agg(F.count(F.lit(1)).alias("lines"),
                                           money(F.sum("amount")).alias("amount"))


def stream_daily_volume(spark: SparkSession, table: str, work: str) -> DataFrame:
    return current_rows(daily_volume_stream(read_line_stream(spark, table)), "ship_date", work)


# --- per invoice, each line once --------------------------------------------------

def invoice_totals_stream(lines: DataFrame) -> DataFrame:
    """Per-invoice totals counting each ``line_seq`` once across all batches.

    Every line crosses the network to find copies, so money is read before that:
    a number is smaller than the texts of class and amount.  The two fields that
    differ from line to line stand side by side, ahead of those that repeat
    along an invoice, as rows compress best that way.
    """
    amount = F.when(is_billable(), parse_amount(F.col("net_amount"))).alias("amount")
    billed = lines.select(amount, "line_seq", "invoice_number", "loaded_at")
    zero = F.lit(0).cast("decimal(18,2)")
    return billed.dropDuplicates(["line_seq"]).groupBy("invoice_number").agg(
        F.count(F.lit(1)).alias("lines"),
        money(F.coalesce(F.sum("amount"), zero)).alias("billed_total"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def stream_invoice_totals(spark: SparkSession, table: str, work: str) -> DataFrame:
    return current_rows(invoice_totals_stream(read_line_stream(spark, table)), "invoice_number", work)


# --- hourly load monitor ----------------------------------------------------------

def load_monitor_stream(lines: DataFrame) -> DataFrame:
    """Lines, billable lines, unreadable amounts and money per load hour."""
    c = F.col
    billable = is_billable()
    hour = F.window(c("loaded_at"), "1 hour")
    return lines.groupBy(hour.start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(billable).alias("billable_lines"),
        F.count_if(billable & parse_amount(c("net_amount"), None).isNull()).alias("bad_amount_lines"),
        money(F.coalesce(F.sum(F.when(billable, parse_amount(c("net_amount")))),
                         F.lit(0).cast("decimal(18,2)"))).alias("amount"),
    )


def stream_load_monitor(spark: SparkSession, table: str, work: str) -> DataFrame:
    return current_rows(load_monitor_stream(read_line_stream(spark, table)), "window_start", work)


# --- quarantine routing -------------------------------------------------------------

def stream_line_quarantine(spark: SparkSession, table: str, work: str) -> DataFrame:
    """Check arriving lines once and route failing ones with reasons to a quarantine and passing ones on, typed.

    They go to the two partitions of one file sink, whose commit log makes the
    output exactly-once across restarts.  Returns the quarantine table.
    """
    checked = checked_lines(read_line_stream(spark, table))
    (checked.writeStream.format("parquet").partitionBy("failed").option("path", f"{work}/checked")
     .option("checkpointLocation", f"{work}/checkpoint_checked").trigger(availableNow=True).start()).awaitTermination()
    return split_quarantine(spark.read.schema(checked.schema).parquet(f"{work}/checked"))[0]
