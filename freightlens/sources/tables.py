"""Declared schemas and readers for the carrier billing tables.

Types are always declared, never inferred: the raw charge line is text in
every field except ``line_seq`` (file order) and ``loaded_at`` (load time).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.functions.parse import nullify_tokens

RAW_TEXT_COLUMNS = (
    "invoice_number", "account_number", "tracking_id", "charge_class", "charge_desc",
    "net_amount", "txn_date", "delivery_date", "zone", "billed_weight", "weight_uom",
    "receiver_state", "receiver_city", "receiver_postal", "receiver_country",
)

CHARGE_LINE_SCHEMA = T.StructType(
    [T.StructField("line_seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

INVOICE_SCHEMA = T.StructType([
    T.StructField("invoice_number", T.StringType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("invoice_number", T.StringType()),
    T.StructField("paid_on", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])

SCENARIO_SCHEMA = T.StructType([
    T.StructField("tracking_id", T.StringType()),
    T.StructField("receiver_state", T.StringType()),
    T.StructField("gross_change", T.DecimalType(18, 2)),
])

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("account_number", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("origin_state", T.StringType()),
    T.StructField("origin_postal", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("active", T.BooleanType()),
])

SCHEMAS = {
    "charge_lines": CHARGE_LINE_SCHEMA,
    "invoices": INVOICE_SCHEMA,
    "invoice_payments": PAYMENT_SCHEMA,
    "origin_scenario": SCENARIO_SCHEMA,
    "shipper_accounts": ACCOUNT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one of the billing tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def with_null_tokens(lines: DataFrame) -> DataFrame:
    """Turn the carrier's missing-value tokens into nulls in every text column."""
    return lines.select(*[
        nullify_tokens(F.col(c)).alias(c) if c in RAW_TEXT_COLUMNS else F.col(c)
        for c in lines.columns
    ])


def read_charge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw charge lines as text, missing-value tokens as null.

    ``line_seq`` is the file order of the lines and is kept as the order
    column for every later first-line choice.
    """
    return with_null_tokens(read_table(spark, path, "charge_lines"))


def load_tables(spark: SparkSession, tables_dir: str, *names: str):
    """Read several billing tables from one folder; charge lines come back raw."""
    out = []
    for name in names:
        path = table_path(tables_dir, name)
        out.append(read_charge_lines(spark, path) if name == "charge_lines"
                   else read_table(spark, path, name))
    return out[0] if len(out) == 1 else tuple(out)
