"""Line-level operators: typing, filtering, de-duplication and validation.

All of them are narrow transformations (no shuffle) except the
de-duplication and duplicate finders, which shuffle once on the line key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens import rules
from freightlens.functions.parse import (
    parse_amount,
    parse_timestamp,
    parse_weight,
    parse_zone,
    postal5,
)
from freightlens.operators.common import dealt_by
from freightlens.sources.tables import RAW_TEXT_COLUMNS

CLEAN_COLUMNS = (
    "line_seq", "invoice_number", "account_number", "tracking_id", "charge_class",
    "charge_desc", "net_amount", "txn_date", "delivery_date", "zone", "billed_weight",
    "weight_uom", "receiver_state", "receiver_city", "receiver_postal", "receiver_country",
    "loaded_at",
)
RAW_COLUMNS = ("line_seq",) + RAW_TEXT_COLUMNS + ("loaded_at",)


def is_billable(charge_class: Column = None) -> Column:
    """True for the money-carrying classes FRT, FSC and ACC, by exact text."""
    c = F.col("charge_class") if charge_class is None else charge_class
    return F.coalesce(c.isin(*rules.BILLABLE_CLASSES), F.lit(False))


def in_valid_zone(zone: Column = None) -> Column:
    """True when a parsed zone is a contiguous zone 1 to 8; null is false."""
    z = F.col("zone") if zone is None else zone
    return F.coalesce(z.between(rules.MIN_ZONE, rules.MAX_ZONE), F.lit(False))


def clean_charge_lines(raw: DataFrame, amount_default=0, cut_postal: bool = True, keep: tuple = ()) -> DataFrame:
    """Type raw charge lines (tokens already null) with the validated cleaning rules.

    Money is decimal(18,2) with unparseable text as ``amount_default``
    (0 on the validated path, null on the as-billed path); weight is
    decimal(12,3); zone is an int only when its fraction is zero; dates
    are timestamp_ntz; the postal code keeps its first five characters.
    ``keep`` names further columns to carry along.
    """
    postal = postal5(F.col("receiver_postal")) if cut_postal else F.col("receiver_postal")
    return raw.select(
        "line_seq", "invoice_number", "account_number", "tracking_id", "charge_class",
        "charge_desc",
        parse_amount(F.col("net_amount"), amount_default).alias("net_amount"),
        parse_timestamp(F.col("txn_date")).alias("txn_date"),
        parse_timestamp(F.col("delivery_date")).alias("delivery_date"),
        parse_zone(F.col("zone")).alias("zone"),
        parse_weight(F.col("billed_weight")).alias("billed_weight"),
        "weight_uom", "receiver_state", "receiver_city",
        postal.alias("receiver_postal"),
        "receiver_country", "loaded_at", *keep,
    )


def billable_lines(lines: DataFrame) -> DataFrame:
    """Keep FRT, FSC and ACC lines by exact class; INF, TAX, frt and null are dropped."""
    return lines.where(is_billable())


def valid_zone_lines(clean: DataFrame) -> DataFrame:
    """Billable typed lines in zones 1–8; other lines of the same package may stay."""
    return clean.where(is_billable() & in_valid_zone())


def _once(raw: DataFrame, *figures: Column) -> DataFrame:
    """One row per distinct line of ``raw``, with ``figures`` over its copies.

    Lines are dealt out by their number before copies are looked for, into parts
    that stay small however large the files are; hardly a line has a copy, so
    looking within each file first would only hold whole files in memory.  A
    hash of all fields tells lines of one number apart, so that a query moves
    only the fields it uses.
    """
    content = F.xxhash64(*raw.columns, *[F.isnull(c) for c in raw.columns])
    dealt = dealt_by(raw.withColumn("_content", content), "line_seq")
    fields = [F.first(c).alias(c) for c in raw.columns if c != "line_seq"]
    return dealt.groupBy("line_seq", "_content").agg(*fields, *figures).drop("_content")


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """One row per line: re-sent copies are equal in every column, null equal to null."""
    return _once(raw).select(*raw.columns)


def counted_lines(raw: DataFrame) -> DataFrame:
    """Typed lines without re-sent copies, with the number of ``copies`` that were delivered of each."""
    return clean_charge_lines(_once(raw.select(*RAW_COLUMNS), F.count(F.lit(1)).alias("copies")), keep=("copies",))


def duplicate_charge_lines(counted: DataFrame) -> DataFrame:
    """Lines of ``counted_lines`` delivered two or more times and the money the extra copies add."""
    return (counted.where(F.col("copies") >= 2)
            .select("line_seq", "invoice_number", "tracking_id", "charge_class", "copies",
                    ((F.col("copies") - 1) * F.col("net_amount")).cast("decimal(18,2)").alias("excess_amount")))


# Quarantine check codes, alphabetical so that the joined reasons are sorted.
CHECKS = ("BAD_AMOUNT", "BAD_CLASS", "BAD_DATE", "BAD_ZONE", "NO_TRACKING")


def quarantine_reasons(raw: DataFrame) -> Column:
    """Comma-joined failed checks of a token-nulled raw line; empty when it passes."""
    billable = is_billable()
    known_class = F.coalesce(
        F.col("charge_class").isin(*rules.BILLABLE_CLASSES, rules.INFORMATION), F.lit(False))
    failed = {
        "BAD_AMOUNT": billable & parse_amount(F.col("net_amount"), None).isNull(),
        "BAD_CLASS": ~known_class,
        "BAD_DATE": parse_timestamp(F.col("txn_date")).isNull(),
        "BAD_ZONE": billable & ~in_valid_zone(parse_zone(F.col("zone"))),
        "NO_TRACKING": F.col("tracking_id").isNull(),
    }
    return F.concat_ws(",", *[F.when(failed[code], F.lit(code)) for code in CHECKS])


def checked_lines(raw: DataFrame) -> DataFrame:
    """Typed lines with the ``reasons`` for which each fails; whether it has ``failed`` is a column to write by."""
    checked = clean_charge_lines(raw.withColumn("reasons", quarantine_reasons(raw)), keep=("reasons",))
    return checked.withColumn("failed", F.col("reasons") != "")


def split_quarantine(checked: DataFrame):
    """Split ``checked_lines`` into (failing lines with reasons, clean typed lines)."""
    return (checked.where("failed").select("line_seq", "tracking_id", "reasons"),
            checked.where("not failed").select(*CLEAN_COLUMNS))
