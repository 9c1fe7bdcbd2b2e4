"""Shipper account and invoice header views.

Lines are aggregated to the account or invoice grain before they meet a
dimension table, so joins see one row per key.  Dimension tables are
broadcast only where Spark's own size estimate allows it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens import rules
from freightlens.functions.measures import money
from freightlens.functions.parse import parse_amount, parse_timestamp
from freightlens.operators.lines import is_billable


def _class_total(code: str):
    zero = F.lit(0).cast("decimal(18,2)")
    return money(F.coalesce(F.sum(F.when(F.col("charge_class") == code, F.col("net_amount"))), zero))


def account_spend(valid: DataFrame, accounts: DataFrame) -> DataFrame:
    """Spend by class per shipper account over valid-zone lines, with the account name."""
    c = F.col
    per_account = valid.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("tracking_id").alias("packages"),
        _class_total(rules.FREIGHT).alias("freight"),
        _class_total(rules.FUEL).alias("fuel"),
        _class_total(rules.ACCESSORIAL).alias("accessorial"),
    )
    names = accounts.select("account_number", "account_name")
    return (per_account.join(names, "account_number", "left")
            .select("account_number", "account_name", "lines", "packages", "freight", "fuel",
                    "accessorial", money(c("freight") + c("fuel") + c("accessorial")).alias("total"))
            .orderBy(c("total").desc(), c("account_number").asc()))


def origin_warehouse_spend(valid: DataFrame, accounts: DataFrame) -> DataFrame:
    """Spend per shipping warehouse state, found through each line's account.

    Lines are first folded per (account, package); the folded rows meet the
    account list and are grouped by warehouse.
    """
    c = F.col
    per_pkg = valid.groupBy("account_number", "tracking_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("net_amount").alias("amount"))
    origins = accounts.select("account_number", "origin_state")
    joined = per_pkg.join(origins, "account_number", "left")
    return (joined.groupBy("origin_state")
            .agg(F.count_distinct("account_number").alias("accounts"),
                 F.count_distinct("tracking_id").alias("packages"),
                 F.sum("n").cast("bigint").alias("lines"),
                 money(F.sum("amount")).alias("total"))
            .orderBy(c("total").desc(), c("origin_state").asc_nulls_last()))


def inactive_account_charges(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Billable typed lines of accounts that are unknown or closed, one row per line."""
    c = F.col
    status = accounts.select("account_number", c("active").alias("_active"))
    lines = lines.where(is_billable()).select("line_seq", "account_number", "invoice_number", "tracking_id", "net_amount")
    joined = lines.join(status, "account_number", "left")
    issue = (F.when(c("_active").isNull(), F.lit("UNKNOWN"))
             .when(~c("_active"), F.lit("INACTIVE")))
    # Copies of a line are equal in every column, so a distinct keeps one.
    return (joined.withColumn("issue", issue).where(c("issue").isNotNull())
            .select("line_seq", "account_number", "invoice_number", "tracking_id", "net_amount", "issue")
            .distinct())


def invoice_spend(raw: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every invoice header with its lines, packages, billed money and credits."""
    c = F.col
    amount = F.when(is_billable(), parse_amount(c("net_amount")))
    per_invoice = (raw.select("invoice_number", "tracking_id", amount.alias("amount"))
                   .groupBy("invoice_number")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.count_distinct("tracking_id").alias("packages"),
                        F.sum("amount").alias("billed"),
                        F.sum(F.when(c("amount") < 0, c("amount"))).alias("credits")))
    zero = F.lit(0).cast("decimal(18,2)")
    return (invoices.select("invoice_number", "account_number", "invoice_date")
            .join(per_invoice, "invoice_number", "left")
            .select("invoice_number", "account_number", "invoice_date",
                    F.coalesce(c("lines"), F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce(c("packages"), F.lit(0)).cast("bigint").alias("packages"),
                    money(F.coalesce(c("billed"), zero)).alias("billed_total"),
                    money(F.coalesce(c("credits"), zero)).alias("credits_total")))


def late_adjustments(raw: DataFrame, invoices: DataFrame) -> DataFrame:
    """Billable lines billed on an invoice whose week starts after the ship date."""
    c = F.col
    lines = (raw.where(is_billable())
             .select("line_seq", "tracking_id", "invoice_number", "charge_class", "charge_desc",
                     parse_amount(c("net_amount")).alias("net_amount"),
                     parse_timestamp(c("txn_date")).cast("date").alias("ship_day"))
             .where(c("ship_day").isNotNull()))
    periods = invoices.select("invoice_number", "period_start")
    joined = lines.join(periods, "invoice_number", "inner")
    return (joined.withColumn("days_late", F.datediff(c("period_start"), c("ship_day")))
            .where(c("days_late") > 0)
            .select("line_seq", "tracking_id", "invoice_number", "charge_class", "charge_desc",
                    "net_amount", c("days_late").cast("int").alias("days_late"))
            .distinct())


# Header check codes, alphabetical so that the joined reasons are sorted.
HEADER_CHECKS = ("BAD_CURRENCY", "BAD_PERIOD", "NO_DUE_DATE", "NO_LINES", "UNKNOWN_ACCOUNT")


def invoice_header_validation(invoices: DataFrame, raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Invoice headers failing any check, with their sorted, comma-joined reasons."""
    c = F.col
    billed = raw.select("invoice_number").distinct().select("invoice_number", F.lit(True).alias("_has_lines"))
    known = accounts.select("account_number", F.lit(True).alias("_known"))
    h = (invoices.join(billed, "invoice_number", "left").join(known, "account_number", "left"))
    failed = {
        "BAD_CURRENCY": ~F.coalesce(c("currency") == rules.CURRENCY, F.lit(False)),
        "BAD_PERIOD": ~F.coalesce(
            (F.date_add(c("period_start"), rules.BILLING_WEEK_DAYS) == c("period_end"))
            & (c("invoice_date") == c("period_end")), F.lit(False)),
        "NO_DUE_DATE": c("due_date").isNull(),
        "NO_LINES": c("_has_lines").isNull(),
        "UNKNOWN_ACCOUNT": c("_known").isNull(),
    }
    reasons = F.concat_ws(",", *[F.when(failed[k], F.lit(k)) for k in HEADER_CHECKS])
    return (h.select("invoice_number", reasons.alias("reasons")).where(c("reasons") != ""))
