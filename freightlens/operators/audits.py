"""Load audits and data-quality views over charge lines.

Per-package questions are answered with one ``groupBy("tracking_id")`` that
computes flags and sums together, followed by a small global aggregate,
instead of several distinct counts over the raw lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.measures import money
from freightlens.operators.lines import in_valid_zone, is_billable
from freightlens.operators.packages import CLASS_COLUMNS


AUDIT_SCHEMA = ("lines_loaded bigint, packages_loaded bigint, billable_lines bigint, packages_with_invalid_zone bigint, "
                "packages_kept bigint, total_freight decimal(18,2), total_fuel decimal(18,2), "
                "total_accessorial decimal(18,2), total_invoice decimal(18,2)")


def line_flags() -> dict:
    """Per-package aggregates over typed lines that the audit figures are made of."""
    billable = is_billable()
    return {"lines": F.count(F.lit(1)), "billable": F.count_if(billable),
            "touches_invalid": F.max(billable & ~in_valid_zone()), "kept": F.max(billable & in_valid_zone())}


def audit_figures() -> list:
    """The audit figures as aggregates over one row per package, with its ``line_flags`` and class totals."""
    c = F.col
    has_id = c("tracking_id").isNotNull()
    zero = F.lit(0).cast("decimal(18,2)")
    freight, fuel, fees = [F.coalesce(F.sum(F.when(c("kept"), c(x))), zero)
                           for x in ("freight_charge", "fuel_surcharge", "accessorial_total")]
    return [
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines_loaded"),
        F.count_if(has_id).alias("packages_loaded"),
        F.coalesce(F.sum("billable"), F.lit(0)).cast("bigint").alias("billable_lines"),
        F.count_if(has_id & c("touches_invalid")).alias("packages_with_invalid_zone"),
        F.count_if(c("kept")).alias("packages_kept"),
        money(freight).alias("total_freight"), money(fuel).alias("total_fuel"),
        money(fees).alias("total_accessorial"), money(freight + fuel + fees).alias("total_invoice"),
    ]


def load_audit(clean: DataFrame) -> DataFrame:
    """One row: lines and packages read, billable lines, packages touching an
    invalid zone, packages kept and the kept money by class."""
    kept = is_billable() & in_valid_zone()
    sums = {name: F.sum(F.when(kept & (F.col("charge_class") == code), F.col("net_amount")))
            for code, name in CLASS_COLUMNS}
    per_package = clean.groupBy("tracking_id").agg(*[x.alias(n) for n, x in (line_flags() | sums).items()])
    return per_package.agg(*audit_figures())


def special_zone_exclusions(clean: DataFrame) -> DataFrame:
    """Packages with billable lines in special or unreadable zones: lines and
    money dropped, and whether the package survives on other lines."""
    c = F.col
    invalid = ~in_valid_zone()
    per_package = (clean.where(is_billable() & c("tracking_id").isNotNull())
                   .groupBy("tracking_id")
                   .agg(F.count_if(invalid).alias("excluded_lines"),
                        F.sum(F.when(invalid, c("net_amount"))).alias("excluded_amount"),
                        F.max(in_valid_zone()).alias("kept")))
    return (per_package.where(c("excluded_lines") > 0)
            .select("tracking_id", "excluded_lines", money(c("excluded_amount")).alias("excluded_amount"),
                    "kept"))


def package_attribute_conflicts(clean: DataFrame) -> DataFrame:
    """Packages whose billable lines disagree on zone, weight or receiver state.

    The few values of a package are kept as a set, as several distinct counts would multiply the lines."""
    c = F.col
    values = {"zone_values": "zone", "weight_values": "billed_weight", "state_values": "receiver_state"}
    per_package = (clean.where(is_billable() & c("tracking_id").isNotNull())
                   .groupBy("tracking_id")
                   .agg(*[F.size(F.collect_set(source)).cast("bigint").alias(name) for name, source in values.items()],
                        F.count(F.lit(1)).alias("lines")))
    return per_package.where((c("zone_values") >= 2) | (c("weight_values") >= 2) | (c("state_values") >= 2))


def invoice_reloads(raw: DataFrame) -> DataFrame:
    """Invoices whose lines arrived at more than one load time."""
    c = F.col
    per_load = raw.groupBy("invoice_number", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    per_invoice = per_load.groupBy("invoice_number").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum("n").alias("lines"),
        F.min_by("n", "loaded_at").alias("first_lines"),
    )
    return (per_invoice.where(c("loads") >= 2)
            .select("invoice_number", "loads", "first_loaded_at", "last_loaded_at",
                    c("lines").cast("bigint").alias("lines"),
                    (c("lines") - c("first_lines")).cast("bigint").alias("reloaded_lines")))


def package_restatements(valid: DataFrame) -> DataFrame:
    """Packages whose charges changed after their first load: first and final totals."""
    c = F.col
    per_load = (valid.where(c("tracking_id").isNotNull())
                .groupBy("tracking_id", "loaded_at")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("net_amount").alias("amount")))
    per_package = per_load.groupBy("tracking_id").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.min_by("amount", "loaded_at").alias("first_total"),
        F.sum("amount").alias("final_total"),
        F.sum("n").alias("lines"),
        F.min_by("n", "loaded_at").alias("first_lines"),
    )
    return (per_package.where(c("lines") > c("first_lines"))
            .select("tracking_id", "first_loaded_at",
                    money(c("first_total")).alias("first_total"),
                    money(c("final_total")).alias("final_total"),
                    money(c("final_total") - c("first_total")).alias("change"),
                    (c("lines") - c("first_lines")).cast("bigint").alias("later_lines")))


def profile_comparison(billable: DataFrame) -> DataFrame:
    """Packages whose total differs between the two rule profiles.

    ``billable`` are typed billable lines with unreadable money as null.  One
    roll-up gives both totals: the validated one sums lines in valid zones and
    takes null money as 0, the as-billed one sums all and skips it.  A package
    that only one profile has differs unless its total there is null.
    """
    c = F.col
    zero = F.lit(0).cast("decimal(18,2)")
    totals = billable.groupBy("tracking_id").agg(
        money(F.sum(F.when(in_valid_zone(), F.coalesce("net_amount", zero)))).alias("validated_total"),
        money(F.sum("net_amount")).alias("as_billed_total"))
    return (totals.where(~c("validated_total").eqNullSafe(c("as_billed_total")))
            .withColumn("difference", money(c("as_billed_total") - c("validated_total"))))
