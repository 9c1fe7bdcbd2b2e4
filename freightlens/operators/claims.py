"""What can be claimed back from the carrier, what is still owed, and the rates really paid."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens import rules
from freightlens.functions.measures import money
from freightlens.operators.lines import is_billable

#: Working days within which guaranteed services deliver.
PROMISED_DAYS = {"Next Day Air": 1, "Next Day Air Saver": 1, "2nd Day Air": 2, "3 Day Select": 3}
CUBE_DIMENSIONS = ("ship_month", "region", "zone_group", "weight_tier")


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def double_billed_fees(lines: DataFrame) -> DataFrame:
    """Packages charged one extra fee on several lines, with the money not yet credited.

    ``lines`` are typed lines without re-sent copies.  Fee names are compared
    without case and surrounding spaces.  The largest single charge counts as
    the rightful one; what remains after credits is the excess.
    """
    c = F.col
    amount = c("net_amount")
    charge = F.when(amount > 0, amount)
    fees = lines.where((c("charge_class") == rules.ACCESSORIAL) & c("tracking_id").isNotNull()
                       & c("charge_desc").isNotNull())
    per_fee = fees.groupBy("tracking_id", F.lower(F.trim("charge_desc")).alias("name")).agg(
        F.min_by("charge_desc", "line_seq").alias("fee"),
        F.count(charge).alias("charged_lines"),
        money(F.sum(charge)).alias("charged"),
        money(F.coalesce(F.sum(F.when(amount < 0, amount)), _zero())).alias("refunded"),
        F.max(charge).alias("largest"))
    return (per_fee.withColumn("excess", money(c("charged") + c("refunded") - c("largest")))
            .where((c("charged_lines") >= 2) & (c("excess") > 0))
            .select("tracking_id", "fee", "charged_lines", "charged", "refunded", "excess"))


def _working_days_before(day: Column) -> Column:
    """Mondays to Fridays from a fixed Monday up to and including ``day``."""
    days = F.datediff(day.cast("date"), F.lit(date(1970, 1, 5))) + 1
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def late_delivery_refunds(ships: DataFrame, promised: dict = None) -> DataFrame:
    """Packages of guaranteed services that took more working days than promised.

    ``ships`` are validated shipments with their ``service``; ``promised`` maps
    services to working days.
    """
    c = F.col
    promised = PROMISED_DAYS if promised is None else promised
    days = F.coalesce(*[F.when(c("service") == name, F.lit(n)) for name, n in promised.items()])
    taken = F.greatest(_working_days_before(c("delivery_date")) - _working_days_before(c("txn_date")), F.lit(0))
    return (ships.where(c("tracking_id").isNotNull())
            .withColumn("promised_days", days.cast("int")).withColumn("working_days", taken.cast("int"))
            .where(c("working_days") > c("promised_days"))
            .select("tracking_id", "service", "txn_date", "delivery_date", "promised_days", "working_days",
                    "freight_charge"))


def carrier_claims(resent: DataFrame, double_fees: DataFrame, late: DataFrame, inactive: DataFrame) -> DataFrame:
    """What each package was overcharged, by reason; reasons may claim the same money.

    The inputs are re-sent lines, double-billed fees, late deliveries of
    guaranteed services and charges of unknown or closed accounts.
    """
    sources = {
        "RESENT_LINE": (resent.where(is_billable()), "excess_amount"), "DOUBLE_FEE": (double_fees, "excess"),
        "LATE_DELIVERY": (late, "freight_charge"), "ACCOUNT": (inactive, "net_amount"),
    }
    claims = [df.groupBy(F.lit(reason).alias("reason"), "tracking_id").agg(
        F.count(F.lit(1)).alias("claims"), money(F.sum(amount)).alias("amount"))
        for reason, (df, amount) in sources.items()]
    return reduce(DataFrame.union, claims).where(F.col("amount") > 0)


def effective_rate_card(ships: DataFrame) -> DataFrame:
    """Smallest, median and largest freight paid per service, zone and billed weight.

    The median is taken over whole cents, so it is exact; its state holds one
    count per distinct charge, not one entry per package.
    """
    c = F.col
    cents = (c("freight_charge") * 100).cast("long")
    known = ships.where(c("tracking_id").isNotNull() & c("billed_weight").isNotNull() & c("service").isNotNull())
    return known.groupBy("service", "zone", "billed_weight").agg(
        F.count(F.lit(1)).alias("packages"),
        F.min("freight_charge").alias("low"),
        money(F.round(F.median(cents)).cast("decimal(18,0)") / 100).alias("typical"),
        F.max("freight_charge").alias("high"))


def spend_cube(ships: DataFrame) -> DataFrame:
    """Packages and spend by month, region, zone group and weight tier with all subtotals.

    A dimension that a row sums over holds the text All.  Packages are grouped
    by all four dimensions first, so only those few groups are multiplied.
    """
    c = F.col
    sums = {"freight": "freight_charge", "fuel": "fuel_surcharge", "accessorial": "accessorial_total",
            "total": "total_charge"}
    groups = ships.groupBy(*CUBE_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("packages"), F.sum("has_accessorial").alias("packages_with_fees"),
        *[F.sum(source).alias(name) for name, source in sums.items()],
        F.coalesce(F.sum("billed_weight"), F.lit(0)).alias("weight"))
    cube = groups.cube(*CUBE_DIMENSIONS).agg(
        *[F.grouping(x).alias(f"_{x}") for x in CUBE_DIMENSIONS],
        *[F.sum(x).cast("bigint").alias(x) for x in ("packages", "packages_with_fees")],
        *[money(F.sum(x)).alias(x) for x in sums],
        F.sum("weight").cast("decimal(18,3)").alias("weight"))
    cube = cube.select(*[F.when(c(f"_{x}") == 1, F.lit("All")).otherwise(c(x)).alias(x) for x in CUBE_DIMENSIONS],
                       "packages", "packages_with_fees", *sums, "weight")
    # A cube over no rows has no grand total, so an empty one is added to it.
    total = cube.sparkSession.range(1).select(*[
        F.lit("All" if f.name in CUBE_DIMENSIONS else 0).cast(f.dataType).alias(f.name) for f in cube.schema])
    return cube.union(total).groupBy(*CUBE_DIMENSIONS).agg(
        *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in cube.schema if f.name not in CUBE_DIMENSIONS])


def invoice_aging(invoices: DataFrame, lines: DataFrame, payments: DataFrame, as_of: date) -> DataFrame:
    """Invoices with an open balance on ``as_of``, by days past their due date.

    ``lines`` are typed lines without re-sent copies.  Reversed payments count
    as negative ones; payments without date or amount don't count.
    """
    c = F.col
    day = F.lit(as_of)
    billed = lines.where(is_billable()).groupBy("invoice_number").agg(F.sum("net_amount").alias("billed"))
    paid = payments.where(c("paid_on") <= day).groupBy("invoice_number").agg(F.sum("amount").alias("paid"))
    late = c("days_past_due")
    bucket = (F.when(late <= 0, "Current").when(late <= 30, "1-30").when(late <= 60, "31-60")
              .when(late <= 90, "61-90").when(late > 90, "Over 90"))
    return (invoices.where(c("invoice_date") <= day)
            .join(billed, "invoice_number", "left").join(paid, "invoice_number", "left")
            .select("invoice_number", "account_number", "due_date",
                    money(F.coalesce("billed", _zero())).alias("billed"),
                    money(F.coalesce("paid", _zero())).alias("paid"))
            .withColumn("balance", money(c("billed") - c("paid"))).where(c("balance") > 0)
            .withColumn("days_past_due", F.datediff(day, c("due_date")))
            .withColumn("bucket", bucket))
