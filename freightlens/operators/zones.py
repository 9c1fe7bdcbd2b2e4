"""Analyses of how extra fees and transit times behave by rate zone.

Both work on the validated profile.  Neither gathers a zone's packages in
one task: fee incidence counts the fee names of each package, and the
transit threshold comes from a histogram of (zone, transit days), whose size
is bounded by the number of distinct day counts, not by the packages.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens import rules
from freightlens.functions.measures import pct_round
from freightlens.operators.common import label_order


def fee_incidence_by_zone_group(ships: DataFrame) -> DataFrame:
    """Share of the packages of each zone group that carry each extra-fee type.

    ``ships`` are validated shipments with their ``fees``, the set of fee
    names on their lines (see ``fee_names``).  A package counts once per
    fee type however many lines of that type it has; a refunded (negative)
    fee line still counts as carrying the fee.  Fee lines without a name are
    left out.  Every package also counts once without a fee name, which
    gives the denominators in the same pass; they equal ``zone_group_counts``.
    """
    c = F.col
    counted = ships.where(c("zone_group").isNotNull()).select(
        "zone_group", F.explode(F.concat(F.array(F.lit(None).cast("string")), "fees")).alias("charge_desc"))
    counts = counted.groupBy("zone_group", "charge_desc").agg(F.count(F.lit(1)).alias("packages_with_fee"))
    packages = F.max(F.when(c("charge_desc").isNull(), c("packages_with_fee"))).over(Window.partitionBy("zone_group"))
    return (counts.withColumn("packages", packages).where(c("charge_desc").isNotNull())
            .select("zone_group", "charge_desc", "packages_with_fee", "packages",
                    pct_round(c("packages_with_fee"), c("packages"), 1).alias("pct_of_packages"))
            .orderBy(label_order(c("zone_group"), rules.ZONE_GROUPS),
                     c("packages_with_fee").desc(), c("charge_desc").asc()))


def fee_names() -> Column:
    """Aggregate over a package's lines: the names of its extra fees."""
    return F.collect_set(F.when(F.col("charge_class") == rules.ACCESSORIAL, F.col("charge_desc")))


def zone_transit_percentile(ships: DataFrame, fraction: str = "0.95") -> DataFrame:
    """Exact nearest-rank transit percentile per zone: (zone, delivered, transit_threshold).

    The threshold is the smallest transit day count that at least
    ``ceil(fraction * n)`` of the zone's ``n`` delivered packages do not
    exceed.  It is read off a cumulative count over the (zone, transit days)
    histogram, so it is exact without sorting the packages.
    """
    c = F.col
    timed = ships.where(c("zone").isNotNull() & c("transit_days").isNotNull())
    hist = timed.groupBy("zone", "transit_days").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("zone").orderBy("transit_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("zone", "transit_days",
                      F.sum("n").over(upto).alias("at_most"),
                      F.sum("n").over(Window.partitionBy("zone")).alias("delivered"))
    rank = F.ceil(c("delivered") * F.lit(Decimal(fraction)))
    return (cum.where(c("at_most") >= rank).groupBy("zone")
            .agg(F.first("delivered").alias("delivered"),
                 F.min("transit_days").alias("transit_threshold")))


OUTLIER_COLUMNS = ("tracking_id", "zone", "zone_group", "receiver_state", "txn_date", "delivery_date", "transit_days",
                   "total_charge")


def transit_outliers_by_zone(ships: DataFrame, fraction: str = "0.95") -> DataFrame:
    """Validated packages whose transit days exceed their zone's percentile.

    The list supports service claims against the carrier: each row is a
    delivered package slower than ``fraction`` of the packages sent to the
    same zone (see ``zone_transit_percentile``), slowest first within a zone.
    ``ships`` is read twice, so it should be a written table.
    """
    c = F.col
    timed = ships.where(c("zone").isNotNull() & c("transit_days").isNotNull())
    return (timed.join(zone_transit_percentile(timed, fraction), "zone")
            .where(c("transit_days") > c("transit_threshold"))
            .select("tracking_id", "zone", "zone_group", "receiver_state", "txn_date",
                    "delivery_date", "transit_days", "transit_threshold", "delivered",
                    "total_charge")
            .orderBy(c("zone").asc(), c("transit_days").desc(), c("tracking_id").asc_nulls_last()))
