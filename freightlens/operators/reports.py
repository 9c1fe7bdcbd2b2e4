"""Spend reports over the validated shipment table.

Each report is one grouped aggregation over the (already rolled-up)
shipments, so the shuffle carries one partial row per group and task.
Means and ratios are exact and rounded half up once.  Group keys that are
null are left out, as the validated report job does.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens import rules
from freightlens.functions.measures import div_round, iso_week, iso_year, mean_round, money, pct_round
from freightlens.operators.common import grand_total, label_counts, label_order

KPI_COLUMNS = (
    "total_packages", "total_freight", "total_fuel", "total_accessorial", "total_invoice",
    "avg_cost_per_pkg", "avg_weight_lbs", "pct_with_accessorial", "fuel_pct_of_freight",
    "avg_transit_days", "date_min", "date_max",
)


def invoice_kpis(ships: DataFrame) -> DataFrame:
    """Twelve headline KPIs of a validated shipment table in one row."""
    c = F.col
    return ships.agg(
        F.count(F.lit(1)).alias("total_packages"),
        money(F.sum("freight_charge")).alias("total_freight"),
        money(F.sum("fuel_surcharge")).alias("total_fuel"),
        money(F.sum("accessorial_total")).alias("total_accessorial"),
        money(F.sum("total_charge")).alias("total_invoice"),
        mean_round(c("total_charge"), 4).alias("avg_cost_per_pkg"),
        mean_round(c("billed_weight"), 2).alias("avg_weight_lbs"),
        pct_round(F.sum("has_accessorial"), F.count("has_accessorial"), 1).alias("pct_with_accessorial"),
        pct_round(F.sum("fuel_surcharge"), F.sum("freight_charge"), 1).alias("fuel_pct_of_freight"),
        mean_round(c("transit_days"), 1).alias("avg_transit_days"),
        F.date_format(F.min("txn_date"), "yyyy-MM-dd").alias("date_min"),
        F.date_format(F.max("txn_date"), "yyyy-MM-dd").alias("date_max"),
    )


def invoice_kpis_long(kpis: DataFrame) -> DataFrame:
    """The KPI row as (metric, value) text rows, decimals with their fixed places."""
    as_text = kpis.select(*[F.col(x).cast("string").alias(x) for x in kpis.columns])
    return as_text.unpivot([], list(kpis.columns), "metric", "value")


def zone_summary(ships: DataFrame) -> DataFrame:
    """Spend, mean cost and weight, fee incidence (fraction) and volume share per zone."""
    c = F.col
    per_zone = ships.where(c("zone").isNotNull()).groupBy("zone").agg(
        F.count("tracking_id").alias("packages"),
        money(F.sum("total_charge")).alias("total_cost"),
        mean_round(c("total_charge"), 2).alias("avg_cost"),
        mean_round(c("billed_weight"), 2).alias("avg_weight"),
        mean_round(c("has_accessorial"), 2).alias("pct_with_acc"),
    )
    return (per_zone
            .withColumn("pct_of_volume", pct_round(c("packages"), grand_total("packages"), 1))
            .orderBy("zone"))


def state_summary(ships: DataFrame, n: int = rules.TOP_STATES) -> DataFrame:
    """The ``n`` receiver states with most packages: spend, mean cost, mean transit."""
    c = F.col
    per_state = ships.where(c("receiver_state").isNotNull()).groupBy("receiver_state").agg(
        F.count("tracking_id").alias("packages"),
        money(F.sum("total_charge")).alias("total_cost"),
        mean_round(c("total_charge"), 2).alias("avg_cost"),
        mean_round(c("transit_days"), 2).alias("avg_transit"),
    )
    return per_state.orderBy(c("packages").desc(), c("receiver_state").asc()).limit(n)


def daily_volume(ships: DataFrame) -> DataFrame:
    """Packages and unrounded spend per distinct ship timestamp (the volume report)."""
    c = F.col
    return (ships.where(c("txn_date").isNotNull())
            .groupBy(c("txn_date").alias("ship_date"))
            .agg(F.count("tracking_id").alias("packages"),
                 money(F.sum("total_charge")).alias("total_cost"))
            .orderBy("ship_date"))


def weekly_volume(ships: DataFrame) -> DataFrame:
    """Packages and spend per ISO week-numbering year and week."""
    c = F.col
    return (ships.where(c("txn_date").isNotNull())
            .groupBy(iso_year(c("txn_date")).alias("iso_year"), iso_week(c("txn_date")).alias("iso_week"))
            .agg(F.count("tracking_id").alias("packages"),
                 money(F.sum("total_charge")).alias("total_cost"))
            .orderBy("iso_year", "iso_week"))


def monthly_spend(ships: DataFrame) -> DataFrame:
    """Spend by class per ship month."""
    c = F.col
    return (ships.where(c("ship_month").isNotNull()).groupBy("ship_month")
            .agg(F.count("tracking_id").alias("packages"),
                 money(F.sum("freight_charge")).alias("freight"),
                 money(F.sum("fuel_surcharge")).alias("fuel"),
                 money(F.sum("accessorial_total")).alias("accessorial"),
                 money(F.sum("total_charge")).alias("total"))
            .orderBy("ship_month"))


def region_summary(ships: DataFrame) -> DataFrame:
    """Packages, spend and mean cost per receiver region."""
    c = F.col
    return (ships.groupBy("region")
            .agg(F.count("tracking_id").alias("packages"),
                 money(F.sum("total_charge")).alias("total_cost"),
                 mean_round(c("total_charge"), 2).alias("avg_cost"))
            .orderBy(c("packages").desc(), c("region").asc()))


def region_counts(ships: DataFrame) -> DataFrame:
    """Shipments per region present."""
    return (ships.groupBy("region").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("region").asc()))


def weight_tier_counts(ships: DataFrame) -> DataFrame:
    """Shipments per weight tier, empty tiers as 0."""
    return label_counts(ships, "weight_tier", rules.WEIGHT_TIERS)


def zone_group_counts(ships: DataFrame) -> DataFrame:
    """Shipments per zone group, empty groups as 0."""
    return label_counts(ships, "zone_group", rules.ZONE_GROUPS)


def cost_per_lb_by_tier(ships: DataFrame) -> DataFrame:
    """Pooled cost per pound (total cost over total weight) per weight tier."""
    c = F.col
    per_tier = (ships.where(c("weight_tier").isNotNull()).groupBy("weight_tier")
                .agg(F.count(F.lit(1)).alias("packages"),
                     money(F.sum("total_charge")).alias("total_cost"),
                     F.sum("billed_weight").cast("decimal(18,3)").alias("total_weight")))
    return (per_tier.withColumn("cost_per_lb", div_round(c("total_cost"), c("total_weight"), 4))
            .orderBy(label_order(c("weight_tier"), rules.WEIGHT_TIERS)))


def transit_by_zone_group(ships: DataFrame) -> DataFrame:
    """Delivered count, mean and longest transit per zone group."""
    c = F.col
    return (ships.where(c("zone_group").isNotNull()).groupBy("zone_group")
            .agg(F.count(F.lit(1)).alias("packages"),
                 F.count("transit_days").alias("delivered"),
                 mean_round(c("transit_days"), 2).alias("avg_transit_days"),
                 F.max("transit_days").alias("max_transit_days"))
            .orderBy(label_order(c("zone_group"), rules.ZONE_GROUPS)))


def postal_prefix_spend(ships: DataFrame) -> DataFrame:
    """Packages and spend per three-digit receiver postal prefix."""
    c = F.col
    return (ships.where(c("receiver_postal").isNotNull() & (F.length("receiver_postal") >= 3))
            .groupBy(F.substring("receiver_postal", 1, 3).alias("prefix"))
            .agg(F.count(F.lit(1)).alias("packages"),
                 money(F.sum("total_charge")).alias("total_cost"),
                 mean_round(c("total_charge"), 2).alias("avg_cost"),
                 mean_round(c("zone"), 2).alias("avg_zone"))
            .orderBy(c("packages").desc(), c("prefix").asc()))


def fuel_rate_by_week(ships: DataFrame) -> DataFrame:
    """Fuel as a percent of freight per ISO ship week."""
    c = F.col
    per_week = (ships.where(c("txn_date").isNotNull())
                .groupBy(iso_year(c("txn_date")).alias("iso_year"), iso_week(c("txn_date")).alias("iso_week"))
                .agg(F.count(F.lit(1)).alias("packages"),
                     money(F.sum("freight_charge")).alias("freight"),
                     money(F.sum("fuel_surcharge")).alias("fuel")))
    return (per_week.withColumn("fuel_pct", pct_round(c("fuel"), c("freight"), 2))
            .orderBy("iso_year", "iso_week"))


def undelivered_packages(ships: DataFrame, as_of) -> DataFrame:
    """Shipments with no delivery date, shipped before ``as_of`` (a date or date
    Column), with the days they have been open; oldest first."""
    c = F.col
    as_of = as_of if hasattr(as_of, "alias") else F.lit(as_of).cast("date")
    ship_day = c("txn_date").cast("date")
    return (ships.where(c("delivery_date").isNull() & c("tracking_id").isNotNull()
                        & c("txn_date").isNotNull() & (ship_day < as_of))
            .select("tracking_id", "txn_date", "receiver_state", "zone", "total_charge",
                    F.datediff(as_of, ship_day).alias("days_open"))
            .orderBy(c("days_open").desc(), c("tracking_id").asc()))


def account_kpis(ships: DataFrame) -> DataFrame:
    """Per shipper account (of each package's first line): packages, mean cost,
    fee incidence and fuel share.  ``ships`` carries an ``account_number`` column."""
    c = F.col
    return (ships.where(c("tracking_id").isNotNull()).groupBy("account_number")
            .agg(F.count(F.lit(1)).alias("packages"),
                 money(F.sum("total_charge")).alias("total_cost"),
                 mean_round(c("total_charge"), 2).alias("avg_cost"),
                 pct_round(F.sum("has_accessorial"), F.count("has_accessorial"), 1).alias("pct_with_accessorial"),
                 pct_round(F.sum("fuel_surcharge"), F.sum("freight_charge"), 1).alias("fuel_pct"))
            .orderBy(c("packages").desc(), c("account_number").asc()))


def service_summary(ships: DataFrame) -> DataFrame:
    """Packages and spend per shipping service (the name on the first freight line).
    ``ships`` carries a ``service`` column."""
    c = F.col
    return (ships.where(c("tracking_id").isNotNull() & c("service").isNotNull())
            .groupBy("service")
            .agg(F.count(F.lit(1)).alias("packages"),
                 money(F.sum("total_charge")).alias("total_cost"),
                 mean_round(c("total_charge"), 2).alias("avg_cost"),
                 mean_round(c("billed_weight"), 2).alias("avg_weight"))
            .orderBy(c("packages").desc(), c("service").asc()))


def approx_cost_quantiles_by_zone(ships: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile package cost per zone.

    ``percentile_approx`` keeps a bounded quantile summary per group and task
    (relative rank error 1/accuracy), so no group is sorted whole.
    """
    c = F.col
    q = F.percentile_approx("total_charge", [0.5, 0.9, 0.99], accuracy)
    return (ships.where(c("zone").isNotNull()).groupBy("zone")
            .agg(F.count(F.lit(1)).alias("packages"), q.alias("q"))
            .select("zone", "packages",
                    money(c("q")[0]).alias("p50"), money(c("q")[1]).alias("p90"),
                    money(c("q")[2]).alias("p99"))
            .orderBy("zone"))
