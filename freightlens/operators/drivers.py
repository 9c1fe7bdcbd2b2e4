"""Why spend changes from month to month, and where a slower service would have done."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.measures import div_round, money, pct_round

GROUND_SERVICES = ("Ground", "Ground Residential", "Ground Commercial")
FAST_SERVICES = ("3 Day Select", "2nd Day Air", "Next Day Air Saver", "Next Day Air")
DOWNGRADE_COLUMNS = ("tracking_id", "service", "zone", "billed_weight", "transit_days", "freight_charge")
SEGMENT = ("service", "zone", "weight_tier")


def service_downgrade_savings(ships: DataFrame, min_share: int = 80) -> DataFrame:
    """Packages sent by a fast service that ground would have delivered as soon, and cheaper.

    ``ships`` has ``DOWNGRADE_COLUMNS`` of validated shipments and is read
    several times, so it should be a written table.  A package counts if at least ``min_share`` percent of the
    ground packages of its zone took no longer.  Ground's price is the median
    for the same zone and weight.  Both come from counts per zone and transit
    time and per price, so no zone's packages meet in one task.
    """
    c = F.col
    known = ships.where(c("tracking_id").isNotNull() & c("billed_weight").isNotNull() & (c("transit_days") >= 0))
    is_ground = c("service").isin(*GROUND_SERVICES)
    ground, fast = known.where(is_ground), known.where(c("service").isin(*FAST_SERVICES))

    upto = Window.partitionBy("zone").orderBy("transit_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    speed = known.groupBy("zone", "transit_days").agg(F.count_if(is_ground).alias("n")).select(
        "zone", "transit_days", F.sum("n").over(upto).alias("as_fast"), F.sum("n").over(Window.partitionBy("zone")).alias("of"))
    speed = speed.where((c("of") > 0) & (c("as_fast") * 100 >= c("of") * min_share))

    cents = (c("freight_charge") * 100).cast("bigint")
    price = ground.groupBy("zone", "billed_weight").agg(
        money(F.round(F.median(cents)).cast("decimal(18,0)") / 100).alias("ground_freight"))
    return (fast.join(speed, ["zone", "transit_days"]).join(price, ["zone", "billed_weight"])
            .withColumn("saving", money(c("freight_charge") - c("ground_freight"))).where(c("saving") > 0)
            .select("tracking_id", "service", "zone", "billed_weight", "transit_days",
                    pct_round(c("as_fast"), c("of"), 1).alias("ground_share"), "freight_charge", "ground_freight", "saving"))


def spend_change_drivers(ships: DataFrame) -> DataFrame:
    """Each month's change in spend per service, zone and weight tier, split by its causes.

    ``ships`` are validated shipments with their ``service``.  A month is
    compared with the month before it that has packages.  Volume is what the
    old spend would have grown with the number of all packages; freight, fuel and
    fees are what the segment's packages cost more each; the rest is another
    mix of segments.  Packages are summed per month and segment first.
    """
    c = F.col
    sums = {"total": "total_charge", "freight": "freight_charge", "fuel": "fuel_surcharge", "fee": "accessorial_total"}
    measures = ["n", *sums]
    cells = ships.where(c("tracking_id").isNotNull() & c("ship_month").isNotNull()).groupBy("ship_month", *SEGMENT).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(source).alias(name) for name, source in sums.items()])
    # One small row per month with packages, in order.
    in_order = Window.orderBy("ship_month")
    months = cells.groupBy("ship_month").agg(F.sum("n").alias("all_now")).select(
        "ship_month", "all_now", F.lag("all_now").over(in_order).alias("all_before"),
        F.lead("ship_month").over(in_order).alias("next_month"))

    now = cells.select("ship_month", *SEGMENT, *measures, *[F.lit(0).cast(cells.schema[x].dataType).alias(f"{x}_before") for x in measures])
    before = cells.join(months.select("ship_month", "next_month"), "ship_month").where(c("next_month").isNotNull()).select(
        c("next_month").alias("ship_month"), *SEGMENT, *[F.lit(0).cast(cells.schema[x].dataType).alias(x) for x in measures],
        *[c(x).alias(f"{x}_before") for x in measures])
    both = now.union(before).groupBy("ship_month", *SEGMENT).agg(
        *[F.sum(x).alias(x) for x in measures], *[F.sum(f"{x}_before").alias(f"{x}_before") for x in measures])

    def dearer(name):
        """What today's packages cost more than as many of the old ones."""
        more = div_round(c(name) * c("n_before") - c(f"{name}_before") * c("n"), c("n_before"), 2)
        return F.when((c("n") > 0) & (c("n_before") > 0), more).otherwise(0)

    effects = {"volume_effect": div_round(c("total_before") * (c("all_now") - c("all_before")), c("all_before"), 2),
               "freight_effect": dearer("freight"), "fuel_effect": dearer("fuel"), "fee_effect": dearer("fee")}
    found = both.join(months, "ship_month").where(c("all_before").isNotNull()).select(
        "ship_month", *SEGMENT, c("n_before").alias("packages_before"), c("n").alias("packages"),
        money(c("total") - c("total_before")).alias("change"), *[money(x).alias(name) for name, x in effects.items()])
    mix = money(c("change") - sum((c(x) for x in effects), F.lit(0)))
    return found.select("ship_month", *SEGMENT, "packages_before", "packages", "change", "volume_effect",
                        mix.alias("mix_effect"), "freight_effect", "fuel_effect", "fee_effect")
