"""Package states: partial roll-ups that can be merged as further invoice loads arrive.

A state holds a package's first-line attributes, class totals and costliest fee
with what orders them, so the state of all lines follows from the states of
parts of them.  The shipment table is a projection of the states.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens import rules
from freightlens.operators.packages import PACKAGE_ATTRIBUTES, by_package
from freightlens.operators.shipments import VALIDATED_COLUMNS, enrich_validated

def package_states(valid: DataFrame, *keys: str, loads: int = 1) -> DataFrame:
    """The state of each package from typed valid-zone lines; with ``keys``, one for each of their values.

    ``loads`` rolled up together are dealt into as many parts as they would take one by one."""
    c = F.col
    cls = c("charge_class")
    amount = F.coalesce(c("net_amount"), F.lit(0).cast("decimal(18,2)"))
    fee_order = F.when(cls == rules.ACCESSORIAL, F.struct(amount.alias("a"), (-c("line_seq")).alias("s")))
    return by_package(valid, loads).groupBy("tracking_id", *keys).agg(
        F.min_by(F.struct(*PACKAGE_ATTRIBUTES), c("line_seq")).alias("first"),
        F.min("line_seq").alias("first_seq"),
        F.sum(F.when(cls == rules.FREIGHT, c("net_amount"))).cast("decimal(18,2)").alias("frt"),
        F.sum(F.when(cls == rules.FUEL, c("net_amount"))).cast("decimal(18,2)").alias("fsc"),
        F.sum(F.when(cls == rules.ACCESSORIAL, c("net_amount"))).cast("decimal(18,2)").alias("acc"),
        F.max_by(c("charge_desc"), fee_order).alias("fee_desc"),
        F.max(fee_order).alias("fee_order"),
    )


def _merged() -> dict:
    """What merges each column of several states."""
    return {"first": F.min_by("first", "first_seq"), "first_seq": F.min("first_seq"), "frt": F.sum("frt"),
            "fsc": F.sum("fsc"), "acc": F.sum("acc"), "fee_desc": F.max_by("fee_desc", "fee_order"),
            "fee_order": F.max("fee_order")}


def merge_states(states: DataFrame, *keys: str) -> DataFrame:
    """One state per package from several, already unioned."""
    merged = states.groupBy(*keys, "tracking_id").agg(*[x.alias(n) for n, x in _merged().items()])
    return merged.withColumns({n: F.col(n).cast("decimal(18,2)") for n in ("frt", "fsc", "acc")})


def shipments_from_states(states: DataFrame) -> DataFrame:
    """The validated shipments that package states describe; further columns stay, after the shipment columns."""
    c = F.col
    zero = F.lit(0).cast("decimal(18,2)")
    frt, fsc, acc = [F.coalesce(c(x), zero).cast("decimal(18,2)") for x in ("frt", "fsc", "acc")]
    further = [x for x in states.columns if x != "tracking_id"]
    return enrich_validated(states.select(
        "tracking_id",
        *[c(f"first.{a}").alias(a) for a in PACKAGE_ATTRIBUTES],
        frt.alias("freight_charge"), fsc.alias("fuel_surcharge"), acc.alias("accessorial_total"),
        F.when(c("fee_order").isNull(), F.lit(rules.NO_FEE_LABEL)).otherwise(c("fee_desc"))
         .alias("primary_accessorial"),
        (frt + fsc + acc).cast("decimal(18,2)").alias("total_charge"), *further))


def shipment_versions(valid: DataFrame) -> DataFrame:
    """Every version of each validated shipment, from ``valid_from`` until ``valid_to``.

    A version starts with the load (``loaded_at``) that changes any shipment
    column and ends with the next one that does; the current one has no end.
    Lines are rolled up once per package and load.  Running totals over a
    package's loads then give its state after each of them, so no line is read
    again for a later load.
    """
    loads = Window.partitionBy("tracking_id").orderBy("valid_from")
    states = package_states(valid, "loaded_at").withColumnRenamed("loaded_at", "valid_from")
    running = states.select("tracking_id", "valid_from", *[x.over(loads).alias(n) for n, x in _merged().items()])
    values = F.struct(*VALIDATED_COLUMNS)
    changed = shipments_from_states(running).select(
        *VALIDATED_COLUMNS, "valid_from", values.eqNullSafe(F.lag(values).over(loads)).alias("same")).where("not same")
    return changed.select(*VALIDATED_COLUMNS, "valid_from", F.lead("valid_from").over(loads).alias("valid_to"))
