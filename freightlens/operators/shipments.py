"""Shipment tables of the two rule profiles, with their derived measures."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from freightlens import rules
from freightlens.functions import measures as m
from freightlens.operators.audits import audit_figures
from freightlens.operators.lines import billable_lines, clean_charge_lines, in_valid_zone, is_billable, valid_zone_lines
from freightlens.operators.packages import as_billed_packages, package_charges

VALIDATED_COLUMNS = (
    "tracking_id", "txn_date", "delivery_date", "zone", "billed_weight", "weight_uom",
    "receiver_state", "receiver_city", "receiver_postal", "receiver_country",
    "freight_charge", "fuel_surcharge", "accessorial_total", "primary_accessorial",
    "total_charge", "weight_tier", "zone_group", "cost_per_lb", "fuel_rate_pct",
    "has_accessorial", "transit_days", "ship_month", "ship_week", "region",
)

AS_BILLED_COLUMNS = (
    "tracking_id", "ship_date", "zone", "weight_lbs", "state", "city", "zip",
    "freight_charge", "fuel_surcharge", "accessorial_total", "total_charge",
    "cost_per_lb", "fuel_pct", "acc_pct", "weight_tier", "zone_group", "region",
    "has_accessorial", "primary_accessorial",
)


def enrich_validated(packages: DataFrame) -> DataFrame:
    """Add weight tier, zone group, cost and fuel ratios, fee flag, transit,
    month, ISO week and region to the validated package table.  Columns
    beyond the package table's own are kept after the 24 shipment columns."""
    own = set(VALIDATED_COLUMNS)
    extra = [x for x in packages.columns if x not in own]
    c = F.col
    return packages.select(
        *[c(x) for x in packages.columns],
        m.weight_tier(c("billed_weight")).alias("weight_tier"),
        m.zone_group(c("zone")).alias("zone_group"),
        m.cost_per_lb(c("total_charge"), c("billed_weight")).alias("cost_per_lb"),
        m.div_round(c("fuel_surcharge"), c("freight_charge"), 4).alias("fuel_rate_pct"),
        m.has_accessorial(c("accessorial_total")).alias("has_accessorial"),
        m.transit_days(c("txn_date"), c("delivery_date")).alias("transit_days"),
        m.ship_month(c("txn_date")).alias("ship_month"),
        m.iso_week(c("txn_date")).alias("ship_week"),
        m.region(c("receiver_state")).alias("region"),
    ).select(*VALIDATED_COLUMNS, *extra)


def shipments_from_valid_lines(valid: DataFrame, extras: dict = None) -> DataFrame:
    """Validated shipments from typed valid-zone billable lines; ``extras`` are
    further per-package aggregates carried along (see ``package_charges``)."""
    return enrich_validated(package_charges(valid, extras))


def shipments_validated(raw: DataFrame) -> DataFrame:
    """The cleaning job as one plan: raw lines (tokens null) to the 24-column
    shipment table.  Scan, filter and parse are narrow; the roll-up is the
    single shuffle."""
    return shipments_from_valid_lines(valid_zone_lines(clean_charge_lines(raw)))


def audited_shipments(clean: DataFrame) -> tuple[DataFrame, Observation]:
    """The validated shipments of all typed lines, and the load audit as figures
    that are gathered while the shipments are written.

    Lines that the shipments leave out stay in the roll-up for the audit's
    counts, without the place, class and amount that would let them add to a package.
    """
    kept = is_billable() & in_valid_zone()
    hidden = {c: F.when(F.col("_kept"), F.col(c)) for c in ("line_seq", "charge_class", "net_amount")}
    flags = {"billable": is_billable(), "valid": in_valid_zone(), "_kept": kept}
    lines = clean.select("*", *[x.alias(n) for n, x in flags.items()]).withColumns(hidden)
    counts = {"lines": F.count(F.lit(1)), "billable": F.count_if("billable"),
              "touches_invalid": F.max(F.col("billable") & ~F.col("valid")), "kept": F.max("_kept")}
    figures = Observation()
    packages = package_charges(lines, counts).observe(figures, *audit_figures())
    return enrich_validated(packages.where("kept").drop(*counts)), figures


def as_billed_lines(raw: DataFrame) -> DataFrame:
    """Typed billable lines by the as-billed rules: null money stays null, postal uncut."""
    return billable_lines(clean_charge_lines(raw, amount_default=None, cut_postal=False))


def enrich_as_billed(packages: DataFrame) -> DataFrame:
    """Add the as-billed ratios, bins, region and fee flag."""
    c = F.col
    return packages.select(
        *[c(x) for x in packages.columns],
        m.cost_per_lb(c("total_charge"), c("weight_lbs")).alias("cost_per_lb"),
        m.pct_round(c("fuel_surcharge"), c("freight_charge"), 1).alias("fuel_pct"),
        m.pct_round(c("accessorial_total"), c("total_charge"), 1).alias("acc_pct"),
        m.weight_tier_as_billed(c("weight_lbs")).alias("weight_tier"),
        m.zone_group_as_billed(c("zone")).alias("zone_group"),
        m.region(c("state"), rules.AS_BILLED_DEFAULT_REGION).alias("region"),
        m.has_accessorial(c("accessorial_total")).alias("has_accessorial"),
    ).select(*AS_BILLED_COLUMNS)


def shipments_as_billed(raw: DataFrame) -> DataFrame:
    """The as-billed shipment relation from raw lines (tokens null)."""
    return enrich_as_billed(as_billed_packages(as_billed_lines(raw)))
