"""Downgrade savings and spend drivers against plain Python versions over the same shipments."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal as D
from fractions import Fraction
from statistics import median

import pytest
from pyspark.sql import functions as F

from freightlens.operators import drivers
from freightlens.plans import queries


def cents(value):
    """A fraction rounded to cents, half away from zero."""
    value *= 100
    return (D(value.numerator) / value.denominator).quantize(D(1), ROUND_HALF_UP) / 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_downgrade_savings(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    ships = [r for r in queries._ships_with_service(spark, tables).select(*drivers.DOWNGRADE_COLUMNS).collect()
             if r.tracking_id is not None and r.billed_weight is not None and (r.transit_days or 0) >= 0 and r.transit_days is not None]
    times, prices = defaultdict(list), defaultdict(list)
    for r in ships:
        if r.service in drivers.GROUND_SERVICES:
            times[r.zone].append(r.transit_days)
            prices[r.zone, r.billed_weight].append(r.freight_charge)
    expected = {}
    for r in ships:
        if r.service in drivers.FAST_SERVICES and prices.get((r.zone, r.billed_weight)):
            share = Fraction(100 * sum(t <= r.transit_days for t in times[r.zone]), len(times[r.zone]))
            ground = cents(Fraction(median(map(Fraction, prices[r.zone, r.billed_weight]))))
            if share >= 80 and r.freight_charge > ground:
                expected[r.tracking_id] = (ground, r.freight_charge - ground)
    found = queries.service_downgrade_savings(spark, tables).collect()
    assert {r.tracking_id: (r.ground_freight, r.saving) for r in found} == expected
    assert len(found) == len(expected) and expected and all(r.ground_share >= 80 for r in found)


SHIPS = "tracking_id string, ship_month string, service string, zone int, weight_tier string, " + ", ".join(
    f"{x} decimal(18,2)" for x in ("total_charge", "freight_charge", "fuel_surcharge", "accessorial_total"))


def test_causes_of_a_change(spark):
    def ship(month, service, freight, fuel, fee, package="P"):
        return (package, month, service, 2, None, D(freight) + D(fuel) + D(fee), D(freight), D(fuel), D(fee))

    ships = spark.createDataFrame([
        ship("2025-10", "Ground", 10, 1, 0), ship("2025-10", "Ground", 12, 1, 2), ship("2025-10", "Air", 30, 3, 0),
        ship("2025-12", "Ground", 12, 2, 0), ship("2025-12", None, 5, 0, 0), ship("2025-12", "Ground", 0, 0, 0, None),
        ship(None, "Ground", 99, 0, 0)], SHIPS)
    found = {r.service: tuple(r)[4:] for r in drivers.spend_change_drivers(ships).collect()}
    assert found == {
        "Ground": (2, 1, D("-12.00"), D("-8.67"), D("-4.33"), D("1.00"), D("1.00"), D("-1.00")),
        "Air": (1, 0, D("-33.00"), D("-11.00"), D("-22.00"), D("0.00"), D("0.00"), D("0.00")),
        None: (0, 1, D("5.00"), D("0.00"), D("5.00"), D("0.00"), D("0.00"), D("0.00"))}


def test_changes_add_up_to_the_change_in_spend(spark, small):
    spend = dict(queries._ships(spark, small).where("tracking_id is not null and ship_month is not null")
                 .groupBy("ship_month").agg(F.sum("total_charge")).collect())
    months = sorted(spend)
    found = dict(queries.spend_change_drivers(spark, small).groupBy("ship_month").agg(F.sum("change")).collect())
    assert found == {now: spend[now] - spend[before] for before, now in zip(months, months[1:])}
