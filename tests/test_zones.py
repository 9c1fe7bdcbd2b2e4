"""Fee incidence per zone group and transit outliers per zone.

Checked on hand-worked rows and against a brute-force pandas version over
the shipment tables of the sf0.01 tables and of the copy with odd rows.
"""

import datetime
import math
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from freightlens.operators import lines as ln
from freightlens.operators import shipments as sh
from freightlens.operators import zones
from freightlens.plans import queries
from tests.golden import golden_raw


def _valid_and_ships(raw):
    valid = ln.valid_zone_lines(ln.clean_charge_lines(raw))
    return valid, sh.shipments_from_valid_lines(valid)


def test_fee_incidence_on_golden_invoice(spark):
    valid, _ = _valid_and_ships(golden_raw(spark))
    ships = sh.shipments_from_valid_lines(valid, {"fees": zones.fee_names()})
    got = [tuple(r) for r in zones.fee_incidence_by_zone_group(ships).collect()]
    # A (Near) has two fee types; B and F (Mid) none, since F's fee line has no
    # zone; E (Far) carries a refunded fee, D (Far) none.
    assert got == [
        ("Near (Z1–3)", "Area", 1, 1, D("100.0")),
        ("Near (Z1–3)", "Residential", 1, 1, D("100.0")),
        ("Far (Z7–8)", "Residential", 1, 2, D("50.0")),
    ]


TRANSIT_SCHEMA = T.StructType([
    T.StructField("tracking_id", T.StringType()),
    T.StructField("zone", T.IntegerType()),
    T.StructField("zone_group", T.StringType()),
    T.StructField("receiver_state", T.StringType()),
    T.StructField("txn_date", T.TimestampNTZType()),
    T.StructField("delivery_date", T.TimestampNTZType()),
    T.StructField("transit_days", T.IntegerType()),
    T.StructField("total_charge", T.DecimalType(18, 2)),
])


def _ship(tid, zone, days):
    day = datetime.datetime(2025, 11, 3)
    return (tid, zone, None, "NJ", day, None, days, D("1.00"))


def test_transit_outliers_on_built_rows(spark):
    rows = [_ship(f"a{i}", 1, i) for i in range(1, 21)]           # 20 delivered: threshold 19
    rows += [_ship("b1", 2, 3), _ship("b2", 2, 3), _ship("b3", 2, 3), _ship("b4", 2, -2),
             _ship("b5", 2, None)]                                 # negative counts, null does not
    rows += [_ship(f"c{i}", 3, 1) for i in range(19)] + [_ship("c19", 3, 9), _ship("c20", 3, 9)]
    rows += [_ship(f"d{i}", 4, 1) for i in range(19)] + [_ship(None, 4, 30)]
    rows += [_ship("n1", None, 50)]                                # no zone: left out
    ships = spark.createDataFrame(rows, TRANSIT_SCHEMA)
    pct = {r.zone: (r.delivered, r.transit_threshold)
           for r in zones.zone_transit_percentile(ships).collect()}
    assert pct == {1: (20, 19), 2: (4, 3), 3: (21, 9), 4: (20, 1)}
    got = [(r.tracking_id, r.zone, r.transit_days, r.transit_threshold)
           for r in zones.transit_outliers_by_zone(ships).collect()]
    assert got == [("a20", 1, 20, 19), (None, 4, 30, 1)]


def _nearest_rank(values, fraction=0.95):
    values = sorted(values)
    return values[math.ceil(round(fraction * len(values), 9)) - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transit_outliers_match_brute_force(spark, data_root, folder):
    small = f"{data_root}/{folder}"
    ships = queries._ships(spark, small).select("tracking_id", "zone", "transit_days").toPandas()
    timed = ships.dropna(subset=["zone", "transit_days"])
    expected = set()
    for zone, part in timed.groupby("zone"):
        limit = _nearest_rank(part["transit_days"].astype(int).tolist())
        for r in part.itertuples():
            if r.transit_days > limit:
                expected.add((r.tracking_id, int(zone), int(r.transit_days), limit))
    got = queries.transit_outliers_by_zone(spark, small).collect()
    assert {(r.tracking_id, r.zone, r.transit_days, r.transit_threshold) for r in got} == expected
    assert len(got) == len(expected) and expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fee_incidence_matches_brute_force(spark, data_root, folder):
    small = f"{data_root}/{folder}"
    valid, ships = _valid_and_ships(queries._raw(spark, small))
    lines = valid.select("tracking_id", "charge_class", "charge_desc").toPandas()
    groups = ships.select("tracking_id", "zone_group").toPandas().dropna(subset=["zone_group"])
    group_of = dict(zip(groups["tracking_id"], groups["zone_group"]))
    totals = groups["zone_group"].value_counts().to_dict()
    fees = lines[(lines["charge_class"] == "ACC") & lines["charge_desc"].notna()]
    pairs = {(t, d) for t, d in zip(fees["tracking_id"], fees["charge_desc"]) if t in group_of}
    counts = {}
    for t, d in pairs:
        key = (group_of[t], d)
        counts[key] = counts.get(key, 0) + 1
    got = queries.fee_incidence_by_zone_group(spark, small).collect()
    assert {(r.zone_group, r.charge_desc): (r.packages_with_fee, r.packages) for r in got} == {
        k: (n, totals[k[0]]) for k, n in counts.items()}
    for r in got:
        exact = D(100 * r.packages_with_fee) / D(r.packages)
        assert abs(r.pct_of_packages - exact) <= D("0.05")
