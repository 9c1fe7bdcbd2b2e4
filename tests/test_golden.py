"""The golden invoice gives the hand-derived shipments and reports."""

import datetime
from decimal import Decimal as D

from freightlens.operators import  reports
from freightlens.operators.audits import load_audit
from freightlens.operators.lines import clean_charge_lines
from freightlens.operators.shipments import shipments_as_billed, shipments_validated
from tests.golden import golden_raw


def by_id(df):
    return {r["tracking_id"]: r for r in df.collect()}


def test_validated_shipments(spark):
    s = by_id(shipments_validated(golden_raw(spark)))
    assert sorted(s) == ["A", "B", "D", "E", "F"]
    a = s["A"]
    assert (a.freight_charge, a.fuel_surcharge, a.accessorial_total, a.total_charge) == (D("5.00"), D("1.00"), D("4.00"), D("10.00"))
    assert a.primary_accessorial == "Residential"  # wins the tie on the earlier line
    assert (a.weight_tier, a.zone_group, a.cost_per_lb, a.fuel_rate_pct) == ("Under 1 lb", "Near (Z1–3)", D("10.0000"), D("0.2000"))
    assert (a.has_accessorial, a.transit_days, a.ship_month, a.ship_week, a.region) == (1, 2, "2025-10", 43, "Northeast")
    assert a.receiver_postal == "07030"
    b = s["B"]
    assert b.txn_date == datetime.datetime(2025, 10, 23)  # first line, not the minimum
    assert (b.total_charge, b.primary_accessorial, b.weight_tier, b.zone_group) == (D("6.00"), "None", "1–5 lbs", "Mid (Z4–6)")
    assert (b.cost_per_lb, b.fuel_rate_pct, b.transit_days, b.region) == (D("1.2000"), D("0.0000"), None, "Other")
    d = s["D"]
    assert (d.total_charge, d.weight_tier, d.cost_per_lb, d.fuel_rate_pct, d.ship_week, d.region) == (
        D("0.50"), "Under 1 lb", None, None, 1, "South")
    e = s["E"]
    assert (e.freight_charge, e.accessorial_total, e.total_charge, e.primary_accessorial) == (D("0.00"), D("-1.50"), D("-1.50"), "Residential")
    assert (e.weight_tier, e.has_accessorial, e.transit_days, e.ship_month, e.region) == (None, 0, None, None, "Other")
    f = s["F"]
    assert (f.total_charge, f.weight_tier, f.cost_per_lb, f.transit_days, f.ship_week, f.region) == (
        D("30.00"), None, D("0.0997"), 4, 48, "Midwest")


def test_as_billed_shipments(spark):
    s = by_id(shipments_as_billed(golden_raw(spark)))
    assert sorted(s) == ["A", "B", "C", "D", "E", "F"]
    expect = {
        "A": (D("5.00"), D("1.00"), D("4.00"), D("10.00"), "Residential", "1–5 lbs", "Near (Z1–3)", D("10.0000"), D("20.0"), D("40.0"), 1, "Northeast"),
        "B": (D("6.00"), D("0.00"), D("0.00"), D("6.00"), "None", "5–20 lbs", "Mid (Z4–6)", D("1.2000"), D("0.0"), D("0.0"), 0, "West"),
        "C": (D("40.00"), D("0.00"), D("10.00"), D("50.00"), "Area", "20+ lbs", "Far (Z7–8)", D("2.5000"), D("0.0"), D("20.0"), 1, "West"),
        "D": (D("0.00"), D("0.50"), D("0.00"), D("0.50"), "None", "Under 1 lb", "Far (Z7–8)", None, None, D("0.0"), 0, "South"),
        "E": (D("0.00"), D("0.00"), D("-1.50"), D("-1.50"), "Residential", "20+ lbs", "Far (Z7–8)", None, None, D("100.0"), 0, "West"),
        # F's only fee line has no name, so its primary fee is null (not the no-fee label).
        "F": (D("30.00"), D("0.00"), D("3.00"), D("33.00"), None, "20+ lbs", "Mid (Z4–6)", D("0.1096"), D("0.0"), D("9.1"), 1, "Midwest"),
    }
    for tid, exp in expect.items():
        r = s[tid]
        got = (r.freight_charge, r.fuel_surcharge, r.accessorial_total, r.total_charge, r.primary_accessorial,
               r.weight_tier, r.zone_group, r.cost_per_lb, r.fuel_pct, r.acc_pct, r.has_accessorial, r.region)
        assert got == exp, tid
    assert s["A"].zip == "07030-1234"
    assert s["B"].ship_date == datetime.datetime(2025, 10, 22)


def test_load_audit(spark):
    row = load_audit(clean_charge_lines(golden_raw(spark))).collect()[0]
    assert tuple(row) == (15, 7, 13, 2, 5, D("41.00"), D("1.50"), D("2.50"), D("45.00"))


def test_invoice_kpis(spark):
    row = reports.invoice_kpis(shipments_validated(golden_raw(spark))).collect()[0]
    assert tuple(row) == (5, D("41.00"), D("1.50"), D("2.50"), D("45.00"), D("9.0000"), D("76.75"),
                          D("20.0"), D("3.7"), D("2.7"), "2025-10-22", "2025-12-29")


def test_invoice_kpis_long(spark):
    rows = reports.invoice_kpis_long(reports.invoice_kpis(shipments_validated(golden_raw(spark)))).collect()
    got = {r.metric: r.value for r in rows}
    assert got["total_packages"] == "5" and got["avg_cost_per_pkg"] == "9.0000"
    assert got["pct_with_accessorial"] == "20.0" and got["date_max"] == "2025-12-29"
    assert len(rows) == 12


def test_empty_input(spark):
    raw = golden_raw(spark, rows=[])
    assert shipments_validated(raw).count() == 0
    row = load_audit(clean_charge_lines(raw)).collect()[0]
    assert row.lines_loaded == 0 and row.total_invoice == D("0.00")
