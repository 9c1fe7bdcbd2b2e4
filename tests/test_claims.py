"""Claims, open balances, rate card and spend cube on invoices made up for the tests."""

import tempfile
from collections import defaultdict
from datetime import date
from decimal import Decimal as D
from itertools import product

from freightlens.operators import claims
from freightlens.operators.lines import clean_charge_lines, dedupe_lines, valid_zone_lines
from freightlens.operators.packages import first_of_class
from freightlens.operators.shipments import shipments_from_valid_lines, shipments_validated
from freightlens.plans import jobs
from freightlens.plans.store import OutputStore
from freightlens.sources.tables import load_tables
from tests.golden import golden_raw


def line(seq, package, kind, text, amount, shipped="2025-10-24", delivered="2025-10-27", zone="2", weight="1"):
    return (seq, package, kind, text, amount, shipped, delivered, zone, weight, "NJ", "07030")


def with_service(spark, rows):
    valid = valid_zone_lines(clean_charge_lines(golden_raw(spark, rows)))
    return shipments_from_valid_lines(valid, {"service": first_of_class("charge_desc", "FRT")})


def test_double_billed_fees(spark):
    rows = [line(1, "P", "ACC", "Peak fee", "3.00"), line(2, "P", "ACC", "PEAK FEE ", "5.00"),
            line(3, "P", "ACC", "peak fee", "-1.00"), line(4, "P", "ACC", "Area", "2.00"),
            line(5, "Q", "ACC", "Area", "3.00"), line(6, "Q", "ACC", "Area", "3.00"), line(7, "Q", "ACC", "Area", "-3.00"),
            line(8, "R", "ACC", "Area", "4.00"), line(8, "R", "ACC", "Area", "4.00"),
            line(9, None, "ACC", "Area", "4.00"), line(10, None, "ACC", "Area", "4.00")]
    lines = clean_charge_lines(dedupe_lines(golden_raw(spark, rows)))
    assert [tuple(r) for r in claims.double_billed_fees(lines).collect()] == [
        ("P", "Peak fee", 2, D("8.00"), D("-1.00"), D("2.00"))]


def test_late_delivery_refunds(spark):
    rows = [line(1, "over the weekend", "FRT", "Next Day Air", "9.00"),
            line(2, "a day late", "FRT", "Next Day Air", "9.00", delivered="2025-10-28"),
            line(3, "in time", "FRT", "2nd Day Air", "9.00", "2025-10-20", "2025-10-22"),
            line(4, "two weeks", "FRT", "3 Day Select", "9.00", "2025-10-18", "2025-11-01"),
            line(5, "not promised", "FRT", "Ground", "9.00", delivered="2025-11-28"),
            line(6, "before", "FRT", "Next Day Air", "9.00", delivered="2025-10-20"),
            line(7, "open", "FRT", "Next Day Air", "9.00", delivered=None)]
    found = claims.late_delivery_refunds(with_service(spark, rows)).collect()
    assert sorted((r.tracking_id, r.promised_days, r.working_days, r.freight_charge) for r in found) == [
        ("a day late", 1, 2, D("9.00")), ("two weeks", 3, 10, D("9.00"))]


def test_effective_rate_card(spark):
    rows = [line(i, f"P{i}", "FRT", "Ground", amount) for i, amount in enumerate(["5.00", "6.01"])]
    rows += [line(10 + i, f"Q{i}", "FRT", "Air", amount) for i, amount in enumerate(["-1.00", "-1.01", "8.00", "-3.00"])]
    rows += [line(20, "no weight", "FRT", "Air", "1.00", weight=None)]
    found = sorted(tuple(r) for r in claims.effective_rate_card(with_service(spark, rows)).collect())
    assert found == [("Air", 2, D("1.000"), 4, D("-3.00"), D("-1.01"), D("8.00")),
                     ("Ground", 2, D("1.000"), 2, D("5.00"), D("5.51"), D("6.01"))]


def test_spend_cube_equals_sums_over_packages(spark, tiny):
    for raw in (golden_raw(spark), load_tables(spark, tiny, "charge_lines")):
        ships = shipments_validated(raw)
        expected = defaultdict(lambda: [0, 0, D(0), D(0), D(0), D(0), D(0)])
        for r in ships.collect():
            values = (1, r.has_accessorial, r.freight_charge, r.fuel_surcharge, r.accessorial_total, r.total_charge,
                      r.billed_weight or D(0))
            for key in product(*[("All", r[x]) for x in claims.CUBE_DIMENSIONS]):
                expected[key] = [a + b for a, b in zip(expected[key], values)]
        found = claims.spend_cube(ships).collect()
        assert len(found) == len(expected)
        assert {tuple(r)[:4]: list(r)[4:] for r in found} == expected


def test_invoice_aging(spark):
    lines = clean_charge_lines(dedupe_lines(golden_raw(spark, [
        line(1, "P", "FRT", "Ground", "10.00"), line(1, "P", "FRT", "Ground", "10.00"),
        line(2, "P", "INF", "Note", "99.00"), line(3, "P", "ACC", "Area", "5.00", zone="204")])))
    headers = [("INV1", "A", date(2026, 1, 5), date(2026, 1, 31)), ("INV1", "B", date(2026, 1, 5), None),
               ("INV1", "C", date(2026, 2, 16), None), ("INV2", "D", date(2026, 1, 5), None)]
    invoices = spark.createDataFrame(headers, "invoice_number string, account_number string, invoice_date date, due_date date")
    payments = spark.createDataFrame([
        ("INV1", date(2026, 2, 1), D("8.00")), ("INV1", date(2026, 2, 15), D("-2.00")), ("INV1", None, D("1.00")),
        ("INV1", date(2026, 2, 16), D("9.00")), ("INV1", date(2026, 2, 1), None), ("inv1", date(2026, 2, 1), D("4.00"))],
        "invoice_number string, paid_on date, amount decimal(18,2)")
    found = claims.invoice_aging(invoices, lines, payments, date(2026, 2, 15)).orderBy("account_number").collect()
    assert [tuple(r) for r in found] == [
        ("INV1", "A", date(2026, 1, 31), D("15.00"), D("6.00"), D("9.00"), 15, "1-30"),
        ("INV1", "B", None, D("15.00"), D("6.00"), D("9.00"), None, None)]


def test_carrier_claims(spark):
    def rows(values, columns):
        return spark.createDataFrame(values, columns)

    resent = rows([("P", "FRT", D("4.00")), ("P", "ACC", D("1.00")), ("P", "INF", D("9.00")), (None, "FRT", D("2.00"))],
                  "tracking_id string, charge_class string, excess_amount decimal(18,2)")
    fees = rows([("P", D("3.00"))], "tracking_id string, excess decimal(18,2)")
    late = rows([("Q", D("0.00"))], "tracking_id string, freight_charge decimal(18,2)")
    inactive = rows([("P", D("5.00")), ("P", D("-6.00"))], "tracking_id string, net_amount decimal(18,2)")
    found = claims.carrier_claims(resent, fees, late, inactive).collect()
    assert {tuple(r) for r in found} == {("RESENT_LINE", "P", 2, D("5.00")), ("RESENT_LINE", None, 1, D("2.00")),
                                         ("DOUBLE_FEE", "P", 1, D("3.00"))}


def test_claims_job_moves_only_what_the_audits_read(spark):
    """Made-up lines: one is sent twice, and one of no billable class is left out."""
    root = tempfile.mkdtemp(prefix="freightlens-test-")
    raw = golden_raw(spark)
    raw.union(raw.where("line_seq = 2")).write.parquet(f"{root}/lines")
    spark.createDataFrame([("ACCT1", False)], "account_number string, active boolean").write.parquet(f"{root}/accounts")
    found = jobs.claims_job(spark, f"{root}/lines", f"{root}/accounts", root)
    assert {tuple(r) for r in found.where("tracking_id = 'A'").collect()} == {
        ("RESENT_LINE", "A", 1, D("5.00")), ("ACCOUNT", "A", 4, D("10.00"))}
    stored = OutputStore(spark, root).read("counted_lines")
    assert not {"receiver_city", "receiver_postal", "billed_weight"} & set(stored.columns)
    assert {r.charge_class for r in stored.select("charge_class").distinct().collect()} == {"FRT", "FSC", "ACC"}
