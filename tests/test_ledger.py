"""Chargeback, accrual and payments on invoices made up for the tests, and their laws on whole tables."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal as D
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from freightlens.operators import ledger
from freightlens.operators.lines import clean_charge_lines, dedupe_lines
from freightlens.plans import queries
from tests.golden import golden_raw


def line(seq, package, kind, text, amount):
    return (seq, package, kind, text, amount, "2025-10-24", "2025-10-27", "204", "1", "NJ", "07030")


def typed(spark, rows):
    return clean_charge_lines(dedupe_lines(golden_raw(spark, rows)))


def test_chargeback_splits_whole_cents(spark):
    rows = [line(1, "P", "FRT", "Ground", "10.00"), line(1, "P", "FRT", "Ground", "10.00"), line(2, "P", "INF", " PO 2", "0"),
            line(3, "P", "INF", "PO 1 ", "5"), line(4, "P", "INF", "PO 1", "0"), line(5, "P", "INF", "po 1", "0"),
            line(6, "Q", "FRT", "Ground", "-0.02"), line(7, "Q", "INF", "PO 1", "0"), line(8, "Q", "INF", "PO 2", "0"),
            line(9, "Q", "INF", "po 1", "0"), line(10, "R", "ACC", "Area", "3.00"), line(11, "R", "INF", "  ", "0"),
            line(12, None, "FSC", "Fuel", "0.50"), line(13, None, "INF", "PO 9", "0"), line(14, "S", "INF", "PO 9", "0")]
    assert {tuple(r) for r in ledger.cost_chargeback(typed(spark, rows)).collect()} == {
        ("PO 1", 2, D("3.34")), ("PO 2", 2, D("3.32")), ("po 1", 2, D("3.32")), (None, 1, D("3.50"))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chargeback_loses_no_cent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    billed = queries._deduplicated(spark, tables).where(F.col("charge_class").isin("FRT", "FSC", "ACC"))
    total = queries.cost_chargeback(spark, tables).agg(F.sum("amount")).first()[0]
    assert total == billed.agg(F.sum("net_amount")).first()[0]


def expected_accruals(lines, as_of):
    """The growth of every age taken from whole cumulative tables."""
    monday = lambda day: day - timedelta(days=day.weekday())
    amounts, weeks = defaultdict(D), set()
    for r in lines:
        if r.txn_date is None or r.txn_date.date() > as_of or r.loaded_at.date() > as_of:
            continue
        week = monday(r.txn_date.date())
        amounts[r.charge_class, week, max(0, (monday(r.loaded_at.date()) - week).days // 7)] += r.net_amount
        weeks.add((r.charge_class, week))
    age = {w: (monday(as_of) - w[1]).days // 7 for w in weeks}
    upto = lambda w, k: sum((amounts.get((*w, lag), D(0)) for lag in range(k + 1)), D(0))
    found = {}
    for w in weeks:
        growth = Fraction(1)
        for k in range(age[w], max(age.values())):
            older = [x for x in weeks if x[0] == w[0] and age[x] > k]
            before = sum(upto(x, k) for x in older)
            growth *= Fraction(sum(upto(x, k + 1) for x in older)) / Fraction(before) if before else 1
        cents = Fraction(upto(w, age[w])) * (growth - 1) * 100
        found[w] = (upto(w, age[w]), (D(cents.numerator) / cents.denominator).quantize(D(1), ROUND_HALF_UP) / 100)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accrual_equals_cumulative_tables(spark, data_root, folder):
    tables, as_of = f"{data_root}/{folder}", date(2026, 1, 4)
    lines = queries._deduplicated(spark, tables).where(F.col("charge_class").isin("FRT", "FSC", "ACC")).select(
        "charge_class", "txn_date", "loaded_at", "net_amount").collect()
    found = {(r.charge_class, r.ship_week): (r.billed, r.accrual) for r in queries.late_charge_accrual(spark, tables).collect()}
    assert found == expected_accruals(lines, as_of)
    assert any(accrual for _, accrual in found.values())


def test_payments_find_their_invoice(spark):
    invoices = spark.createDataFrame([("INV1",), ("AB",), ("ab",), ("Ab ",), ("X",)], "invoice_number string")
    day = date(2026, 1, 5)
    payments = spark.createDataFrame([
        (1, "INV1", None, D("1.00")), (2, " inv1", day, D("4.00")), (3, "INV1", day, D("-2.00")), (4, "INV1", date(2026, 1, 1), None),
        (5, "AB", day, D("3.00")), (6, "aB", day, D("3.00")), (7, None, day, D("3.00")), (8, "x ", None, D("3.00"))],
        "payment_id long, invoice_number string, paid_on date, amount decimal(18,2)")
    lines = typed(spark, [line(1, "P", "FRT", "Ground", "10.00"), line(2, "P", "INF", "Note", "9.00")])
    found = ledger.payment_application(payments, invoices, lines).orderBy("payment_id").collect()
    assert [(r.payment_id, r.invoice_number, r.match, r.balance_after) for r in found] == [
        (1, "INV1", "EXACT", D("7.00")), (2, "INV1", "CORRECTED", D("6.00")), (3, "INV1", "EXACT", D("8.00")),
        (4, "INV1", "EXACT", D("10.00")), (5, "AB", "EXACT", D("-3.00")), (6, None, "NONE", None), (7, None, "NONE", None),
        (8, "X", "CORRECTED", D("-3.00"))]
