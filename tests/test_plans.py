"""Plan shape: one shuffle for the roll-up, pruned scans, no Python in plans."""

import pytest

from freightlens.operators.lines import clean_charge_lines, counted_lines, dedupe_lines, valid_zone_lines
from freightlens.operators.package_state import package_states
from freightlens.operators.packages import first_line_attributes, package_charges
from freightlens.operators.shipments import shipments_as_billed, shipments_validated
from freightlens.plans import queries
from freightlens.sources.tables import load_tables
from freightlens.streaming.jobs import invoice_totals_stream


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_has_one_shuffle(spark, tiny):
    plan = plan_text(shipments_validated(load_tables(spark, tiny, "charge_lines")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = plan_text(queries.zone_summary(spark, tiny))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans and all("invoice_number" not in s and "loaded_at" not in s for s in scans)


def test_result_does_not_depend_on_partitioning(spark, tiny):
    raw = load_tables(spark, tiny, "charge_lines")
    a = sorted(map(tuple, shipments_validated(raw).collect()), key=repr)
    b = sorted(map(tuple, shipments_validated(raw.repartition(7, "line_seq")).collect()), key=repr)
    assert a == b


def test_invariants(spark, small):
    from pyspark.sql import functions as F
    ships = shipments_validated(load_tables(spark, small, "charge_lines"))
    assert ships.count() == ships.select("tracking_id").distinct().count()
    bad = ships.where(F.col("freight_charge") + F.col("fuel_surcharge") + F.col("accessorial_total") != F.col("total_charge"))
    assert bad.count() == 0
    kpi = queries.invoice_kpis(spark, small).collect()[0]
    by_zone = queries.zone_summary(spark, small).agg(F.sum("total_cost")).collect()[0][0]
    assert by_zone == kpi.total_invoice


def before_shuffle(df):
    """What a plan does with the lines it reads before it moves them."""
    return plan_text(df).rsplit("Exchange", 1)[1]


@pytest.mark.parametrize("find", [dedupe_lines, counted_lines])
def test_copies_are_looked_for_after_the_shuffle(spark, tiny, find):
    assert "Aggregate" not in before_shuffle(find(load_tables(spark, tiny, "charge_lines")))


@pytest.mark.parametrize("roll_up", [package_charges, first_line_attributes])
def test_lines_are_not_sorted_before_the_shuffle(spark, tiny, roll_up):
    valid = valid_zone_lines(clean_charge_lines(load_tables(spark, tiny, "charge_lines")))
    assert "Sort" not in before_shuffle(roll_up(valid))


def test_as_billed_lines_are_not_sorted_before_the_shuffle(spark, tiny):
    assert "Sort" not in before_shuffle(shipments_as_billed(load_tables(spark, tiny, "charge_lines")))


def test_package_states_are_not_sorted_before_the_shuffle(spark, tiny):
    valid = valid_zone_lines(clean_charge_lines(load_tables(spark, tiny, "charge_lines")))
    assert "Sort" not in before_shuffle(package_states(valid, "loaded_at"))


def test_invoice_totals_move_money_as_numbers(spark, tiny):
    """The class and amount of a line are not sent as texts to where copies are looked for."""
    totals = invoice_totals_stream(load_tables(spark, tiny, "charge_lines"))
    assert "regexp_extract(" in before_shuffle(totals)


def test_accrual_reads_the_lines_once(spark, tiny):
    assert "FileScan" not in plan_text(queries.late_charge_accrual(spark, tiny))


def test_lines_of_one_number_are_copies_only_if_equal(spark, tiny):
    raw = load_tables(spark, tiny, "charge_lines").limit(1)
    one = raw.selectExpr("* except (zone, weight_uom)", "'2' as zone", "cast(null as string) as weight_uom")
    other = raw.selectExpr("* except (zone, weight_uom)", "cast(null as string) as zone", "'2' as weight_uom")
    lines = one.union(one).union(other)
    assert sorted(map(str, dedupe_lines(lines).collect())) == sorted(map(str, lines.distinct().collect()))
    assert sorted(r.copies for r in counted_lines(lines).collect()) == [1, 2]
