"""Jobs and reports on tables without rows."""

import tempfile

import pytest

from freightlens.plans import queries
from freightlens.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="module")
def empty(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", [
    "shipments_by_month_write", "stream_package_totals", "stream_daily_volume", "stream_invoice_totals", "stream_load_monitor",
    "stream_line_quarantine", "line_quarantine", "carrier_claims", "profile_comparison", "transit_outliers_by_zone",
    "fee_incidence_by_zone_group", "package_attribute_conflicts", "cost_chargeback", "late_charge_accrual", "payment_application",
    "service_downgrade_savings", "spend_change_drivers"])
def test_no_rows_give_no_rows(spark, empty, name):
    assert getattr(queries, name)(spark, empty).collect() == []


def test_a_cube_over_nothing_has_its_grand_total(spark, empty):
    assert [tuple(r) for r in queries.spend_cube(spark, empty).collect()] == [("All",) * 4 + (0,) * 7]
