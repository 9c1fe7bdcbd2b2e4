"""Runnable queries over a folder of billing tables.

Each function takes a SparkSession and the folder holding ``charge_lines``,
``invoices``, ``origin_scenario`` and ``shipper_accounts`` (one Parquet table
each) and returns the result as a DataFrame.  Jobs that write outputs or keep
streaming state write under the session's checkpoint folder.
"""

import hashlib

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import accounts as acct
from freightlens.operators import audits, claims, drivers, ledger, reports, zones
from freightlens.operators import lines as ln
from freightlens.operators import packages as pk
from freightlens.operators import shipments as sh
from freightlens.plans import incremental, jobs
from freightlens.plans.store import OutputStore
from freightlens.session import work_location
from freightlens.sources.tables import load_tables, read_table, table_path
from freightlens.streaming import jobs as streams


def _raw(spark, d):
    return load_tables(spark, d, "charge_lines")


def _clean(spark, d):
    return ln.clean_charge_lines(_raw(spark, d))


def _valid(spark, d):
    return ln.valid_zone_lines(_clean(spark, d))


def _ships(spark, d):
    return sh.shipments_validated(_raw(spark, d))


def _billed(spark, d):
    return sh.shipments_as_billed(_raw(spark, d))


def _deduplicated(spark, d):
    return ln.clean_charge_lines(ln.dedupe_lines(_raw(spark, d)))


def _ships_with_service(spark, d):
    return sh.shipments_from_valid_lines(_valid(spark, d), {"service": pk.first_of_class("charge_desc", "FRT")})


def _work(spark, name, d):
    tag = hashlib.sha1(d.rstrip("/").encode()).hexdigest()[:12]
    return work_location(spark, f"{name}/{tag}")


def _written(df, name, d):
    """``df`` as read from its own table, for a query that reads it more than once."""
    store = OutputStore(df.sparkSession, _work(df.sparkSession, "tables", d))
    store.write(df, name)
    return store.read(name)


# --- lines ---------------------------------------------------------------------

def read_charge_lines(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d)


def clean_charge_lines(spark: SparkSession, d: str) -> DataFrame:
    return _clean(spark, d)


def billable_lines(spark: SparkSession, d: str) -> DataFrame:
    return ln.billable_lines(read_table(spark, table_path(d, "charge_lines"), "charge_lines"))


def valid_zone_lines(spark: SparkSession, d: str) -> DataFrame:
    return _valid(spark, d)


def dedupe_charge_lines(spark: SparkSession, d: str) -> DataFrame:
    return jobs.dedupe_job(spark, table_path(d, "charge_lines"), _work(spark, "dedupe", d))


def duplicate_charge_lines(spark: SparkSession, d: str) -> DataFrame:
    return ln.duplicate_charge_lines(ln.counted_lines(read_table(spark, table_path(d, "charge_lines"), "charge_lines")))


def line_quarantine(spark: SparkSession, d: str) -> DataFrame:
    return jobs.quarantine_job(spark, table_path(d, "charge_lines"), _work(spark, "quarantine", d))


# --- packages --------------------------------------------------------------------

def package_charges(spark: SparkSession, d: str) -> DataFrame:
    return pk.package_charges(_valid(spark, d))


def first_line_attributes(spark: SparkSession, d: str) -> DataFrame:
    return pk.first_line_attributes(_valid(spark, d))


def min_attributes(spark: SparkSession, d: str) -> DataFrame:
    billable = ln.billable_lines(ln.clean_charge_lines(_raw(spark, d), cut_postal=False))
    return pk.min_attributes(billable)


def class_totals(spark: SparkSession, d: str) -> DataFrame:
    return pk.class_totals(_valid(spark, d))


def pivot_charges(spark: SparkSession, d: str) -> DataFrame:
    return pk.pivot_charges(sh.as_billed_lines(_raw(spark, d)))


def primary_accessorial(spark: SparkSession, d: str) -> DataFrame:
    return pk.primary_accessorial(_valid(spark, d))


# --- shipment tables ---------------------------------------------------------------

def shipments_validated(spark: SparkSession, d: str) -> DataFrame:
    return jobs.shipments_job(spark, table_path(d, "charge_lines"), _work(spark, "shipments", d))


def shipments_as_billed(spark: SparkSession, d: str) -> DataFrame:
    jobs.register_as_billed_views(_raw(spark, d))
    return spark.table("v_shipment_enriched")


def shipments_as_of(spark: SparkSession, d: str, cutoff: datetime = None) -> DataFrame:
    """Shipments as they stood at ``cutoff``, by default the median load time of the lines."""
    raw = _raw(spark, d)
    cutoff = (raw.agg(F.percentile_approx("loaded_at", 0.5, 10_000)).scalar() if cutoff is None
              else F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz"))
    return sh.shipments_validated(raw.where(F.col("loaded_at") <= cutoff))


def shipment_history(spark: SparkSession, d: str) -> DataFrame:
    """Write every version of each shipment with the time it was valid, and return them."""
    return jobs.history_job(spark, table_path(d, "charge_lines"), _work(spark, "shipment_history", d))


def shipments_by_month_write(spark: SparkSession, d: str) -> DataFrame:
    path = _work(spark, "shipments_by_month", d)
    ships = _ships(spark, d)
    jobs.shipments_by_month_job(spark, ships, path)
    return jobs.read_shipments_by_month(spark, path, ships.schema)


def shipments_incremental_merge(spark: SparkSession, d: str) -> DataFrame:
    return incremental.incremental_merge(spark, _raw(spark, d), _work(spark, "incremental", d))


def invoice_refresh_end_to_end(spark: SparkSession, d: str) -> DataFrame:
    return jobs.refresh_job(spark, table_path(d, "charge_lines"), _work(spark, "refresh", d))


def spend_reports_validated(spark: SparkSession, d: str) -> DataFrame:
    path = table_path(d, "charge_lines")
    root = _work(spark, "reports_validated", d)
    jobs.shipments_job(spark, path, root)
    return jobs.validated_reports_job(spark, path, root)


def spend_reports_as_billed(spark: SparkSession, d: str) -> DataFrame:
    return jobs.as_billed_reports_job(spark, table_path(d, "charge_lines"), table_path(d, "origin_scenario"),
                                      _work(spark, "reports_as_billed", d))


# --- validated reports ------------------------------------------------------------------

def load_audit(spark: SparkSession, d: str) -> DataFrame:
    return audits.load_audit(_clean(spark, d))


def invoice_kpis(spark: SparkSession, d: str) -> DataFrame:
    return reports.invoice_kpis(_ships(spark, d))


def invoice_kpis_long(spark: SparkSession, d: str) -> DataFrame:
    return reports.invoice_kpis_long(reports.invoice_kpis(_ships(spark, d)))


def zone_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.zone_summary(_ships(spark, d))


def state_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.state_summary(_ships(spark, d))


def daily_volume(spark: SparkSession, d: str) -> DataFrame:
    return reports.daily_volume(_ships(spark, d))


def weekly_volume(spark: SparkSession, d: str) -> DataFrame:
    return reports.weekly_volume(_ships(spark, d))


def monthly_spend(spark: SparkSession, d: str) -> DataFrame:
    return reports.monthly_spend(_ships(spark, d))


def region_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.region_summary(_ships(spark, d))


def region_counts(spark: SparkSession, d: str) -> DataFrame:
    return reports.region_counts(_ships(spark, d))


def weight_tier_counts(spark: SparkSession, d: str) -> DataFrame:
    return reports.weight_tier_counts(_ships(spark, d))


def zone_group_counts(spark: SparkSession, d: str) -> DataFrame:
    return reports.zone_group_counts(_ships(spark, d))


def cost_per_lb_by_tier(spark: SparkSession, d: str) -> DataFrame:
    return reports.cost_per_lb_by_tier(_ships(spark, d))


def transit_by_zone_group(spark: SparkSession, d: str) -> DataFrame:
    return reports.transit_by_zone_group(_ships(spark, d))


def fee_incidence_by_zone_group(spark: SparkSession, d: str) -> DataFrame:
    return zones.fee_incidence_by_zone_group(sh.shipments_from_valid_lines(_valid(spark, d), {"fees": zones.fee_names()}))


def transit_outliers_by_zone(spark: SparkSession, d: str) -> DataFrame:
    return zones.transit_outliers_by_zone(_written(_ships(spark, d).select(*zones.OUTLIER_COLUMNS), "timed_packages", d))


def postal_prefix_spend(spark: SparkSession, d: str) -> DataFrame:
    return reports.postal_prefix_spend(_ships(spark, d))


def fuel_rate_by_week(spark: SparkSession, d: str) -> DataFrame:
    return reports.fuel_rate_by_week(_ships(spark, d))


def undelivered_packages(spark: SparkSession, d: str) -> DataFrame:
    """Open packages as of the day of the latest invoice load."""
    raw = _raw(spark, d)
    as_of = raw.agg(F.max("loaded_at").cast("date")).scalar()
    return reports.undelivered_packages(sh.shipments_validated(raw), as_of)


def approx_cost_quantiles_by_zone(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_cost_quantiles_by_zone(_ships(spark, d))


def account_kpis(spark: SparkSession, d: str) -> DataFrame:
    ships = sh.shipments_from_valid_lines(_valid(spark, d), {"account_number": pk.first_of("account_number")})
    return reports.account_kpis(ships)


def service_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.service_summary(_ships_with_service(spark, d))


# --- as-billed reports ---------------------------------------------------------------------


def profile_comparison(spark: SparkSession, d: str) -> DataFrame:
    return audits.profile_comparison(sh.as_billed_lines(_raw(spark, d)))


# --- fee and line reports ---------------------------------------------------------------------


# --- audits -------------------------------------------------------------------------------------

def special_zone_exclusions(spark: SparkSession, d: str) -> DataFrame:
    return audits.special_zone_exclusions(_clean(spark, d))


def package_attribute_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return audits.package_attribute_conflicts(_clean(spark, d))


def invoice_reloads(spark: SparkSession, d: str) -> DataFrame:
    return audits.invoice_reloads(_raw(spark, d))


def package_restatements(spark: SparkSession, d: str) -> DataFrame:
    return audits.package_restatements(_valid(spark, d))


# --- accounts, invoices and scenario ---------------------------------------------------------------

def account_spend(spark: SparkSession, d: str) -> DataFrame:
    return acct.account_spend(_valid(spark, d), load_tables(spark, d, "shipper_accounts"))


def origin_warehouse_spend(spark: SparkSession, d: str) -> DataFrame:
    return acct.origin_warehouse_spend(_valid(spark, d), load_tables(spark, d, "shipper_accounts"))


def inactive_account_charges(spark: SparkSession, d: str) -> DataFrame:
    return acct.inactive_account_charges(_clean(spark, d), load_tables(spark, d, "shipper_accounts"))


def invoice_spend(spark: SparkSession, d: str) -> DataFrame:
    return acct.invoice_spend(_raw(spark, d), load_tables(spark, d, "invoices"))


def late_adjustments(spark: SparkSession, d: str) -> DataFrame:
    return acct.late_adjustments(_raw(spark, d), load_tables(spark, d, "invoices"))


def invoice_header_validation(spark: SparkSession, d: str) -> DataFrame:
    raw, invoices, accounts = load_tables(spark, d, "charge_lines", "invoices", "shipper_accounts")
    return jobs.header_quarantine_job(spark, invoices, raw, accounts, _work(spark, "invoice_quarantine", d))


def origin_scenario_from_history(spark: SparkSession, d: str) -> DataFrame:
    """Write the warehouse-switch scenario as past packages suggest it, and return it."""
    return jobs.scenario_job(spark, table_path(d, "charge_lines"), table_path(d, "shipper_accounts"),
                             _work(spark, "scenario_from_history", d))


# --- claims, balances and rates ---------------------------------------------------------------------------

def double_billed_fees(spark: SparkSession, d: str) -> DataFrame:
    return claims.double_billed_fees(_deduplicated(spark, d))


def late_delivery_refunds(spark: SparkSession, d: str) -> DataFrame:
    return claims.late_delivery_refunds(_ships_with_service(spark, d))


def carrier_claims(spark: SparkSession, d: str) -> DataFrame:
    """Write the claims file for the carrier as headed CSV and return its rows."""
    return jobs.claims_job(spark, table_path(d, "charge_lines"), table_path(d, "shipper_accounts"),
                           _work(spark, "carrier_claims", d))


def effective_rate_card(spark: SparkSession, d: str) -> DataFrame:
    return claims.effective_rate_card(_ships_with_service(spark, d))


def spend_cube(spark: SparkSession, d: str) -> DataFrame:
    return claims.spend_cube(_ships(spark, d))


def invoice_aging(spark: SparkSession, d: str, as_of: date = date(2026, 2, 15)) -> DataFrame:
    """Open invoice balances on ``as_of``."""
    invoices, payments = load_tables(spark, d, "invoices", "invoice_payments")
    return claims.invoice_aging(invoices, _deduplicated(spark, d), payments, as_of)


# --- postings and causes of spend ---------------------------------------------------------------------------

def cost_chargeback(spark: SparkSession, d: str) -> DataFrame:
    return ledger.cost_chargeback(_deduplicated(spark, d))


def late_charge_accrual(spark: SparkSession, d: str, as_of: date = date(2026, 1, 4)) -> DataFrame:
    """Expected late charges at the end of the week that ends on ``as_of``."""
    return ledger.late_charge_accrual(_deduplicated(spark, d), as_of)


def payment_application(spark: SparkSession, d: str) -> DataFrame:
    payments, invoices = load_tables(spark, d, "invoice_payments", "invoices")
    return ledger.payment_application(payments, invoices, _deduplicated(spark, d))


def service_downgrade_savings(spark: SparkSession, d: str) -> DataFrame:
    ships = _ships_with_service(spark, d).select(*drivers.DOWNGRADE_COLUMNS)
    return drivers.service_downgrade_savings(_written(ships, "packages_by_service", d))


def spend_change_drivers(spark: SparkSession, d: str) -> DataFrame:
    return drivers.spend_change_drivers(_ships_with_service(spark, d))


# --- streaming ------------------------------------------------------------------------------------------

def stream_package_totals(spark: SparkSession, d: str) -> DataFrame:
    return streams.stream_package_totals(spark, table_path(d, "charge_lines"), _work(spark, "stream_package_totals", d))


def stream_daily_volume(spark: SparkSession, d: str) -> DataFrame:
    return streams.stream_daily_volume(spark, table_path(d, "charge_lines"), _work(spark, "stream_daily_volume", d))


def stream_invoice_totals(spark: SparkSession, d: str) -> DataFrame:
    return streams.stream_invoice_totals(spark, table_path(d, "charge_lines"), _work(spark, "stream_invoice_totals", d))


def stream_line_quarantine(spark: SparkSession, d: str) -> DataFrame:
    return streams.stream_line_quarantine(spark, table_path(d, "charge_lines"), _work(spark, "stream_line_quarantine", d))


def stream_load_monitor(spark: SparkSession, d: str) -> DataFrame:
    return streams.stream_load_monitor(spark, table_path(d, "charge_lines"), _work(spark, "stream_load_monitor", d))
