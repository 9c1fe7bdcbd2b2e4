"""Batch jobs with one entry point each: input locations in, outputs written.

Outputs go through ``OutputStore`` so each replaces its previous version
atomically; jobs that run several steps skip the steps already committed
for the same run id, so a rerun after a stop resumes where it left off.
"""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightlens import rules
from freightlens.operators import billed_reports as billed
from freightlens.operators import claims, fees, reports
from freightlens.operators.accounts import inactive_account_charges
from freightlens.operators.audits import AUDIT_SCHEMA, load_audit
from freightlens.operators.lines import (
    billable_lines,
    checked_lines,
    clean_charge_lines,
    counted_lines,
    dedupe_lines,
    duplicate_charge_lines,
    split_quarantine,
    valid_zone_lines,
)
from freightlens.operators.package_state import shipment_versions
from freightlens.operators.scenario import origin_switch_impact, scenario_from_history
from freightlens.operators.shipments import (
    as_billed_lines,
    audited_shipments,
    enrich_as_billed,
    shipments_from_valid_lines,
)
from freightlens.operators.packages import as_billed_packages, first_of, first_of_class, package_charges
from freightlens.plans.store import OutputStore, open_partitions
from freightlens.sources.carrier_files import read_carrier_files
from freightlens.sources.csv import publish_csv, read_csv, write_csv
from freightlens.sources.tables import (
    CHARGE_LINE_SCHEMA,
    read_charge_lines,
    read_table,
)


def validate_columns(df: DataFrame, schema) -> None:
    """Fail before any write when the input lacks a declared column or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = [f"{f.name} ({f.dataType.simpleString()})" for f in schema.fields
                if f.name not in have or have[f.name] != f.dataType]
    if problems:
        raise ValueError("input is missing or mistypes columns: " + ", ".join(problems))


def read_checked_lines(spark: SparkSession, path: str) -> DataFrame:
    """Charge lines read with their declared schema after checking the file's own schema."""
    validate_columns(spark.read.parquet(path), CHARGE_LINE_SCHEMA)
    return read_charge_lines(spark, path)


def shipments_job(spark: SparkSession, lines_path: str, output_root: str, run_id: str = "") -> DataFrame:
    """Raw charge lines to the validated shipment table, with the load audit as
    a side output of the same pass.  Returns the committed shipment table."""
    clean = clean_charge_lines(read_checked_lines(spark, lines_path))
    store = OutputStore(spark, output_root)
    ships, figures = audited_shipments(clean)
    store.write(ships, "shipments", run_id)
    # Spark drops the figures of a plan that it finds empty.
    audit = spark.createDataFrame([figures.get], AUDIT_SCHEMA) if figures.get else load_audit(clean)
    store.write(audit, "load_audit", run_id)
    return store.read("shipments")


def history_job(spark: SparkSession, lines_path: str, output_root: str, run_id: str = "") -> DataFrame:
    """Write all versions of the validated shipments.  Returns the committed history."""
    store = OutputStore(spark, output_root)
    valid = valid_zone_lines(clean_charge_lines(read_checked_lines(spark, lines_path)))
    store.write(shipment_versions(valid), "shipment_history", run_id)
    return store.read("shipment_history")


def scenario_job(spark: SparkSession, lines_path: str, accounts_path: str, output_root: str, run_id: str = "") -> DataFrame:
    """Write the warehouse-switch scenario judged by past packages.  Returns the committed table."""
    store = OutputStore(spark, output_root)
    valid = valid_zone_lines(clean_charge_lines(read_checked_lines(spark, lines_path)))
    ships = shipments_from_valid_lines(valid, {"account_number": first_of("account_number"),
                                               "service": first_of_class("charge_desc", rules.FREIGHT)})
    store.write(scenario_from_history(ships, read_table(spark, accounts_path, "shipper_accounts")), "origin_scenario", run_id)
    return store.read("origin_scenario")


def carrier_files_job(spark: SparkSession, files: str, output: str, compression: str = None) -> DataFrame:
    """The carrier's CSV invoice files to the validated shipment table as headed
    CSV, read back with its declared types.  ``compression`` is that of the output."""
    ships = shipments_from_valid_lines(valid_zone_lines(clean_charge_lines(read_carrier_files(spark, files))))
    write_csv(ships, output, compression)
    return read_csv(spark, output, ships.schema)


VALIDATED_REPORTS = ("invoice_kpis", "zone_summary", "accessorial_summary", "state_summary",
                     "daily_volume", "region_summary")


def _validated_report(name: str, ships: DataFrame, raw: DataFrame) -> DataFrame:
    if name == "accessorial_summary":
        return fees.accessorial_summary(raw)
    return getattr(reports, name)(ships)


def validated_reports_job(spark: SparkSession, lines_path: str, output_root: str,
                          run_id: str = "") -> DataFrame:
    """Read the written shipment table back and write the six reports (the fee
    report from the raw lines).  Returns the KPIs as metric/value rows."""
    store = OutputStore(spark, output_root)
    ships = store.read("shipments")
    raw = read_checked_lines(spark, lines_path)
    for name in VALIDATED_REPORTS:
        store.write(_validated_report(name, ships, raw), name, run_id)
    return reports.invoice_kpis_long(store.read("invoice_kpis"))


def reports_csv_job(ships: DataFrame, raw: DataFrame, folder: str) -> None:
    """Publish the six spend reports as one headed CSV file each, for spreadsheets and dashboards."""
    publish_csv({
        "invoice_kpis": reports.invoice_kpis_long(reports.invoice_kpis(ships)),
        "zone_summary": reports.zone_summary(ships),
        "accessorial_summary": fees.accessorial_summary(raw),
        "state_summary": reports.state_summary(ships),
        "weekly_volume": reports.daily_volume(ships),
        "region_summary": reports.region_summary(ships),
    }, folder)


REPORT_FILES = ("invoice_kpis", "zone_summary", "accessorial_summary", "state_summary", "weekly_volume",
                "region_summary")


AS_BILLED_VIEWS = ("v_billable", "v_shipment_flat", "v_shipment_enriched")


def register_as_billed_views(raw: DataFrame, enriched: DataFrame = None) -> None:
    """Publish the billable, flat and enriched as-billed relations as temp views.

    ``enriched`` may be a materialized copy of the enriched relation, so the
    several reports over the view read it instead of recomputing it.
    """
    billable = as_billed_lines(raw)
    flat = as_billed_packages(billable)
    billable.createOrReplaceTempView("v_billable")
    flat.createOrReplaceTempView("v_shipment_flat")
    (enrich_as_billed(flat) if enriched is None else enriched).createOrReplaceTempView("v_shipment_enriched")


def as_billed_reports_job(spark: SparkSession, lines_path: str, scenario_path: str,
                          output_root: str, run_id: str = "") -> DataFrame:
    """Publish the as-billed views, query them by name and write the six result
    sets.  Returns the KPI row."""
    raw = read_checked_lines(spark, lines_path)
    store = OutputStore(spark, output_root)
    # The relation feeds six reports: compute it once and publish the written copy.
    store.write(enrich_as_billed(as_billed_packages(as_billed_lines(raw))), "as_billed_shipments", run_id)
    register_as_billed_views(raw, store.read("as_billed_shipments"))
    enriched = spark.table("v_shipment_enriched")
    scenario = read_table(spark, scenario_path, "origin_scenario")
    outputs = {
        "zone_distribution": billed.zone_distribution(enriched),
        "accessorial_drivers": fees.accessorial_drivers(raw),
        "top_states": billed.top_states(enriched),
        "region_performance": billed.region_performance(enriched),
        "origin_switch_impact": origin_switch_impact(scenario),
        "high_cost_outliers": billed.high_cost_outliers(enriched),
    }
    for name, df in outputs.items():
        store.write(df, name, run_id)
    return billed.invoice_kpis_as_billed(enriched)


def quarantine_job(spark: SparkSession, lines_path: str, output_root: str, run_id: str = "") -> DataFrame:
    """Check all lines once and write them typed, failing lines with their reasons
    apart from clean ones: the table ``checked_lines`` has a partition for each.
    Returns the committed quarantine."""
    checked = checked_lines(read_checked_lines(spark, lines_path))
    store = OutputStore(spark, output_root)
    with open_partitions(spark, 2):
        store.write(checked, "checked_lines", run_id, partition_by=["failed"])
    return split_quarantine(store.read("checked_lines", checked.schema))[0]


#: What the audits behind the claims file read of a line.
CLAIM_COLUMNS = ("line_seq", "invoice_number", "account_number", "tracking_id", "charge_class", "charge_desc", "net_amount",
                 "txn_date", "delivery_date", "zone", "copies")


def claims_job(spark: SparkSession, lines_path: str, accounts_path: str, output_root: str, run_id: str = "") -> DataFrame:
    """Write the claims file for the carrier as headed CSV.

    All four audits read one table of typed billable lines, each with its number
    of copies and only the fields that they need.  Returns the file's rows.
    """
    store = OutputStore(spark, output_root)
    counted = counted_lines(billable_lines(read_checked_lines(spark, lines_path)))
    store.write(counted.select(*CLAIM_COLUMNS), "counted_lines", run_id)
    lines = store.read("counted_lines")
    delivered = lines.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    ships = package_charges(valid_zone_lines(delivered), {"service": first_of_class("charge_desc", rules.FREIGHT)},
                            attributes=("txn_date", "delivery_date"))
    found = claims.carrier_claims(
        duplicate_charge_lines(lines), claims.double_billed_fees(lines), claims.late_delivery_refunds(ships),
        inactive_account_charges(lines, read_table(spark, accounts_path, "shipper_accounts")))
    write_csv(found, f"{output_root}/claims")
    return read_csv(spark, f"{output_root}/claims", found.schema)


def dedupe_job(spark: SparkSession, lines_path: str, output_root: str, run_id: str = "") -> DataFrame:
    """Write the typed line table with re-sent copies removed."""
    raw = read_checked_lines(spark, lines_path)
    store = OutputStore(spark, output_root)
    store.write(clean_charge_lines(dedupe_lines(raw)), "deduplicated_lines", run_id)
    return store.read("deduplicated_lines")


REFRESH_OUTPUTS = ("shipments", "line_quarantine", "load_audit") + VALIDATED_REPORTS


def _open_run(store: OutputStore) -> str:
    """The newest run if it was stopped before its last output, else a new one."""
    runs = store.commits().where(F.col("name").isin(*REFRESH_OUTPUTS)).groupBy("run_id").agg(
        F.count_distinct("name").alias("done"), F.max("committed_at").alias("at"))
    last = runs.orderBy(F.col("at").desc()).first()
    return last["run_id"] if last and last["done"] < len(REFRESH_OUTPUTS) else uuid.uuid4().hex


def refresh_job(spark: SparkSession, lines_path: str, output_root: str, run_id: str = None) -> DataFrame:
    """The whole refresh: shipment table, quarantine, audit and six reports.

    Input columns are validated before any write.  Each output is committed
    on its own.  Without a ``run_id`` a run that was stopped is resumed at its
    first unfinished output, and after a finished one everything is computed
    again.  Returns (output, rows); rows are counted while they are written.
    """
    raw = read_checked_lines(spark, lines_path)
    clean = clean_charge_lines(raw)
    store = OutputStore(spark, output_root)
    run_id = run_id or _open_run(store)
    done = {r["name"] for r in store.commits().where(F.col("run_id") == run_id)
            .select("name").distinct().collect()}
    ships, written = None, {}
    for name in REFRESH_OUTPUTS:
        if name in done:
            continue
        if name == "shipments":
            df = shipments_from_valid_lines(valid_zone_lines(clean))
        elif name == "line_quarantine":
            df = split_quarantine(checked_lines(raw))[0]
        elif name == "load_audit":
            df = load_audit(clean)
        else:
            # Reports read the committed shipment table, not a recomputation.
            ships = store.read("shipments") if ships is None else ships
            df = _validated_report(name, ships, raw)
        written[name] = Observation()
        store.write(df.observe(written[name], F.count(F.lit(1)).alias("rows")), name, run_id)
    # Outputs of a stopped run are counted as read; so are empty ones, as Spark drops the figures of a plan that it finds empty.
    counts = [(name, written[name].get["rows"] if name in written and written[name].get else store.read(name).count())
              for name in REFRESH_OUTPUTS]
    return spark.createDataFrame(counts, "output string, rows bigint")


def shipments_by_month_job(spark: SparkSession, ships: DataFrame, table_path: str) -> None:
    """Write shipments partitioned by ship month, replacing only the months this
    run produces (dynamic partition overwrite); null months share one partition."""
    (ships.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ship_month").parquet(table_path))


def read_shipments_by_month(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """Read the month-partitioned shipment table back with the schema and column order of the shipments."""
    return spark.read.schema(schema).parquet(table_path).select(*schema.names)


def header_quarantine_job(spark: SparkSession, invoices: DataFrame, raw: DataFrame,
                          accounts: DataFrame, output_root: str, run_id: str = "") -> DataFrame:
    """Set failing invoice headers aside in a quarantine table."""
    from freightlens.operators.accounts import invoice_header_validation
    store = OutputStore(spark, output_root)
    store.write(invoice_header_validation(invoices, raw, accounts), "invoice_quarantine", run_id)
    return store.read("invoice_quarantine")
