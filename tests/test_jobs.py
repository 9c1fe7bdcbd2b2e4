"""Jobs that write outputs: round trips, atomic versions, resume and merges."""

import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from freightlens.operators.shipments import shipments_validated
from freightlens.plans import incremental, jobs
from freightlens.plans.store import OutputStore
from freightlens.sources.tables import load_tables, table_path
from freightlens.streaming import jobs as streams
from tests.golden import GOLDEN, LOADED, golden_raw


def fresh():
    return tempfile.mkdtemp(prefix="freightlens-test-")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_store_replaces_atomically(spark):
    store = OutputStore(spark, fresh())
    store.write(spark.range(3), "t")
    first = store.latest_path("t")
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5 and store.latest_path("t") != first


def test_refresh_resumes_without_rewriting(spark, tiny):
    root = fresh()
    out = jobs.refresh_job(spark, table_path(tiny, "charge_lines"), root, run_id="r1")
    counts = {r.output: r.rows for r in out.collect()}
    store = OutputStore(spark, root)
    commits = store.commits().count()
    again = {r.output: r.rows for r in jobs.refresh_job(spark, table_path(tiny, "charge_lines"), root, "r1").collect()}
    assert again == counts and store.commits().count() == commits
    assert counts["shipments"] == shipments_validated(load_tables(spark, tiny, "charge_lines")).count()


def test_refresh_validates_input_before_writing(spark, tiny):
    bad = fresh() + "/bad.parquet"
    load_tables(spark, tiny, "charge_lines").drop("zone").write.parquet(bad)
    root = fresh()
    try:
        jobs.refresh_job(spark, bad, root, run_id="r1")
        raise AssertionError("expected a schema error")
    except ValueError as e:
        assert "zone" in str(e)
    assert OutputStore(spark, root).commits().count() == 0


def test_incremental_merge_equals_batch(spark, tiny):
    raw = load_tables(spark, tiny, "charge_lines")
    root = fresh()
    merged = incremental.incremental_merge(spark, raw, root, batches=3)
    assert rows(merged) == rows(shipments_validated(raw))
    store = OutputStore(spark, root)
    before = store.commits().count()
    again = incremental.incremental_merge(spark, raw, root, batches=3)
    assert store.commits().count() == before
    assert rows(again) == rows(merged)


def test_by_month_write_replaces_only_its_months(spark, tiny):
    raw = load_tables(spark, tiny, "charge_lines")
    ships = shipments_validated(raw)
    path = fresh() + "/by_month"
    jobs.shipments_by_month_job(spark, ships, path)
    assert rows(jobs.read_shipments_by_month(spark, path, ships.schema)) == rows(ships)
    october = ships.where(F.col("ship_month") == "2025-10").withColumn("total_charge", F.lit(D("1.00")).cast("decimal(18,2)"))
    jobs.shipments_by_month_job(spark, october, path)
    after = jobs.read_shipments_by_month(spark, path, ships.schema)
    assert rows(after.where(F.col("ship_month") != "2025-10")) == rows(ships.where(F.col("ship_month") != "2025-10"))
    assert after.where(F.col("ship_month") == "2025-10").agg(F.max("total_charge")).collect()[0][0] == D("1.00")


def test_dedupe_keeps_one_row_per_line(spark, tiny):
    out = jobs.dedupe_job(spark, table_path(tiny, "charge_lines"), fresh())
    raw = load_tables(spark, tiny, "charge_lines")
    assert out.count() == raw.select("line_seq").distinct().count() == out.select("line_seq").distinct().count()


def test_stream_package_totals_restart_does_not_double_count(spark, tiny):
    work = fresh()
    first = streams.stream_package_totals(spark, table_path(tiny, "charge_lines"), work)
    again = streams.stream_package_totals(spark, table_path(tiny, "charge_lines"), work)
    assert rows(first) == rows(again)
    raw = load_tables(spark, tiny, "charge_lines")
    batch = shipments_validated(raw).select("tracking_id", "total_charge")
    assert rows(first.select("tracking_id", "total")) == rows(batch)


def test_stream_invoice_totals_counts_each_line_once(spark, tiny):
    out = streams.stream_invoice_totals(spark, table_path(tiny, "charge_lines"), fresh())
    raw = load_tables(spark, tiny, "charge_lines")
    expected = raw.groupBy("invoice_number").agg(F.count_distinct("line_seq").alias("n"))
    assert rows(out.select("invoice_number", "lines")) == rows(expected)


def test_stream_invoice_totals_keep_odd_lines(spark):
    """Made-up lines: unreadable and missing money counts as 0, a missing class as not billed, and a copy that arrives later as nothing."""
    table, work = fresh() + "/lines.parquet", fresh()
    odd = [*GOLDEN, (16, "A", None, "Ground", "7.00", None, None, None, None, None, None),
           (17, None, "FRT", None, None, None, None, None, None, None, None)]
    raw = golden_raw(spark, odd)
    raw.unionAll(raw.where("line_seq = 2")).write.parquet(table)
    streams.stream_invoice_totals(spark, table, work)
    raw.where("line_seq in (2, 11, 17)").write.mode("append").parquet(table)
    found = streams.stream_invoice_totals(spark, table, work).collect()
    assert [tuple(r) for r in found] == [("INV1", 17, D("98.00"), LOADED, LOADED)]


def test_stream_quarantine_matches_batch(spark, tiny):
    out = streams.stream_line_quarantine(spark, table_path(tiny, "charge_lines"), fresh())
    from freightlens.operators.lines import checked_lines, split_quarantine
    failing, _ = split_quarantine(checked_lines(load_tables(spark, tiny, "charge_lines")))
    assert rows(out) == rows(failing)


def test_stream_quarantine_checks_each_line_once(spark, tiny):
    """One stream reads the lines, and both its outputs together hold every line."""
    work = fresh()
    streams.stream_line_quarantine(spark, table_path(tiny, "charge_lines"), work)
    checked = spark.read.parquet(f"{work}/checked")
    assert checked.count() == load_tables(spark, tiny, "charge_lines").count()
    assert {r.failed for r in checked.select("failed").distinct().collect()} == {"true", "false"}


def test_merge_continues_from_the_last_committed_load(spark, tiny):
    """Loads that arrive between two runs are added once, whatever the new cut points are."""
    raw = load_tables(spark, tiny, "charge_lines")
    cut = raw.agg(F.percentile_approx("loaded_at", 0.8)).scalar()
    root = fresh()
    early = raw.where(F.col("loaded_at") <= cut)
    assert rows(incremental.incremental_merge(spark, early, root, batches=3)) == rows(shipments_validated(early))
    assert rows(incremental.incremental_merge(spark, raw, root, batches=4)) == rows(shipments_validated(raw))


def test_refresh_sees_new_lines_and_resumes_a_stopped_run(spark, tiny, monkeypatch):
    path, root = fresh() + "/lines.parquet", fresh()
    raw = spark.read.parquet(table_path(tiny, "charge_lines"))
    raw.where("line_seq % 2 = 0").write.parquet(path)
    first = {r.output: r.rows for r in jobs.refresh_job(spark, path, root).collect()}
    raw.where("line_seq % 2 = 1").write.mode("append").parquet(path)
    write, written = OutputStore.write, []

    def stopping(self, df, name, *args, **kwargs):
        if name == "load_audit" and len(written) == 2:
            written.append("stopped")
            raise RuntimeError("stopped")
        written.append(name)
        return write(self, df, name, *args, **kwargs)

    monkeypatch.setattr(OutputStore, "write", stopping)
    try:
        jobs.refresh_job(spark, path, root)
        raise AssertionError("expected the run to stop")
    except RuntimeError:
        pass
    second = {r.output: r.rows for r in jobs.refresh_job(spark, path, root).collect()}
    assert written == ["shipments", "line_quarantine", "stopped", *jobs.REFRESH_OUTPUTS[2:]]
    assert second["shipments"] == shipments_validated(load_tables(spark, tiny, "charge_lines")).count() > first["shipments"]


def test_refresh_counts_rows_without_reading_its_outputs_again(spark, tiny, monkeypatch):
    root, path, read, names = fresh(), table_path(tiny, "charge_lines"), OutputStore.read, []
    monkeypatch.setattr(OutputStore, "read", lambda self, name, *a, **k: names.append(name) or read(self, name, *a, **k))
    counted = {r.output: r.rows for r in jobs.refresh_job(spark, path, root, "r1").collect()}
    assert names == ["shipments"]
    store = OutputStore(spark, root)
    assert counted == {name: store.read(name).count() for name in jobs.REFRESH_OUTPUTS}


def test_refresh_counts_outputs_without_rows(spark):
    path = fresh() + "/lines.parquet"
    golden_raw(spark).limit(0).write.parquet(path)
    counted = {r.output: r.rows for r in jobs.refresh_job(spark, path, fresh()).collect()}
    assert counted == {name: int(name in ("load_audit", "invoice_kpis")) for name in jobs.REFRESH_OUTPUTS}


def test_streams_read_a_folder_of_part_files_and_later_files(spark, tiny):
    tables, work = fresh(), fresh()
    raw = spark.read.parquet(table_path(tiny, "charge_lines"))
    raw.limit(5).write.parquet(f"{tables}/charge_lines_old.parquet")
    raw.where("line_seq % 3 = 0").repartition(3).write.parquet(f"{tables}/charge_lines.parquet")
    streams.stream_load_monitor(spark, f"{tables}/charge_lines.parquet", work)
    raw.where("line_seq % 3 != 0").write.mode("append").parquet(f"{tables}/charge_lines.parquet")
    both = streams.stream_load_monitor(spark, f"{tables}/charge_lines.parquet", work)
    assert rows(both) == rows(streams.stream_load_monitor(spark, table_path(tiny, "charge_lines"), fresh()))


def test_shipments_as_of_a_cutoff(spark, tiny):
    from datetime import datetime

    from freightlens.plans import queries
    assert queries.shipments_as_of(spark, tiny, datetime(2000, 1, 1)).isEmpty()
    late = queries.shipments_as_of(spark, tiny, datetime(2100, 1, 1))
    assert rows(late) == rows(shipments_validated(load_tables(spark, tiny, "charge_lines")))


def test_shipments_and_audit_come_from_one_pass(spark, tiny):
    from freightlens.operators.audits import load_audit
    from freightlens.operators.lines import clean_charge_lines
    from freightlens.operators.shipments import audited_shipments
    from tests.test_plans import plan_text
    clean = clean_charge_lines(load_tables(spark, tiny, "charge_lines"))
    plan = plan_text(audited_shipments(clean)[0])
    assert plan.count("FileScan parquet") == 1 and plan.count("Exchange") == 1
    root = fresh()
    ships = jobs.shipments_job(spark, table_path(tiny, "charge_lines"), root)
    assert rows(ships) == rows(shipments_validated(load_tables(spark, tiny, "charge_lines")))
    assert rows(OutputStore(spark, root).read("load_audit")) == rows(load_audit(clean))


def test_shipments_and_audit_of_no_lines(spark, tiny):
    path, root = fresh() + "/none.parquet", fresh()
    spark.read.parquet(table_path(tiny, "charge_lines")).where("line_seq < 0").write.parquet(path)
    assert jobs.shipments_job(spark, path, root).isEmpty()
    assert rows(OutputStore(spark, root).read("load_audit")) == [(0, 0, 0, 0, 0, D("0.00"), D("0.00"), D("0.00"), D("0.00"))]
