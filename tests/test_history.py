"""Shipment versions against the shipments as they stood after each load, and bucket-wise merging."""

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from freightlens.operators.lines import clean_charge_lines, valid_zone_lines
from freightlens.operators.package_state import shipment_versions
from freightlens.operators.shipments import shipments_validated
from freightlens.plans import incremental, queries
from freightlens.plans.store import OutputStore
from freightlens.sources.tables import load_tables
from tests.golden import golden_raw


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def at(day):
    return datetime.datetime(2025, 12, day)


def loaded(raw, days):
    """The lines of the made-up invoice with load days by line number, December 1 for the rest."""
    day = F.create_map(*[F.lit(x) for pair in days.items() for x in pair])
    date = F.make_date(F.lit(2025), F.lit(12), F.coalesce(day[F.col("line_seq").cast("int")], F.lit(1)))
    return raw.withColumn("loaded_at", date.cast("timestamp_ntz"))


def test_versions_of_a_small_invoice(spark):
    # B's first line in the file is loaded after its second one; A's last fee costs as much as an earlier one.
    raw = loaded(golden_raw(spark), {5: 3, 6: 2, 7: 1, 9: 4, 12: 5})
    found = shipment_versions(valid_zone_lines(clean_charge_lines(raw)))
    spans = {(r.tracking_id, r.valid_from, r.valid_to, str(r.total_charge)) for r in found.collect()}
    assert {s for s in spans if s[0] in "AB"} == {
        ("A", at(1), at(3), "8.00"), ("A", at(3), None, "10.00"), ("B", at(1), at(2), "2.00"), ("B", at(2), None, "6.00")}
    assert {s[0] for s in spans} == {"A", "B", "D", "E", "F"}


def test_values_that_return_start_a_version_and_equal_values_do_not(spark):
    line = golden_raw(spark).where("line_seq = 2").drop("line_seq", "net_amount", "loaded_at")
    amounts = [(1, 1, "5.00"), (2, 2, "0.00"), (3, 3, "1.00"), (4, 4, "-1.00")]
    loads = spark.createDataFrame([(n, a, at(d)) for n, d, a in amounts],
                                  "line_seq long, net_amount string, loaded_at timestamp_ntz")
    found = shipment_versions(valid_zone_lines(clean_charge_lines(line.crossJoin(loads))))
    assert rows(found.select("valid_from", "valid_to", F.col("total_charge").cast("string"))) == sorted(
        [(at(1), at(3), "5.00"), (at(3), at(4), "6.00"), (at(4), None, "5.00")], key=repr)


def test_history_equals_every_earlier_table(spark, tiny):
    history = queries.shipment_history(spark, tiny).cache()
    raw = load_tables(spark, tiny, "charge_lines")
    times = [r[0] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for time in times[::max(1, len(times) // 4)] + times[-1:]:
        then = F.lit(time.isoformat(" ")).cast("timestamp_ntz")
        valid = history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
        assert rows(valid.drop("valid_from", "valid_to")) == rows(queries.shipments_as_of(spark, tiny, time))
    assert history.count() == history.select("tracking_id", "valid_from").distinct().count() > history.where("valid_to is null").count()


def test_each_batch_rewrites_its_buckets_only(spark, tmp_path):
    raw, root = golden_raw(spark), str(tmp_path)
    late = loaded(raw, {5: 9, 9: 10})
    store = OutputStore(spark, root)
    incremental.merge_batch(spark, late, store, at(1))
    before = incremental._listing(store)
    assert rows(incremental.read_shipments(spark, root)) == rows(shipments_validated(late.where("day(loaded_at) = 1")))
    incremental.merge_batch(spark, late, store, at(9))
    after = incremental._listing(store)
    changed = [b for b in after if after[b] != before.get(b)]
    assert len(changed) == 1 and len(after) > 3
    written = Path(after[changed[0]]).parent
    assert [p.name for p in written.glob("bucket=*")] == [f"bucket={changed[0]}"]
    assert rows(incremental.read_shipments(spark, root)) == rows(shipments_validated(late.where("day(loaded_at) < 10")))
    # The last batch has a line in a special zone alone: it changes no bucket but is recorded.
    incremental.merge_batch(spark, late, store, at(10))
    assert incremental._listing(store) == after and store.latest_mark(incremental.TABLE).startswith("2025-12-10")


def test_lines_of_all_batches_are_read_once(spark, tmp_path, monkeypatch):
    """Made-up loads, one of a package without a number and one line without a load time, which belongs to no batch."""
    raw = loaded(golden_raw(spark), {3: 2, 7: 3, 10: 4}).withColumns({
        "tracking_id": F.expr("nullif(tracking_id, 'D')"), "loaded_at": F.expr("if(line_seq = 4, null, loaded_at)")})
    passes, clean = [], incremental.clean_charge_lines
    monkeypatch.setattr(incremental, "clean_charge_lines", lambda lines: passes.append(1) or clean(lines))
    merged = incremental.incremental_merge(spark, raw, str(tmp_path), batches=20)
    assert OutputStore(spark, str(tmp_path)).commits().count() == 4 and len(passes) == 1
    assert rows(merged) == rows(shipments_validated(raw.where("loaded_at is not null")))
    incremental.incremental_merge(spark, raw, str(tmp_path), batches=20)
    assert len(passes) == 1


def test_a_stopped_merge_goes_on_with_its_next_batch(spark, tmp_path, monkeypatch):
    raw, write = loaded(golden_raw(spark), {3: 2, 7: 3, 10: 4}), OutputStore.write

    def stopping(store, df, name, *args, mark="", **options):
        if mark.startswith("2025-12-03"):
            raise RuntimeError("stopped")
        return write(store, df, name, *args, mark=mark, **options)

    with monkeypatch.context() as patch:
        patch.setattr(OutputStore, "write", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.incremental_merge(spark, raw, str(tmp_path), batches=20)
    assert rows(incremental.read_shipments(spark, str(tmp_path))) == rows(shipments_validated(raw.where("day(loaded_at) < 3")))
    assert rows(incremental.incremental_merge(spark, raw, str(tmp_path), batches=20)) == rows(shipments_validated(raw))


def test_merge_of_no_lines(spark, tmp_path):
    assert incremental.incremental_merge(spark, golden_raw(spark).limit(0), str(tmp_path)).isEmpty()
