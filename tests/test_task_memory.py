"""No task has to hold all the lines that it reads, and parts stay small as the tables grow."""

import tempfile

from freightlens.operators.lines import clean_charge_lines, dedupe_lines
from freightlens.operators.packages import first_line_attributes
from freightlens.plans import jobs
from freightlens.plans.store import OPEN_FILES_CONF, OutputStore
from freightlens.sources.tables import table_path
from tests.golden import golden_raw


def test_copies_are_found_without_holding_a_reading_task(spark):
    raw = golden_raw(spark)
    found = dedupe_lines(raw.union(raw).repartition(30))
    assert found.rdd.getNumPartitions() == 200
    assert sorted(found.collect()) == sorted(raw.collect())


def test_parts_of_packages_grow_with_the_files(spark):
    lines = clean_charge_lines(golden_raw(spark))
    few, many = (first_line_attributes(lines.repartition(n)).rdd.getNumPartitions() for n in (2, 6))
    assert (few, many) == (16, 48)


def test_quarantine_is_written_without_a_sort(spark, tiny, monkeypatch):
    seen, write = [], OutputStore.write

    def noting(store, df, name, *args, **options):
        seen.append((name, spark.conf.get(OPEN_FILES_CONF, "0")))
        return write(store, df, name, *args, **options)

    monkeypatch.setattr(OutputStore, "write", noting)
    before = spark.conf.get(OPEN_FILES_CONF, None)
    root = tempfile.mkdtemp(prefix="freightlens-test-")
    failing = jobs.quarantine_job(spark, table_path(tiny, "charge_lines"), root)
    assert seen == [("checked_lines", "2")] and spark.conf.get(OPEN_FILES_CONF, None) == before
    lines = spark.read.parquet(table_path(tiny, "charge_lines")).count()
    assert 0 < failing.count() < lines == OutputStore(spark, root).read("checked_lines").count()
