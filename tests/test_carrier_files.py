"""The carrier's CSV files against the same lines read as a table."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from freightlens.operators.shipments import shipments_validated
from freightlens.plans.jobs import carrier_files_job
from freightlens.sources.tables import RAW_TEXT_COLUMNS, load_tables
from tests.golden import golden_raw


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def csv_text(lines, columns, end="\n"):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(columns)
    writer.writerows(["" if r[c] is None else r[c] for c in columns] for r in lines)
    return out.getvalue()


def awkward_lines(spark):
    """Made-up lines of a few packages whose texts hold quotes, commas and line breaks."""
    texts = ['a "b"', "x,\ny", '"', "\n\n", '"\n"', "tail\r\nof", " pad ", "é\n,\n\"q\"\n"]
    raw = golden_raw(spark).withColumn("charge_desc", F.concat(
        F.array(*[F.lit(t) for t in texts])[(F.col("line_seq") % len(texts)).cast("int")], F.col("line_seq").cast("string")))
    return raw.orderBy("line_seq").collect() * 40


def expected(spark, lines):
    """Shipments of the lines in the order given."""
    numbered = [(i, *[r[c] for c in RAW_TEXT_COLUMNS], None) for i, r in enumerate(lines)]
    schema = "line_seq long, " + ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS) + ", loaded_at timestamp_ntz"
    return rows(shipments_validated(spark.createDataFrame(numbered, schema)))


def test_plain_files_equal_the_table(spark, tiny, tmp_path):
    raw = load_tables(spark, tiny, "charge_lines")
    lines = raw.orderBy("line_seq").collect()
    (tmp_path / "x.csv").write_text("﻿" + csv_text(lines, RAW_TEXT_COLUMNS, "\r\n") + "\r\n", newline="")
    assert rows(carrier_files_job(spark, str(tmp_path), f"{tmp_path}-out")) == rows(shipments_validated(raw))
