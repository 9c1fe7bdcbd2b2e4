"""Lenient parsing of the carrier's text fields."""

import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.functions.parse import (
    nullify_tokens,
    parse_amount,
    parse_timestamp,
    parse_weight,
    parse_zone,
    postal5,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_tokens_exact_and_case_sensitive(spark):
    vals = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>", "Null", "none", " ", "x"]
    assert one_col(spark, vals, nullify_tokens) == [None] * 11 + ["Null", "none", " ", "x"]


def test_amounts(spark):
    vals = ["12.34", "-5.85", "$1,200.50", "abc", "12.340", " 7 ", "12.345", ".5", "5.", "+1", "1e3", None]
    assert one_col(spark, vals, parse_amount) == [
        D("12.34"), D("-5.85"), D("0"), D("0"), D("12.34"), D("7"), D("12.35"), D("0.5"), D("5"), D("1"), D("0"), D("0")]
    assert one_col(spark, ["abc", "1.00"], lambda c: parse_amount(c, None)) == [None, D("1.00")]


def test_zones(spark):
    vals = ["2", "002", "004", "6.0", "3.5", "204", "204.0", "abc", None, "8.000", "3.0001"]
    assert one_col(spark, vals, parse_zone) == [2, 2, 4, 6, None, 204, 204, None, None, 8, None]


def test_weights(spark):
    vals = ["0.4", "-1", "301", "1.23456", "x"]
    assert one_col(spark, vals, parse_weight) == [D("0.4"), D("-1"), D("301"), D("1.235"), None]


def test_dates(spark):
    vals = ["2025-10-22", "10/22/2025", "1/2/2026", "2025-10-22 09:05:00", "bad", "00/00/0000", "2025-02-30", None]
    assert one_col(spark, vals, parse_timestamp) == [
        datetime.datetime(2025, 10, 22), datetime.datetime(2025, 10, 22), datetime.datetime(2026, 1, 2),
        datetime.datetime(2025, 10, 22, 9, 5), None, None, None, None]


def test_postal(spark):
    assert one_col(spark, ["07030-1234", "123", None], postal5) == ["07030", "123", None]


def test_bins_and_regions(spark):
    w = ["-1", "0", "1", "1.001", "5", "20", "20.5", "300", "300.001", None]
    tiers = one_col(spark, w, lambda c: m.weight_tier(c.cast("decimal(12,3)")))
    assert tiers == [None, "Under 1 lb", "Under 1 lb", "1–5 lbs", "1–5 lbs", "5–20 lbs", "20+ lbs", "20+ lbs", None, None]
    billed = one_col(spark, w, lambda c: m.weight_tier_as_billed(c.cast("decimal(12,3)")))
    assert billed == ["Under 1 lb", "Under 1 lb", "1–5 lbs", "1–5 lbs", "5–20 lbs", "20+ lbs", "20+ lbs", "20+ lbs", "20+ lbs", "20+ lbs"]
    states = ["NJ", "nj", "DC", "PR", "TX", None]
    assert one_col(spark, states, m.region) == ["Northeast", "Other", "Other", "Other", "South", "Other"]
    assert one_col(spark, states, lambda c: m.region(c, "West"))[1:4] == ["West", "West", "West"]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(D("100.00"), 20001), (D("1.005"), 1), (D("-0.125"), 1)], "n decimal(18,3), d bigint")
    got = [r[0] for r in df.select(m.div_round(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [D("0.00"), D("1.01"), D("-0.13")]
    zero = spark.createDataFrame([(D("1"), 0)], "n decimal(18,2), d bigint")
    assert zero.select(m.div_round(F.col("n"), F.col("d"), 2)).collect()[0][0] is None


def test_transit_days_floor(spark):
    df = spark.createDataFrame([("2025-10-22 09:00:00", "2025-10-24 08:00:00"), ("2025-10-24", "2025-10-22 12:00:00")],
                               "a string, b string")
    got = [r[0] for r in df.select(m.transit_days(parse_timestamp(F.col("a")), parse_timestamp(F.col("b")))).collect()]
    assert got == [1, -2]


def test_iso_week_year(spark):
    df = spark.createDataFrame([(datetime.datetime(2025, 12, 29),), (datetime.datetime(2026, 1, 3),)], "t timestamp_ntz")
    rows = df.select(m.iso_year(F.col("t")), m.iso_week(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(2026, 1), (2026, 1)]
