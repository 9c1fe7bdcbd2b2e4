"""Helpers to compare Spark results with DuckDB reference results."""

import decimal

import duckdb

TABLES = ("charge_lines", "invoices", "invoice_payments", "origin_scenario", "shipper_accounts")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if v is None:
        return ("~",)
    return (type(v).__name__, v)


def normalize(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = None):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == cols
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = normalize(actual), normalize(expected)
    if ordered is None:
        ordered = "ORDER BY" in sql.upper().split(")")[-1]
    if not ordered:
        a, e = sorted(a, key=repr), sorted(e, key=repr)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {actual[i] if ordered else x} != {y}"
