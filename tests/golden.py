"""A small hand-checked invoice (invented rows) and its raw line DataFrame."""

import datetime

from freightlens.sources.tables import CHARGE_LINE_SCHEMA, with_null_tokens

LOADED = datetime.datetime(2025, 12, 1, 8, 0, 0)

# (line_seq, tracking_id, class, desc, amount, txn_date, delivery_date, zone, weight, state, postal)
GOLDEN = [
    (1, "A", "INF", None, "0", "2025-10-01", None, "1", "9", "NJ", None),
    (2, "A", "FRT", "Ground", "5.00", "2025-10-22", "2025-10-24", "2", "1", "NJ", "07030-1234"),
    (3, "A", "FSC", "Fuel", "1.00", "2025-10-22", "2025-10-24", "2", "1", "NJ", "07030-1234"),
    (4, "A", "ACC", "Residential", "2.00", "2025-10-22", "2025-10-24", "2", "1", "NJ", "07030-1234"),
    (5, "A", "ACC", "Area", "2.00", "2025-10-22", "2025-10-24", "2", "1", "NJ", "07030-1234"),
    (6, "B", "FRT", "Ground", "4.00", "2025-10-23", None, "4", "5", "DC", "20001"),
    (7, "B", "FRT", "Ground", "2.00", "2025-10-22", "2025-10-25", "4", "6", "DC", "20001"),
    (8, "C", "FRT", "Air", "40.00", "2025-11-03", "2025-11-05", "204", "20", "HI", "96801"),
    (9, "C", "ACC", "Area", "10.00", "2025-11-03", "2025-11-05", "204", "20", "HI", "96801"),
    (10, "D", "FSC", "Fuel", "0.50", "2025-12-29", "2025-12-31", "8", "0", "TX", "75001"),
    (11, "E", "FRT", "Ground", "abc", "bad", "2025-11-05", "7", None, None, None),
    (12, "E", "ACC", "Residential", "-1.50", "bad", "2025-11-05", "7", None, None, None),
    (13, "F", "FRT", "Ground", "30.00", "2025-11-28", "2025-12-02", "6", "301", "IL", "60601"),
    (14, "F", "ACC", None, "3.00", "2025-11-28", "2025-12-02", None, "301", "IL", "60601"),
    (15, "G", "TAX", "Duty", "9.00", "2025-11-10", "2025-11-12", "3", "2", "NY", "10001"),
]


def golden_raw(spark, rows=GOLDEN):
    """Raw charge lines of the golden invoice, tokens as null."""
    full = [(seq, "INV1", "ACCT1", tid, cls, desc, amt, txn, dlv, zone, wt, "LB", st, "Town", postal, "US", LOADED)
            for (seq, tid, cls, desc, amt, txn, dlv, zone, wt, st, postal) in rows]
    return with_null_tokens(spark.createDataFrame(full, CHARGE_LINE_SCHEMA))
