"""Reference SQL for some queries, as independent checks of the DataFrame code.

Each ``<query>.sql`` file states in plain SQL what the query of the same name
returns, over views named after the billing tables (``charge_lines``,
``invoices``, ``origin_scenario``, ``shipper_accounts``) and the relations of
``relations.sql``, such as ``ships``.  The SQL is written for DuckDB and is used
by the tests only.
"""

from importlib import resources

RELATIONS = "relations.sql"


def reference_sql() -> dict:
    """Map of query name to its reference SQL text."""
    files = {f.name: f.read_text(encoding="utf-8") for f in resources.files(__name__).iterdir() if f.name.endswith(".sql")}
    relations = files.pop(RELATIONS)
    out = {}
    for name, text in files.items():
        body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
        own = body.startswith("WITH ")
        out[name[:-4]] = relations.rstrip() + (",\n" + body[len("WITH "):] if own else "\n" + body)
    return out
