"""Package roll-ups: one row per tracking_id from its charge lines.

Each roll-up is one ``groupBy("tracking_id")``, so a package's lines cross the
network once.  Where texts are rolled up, lines are brought together by package
first (``by_package``).
First-line and costliest-fee choices use ``min_by`` rather than a sort or a
window; ``line_seq`` may be of any type that sorts like the lines.  A null tracking_id forms one group, as in SQL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens import rules
from freightlens.functions.measures import money
from freightlens.operators.common import dealt_by

PACKAGE_ATTRIBUTES = (
    "txn_date", "delivery_date", "zone", "billed_weight", "weight_uom",
    "receiver_state", "receiver_city", "receiver_postal", "receiver_country",
)

CLASS_COLUMNS = (
    (rules.FREIGHT, "freight_charge"),
    (rules.FUEL, "fuel_surcharge"),
    (rules.ACCESSORIAL, "accessorial_total"),
)


def by_package(lines: DataFrame, loads: int = 1) -> DataFrame:
    """``lines`` with those of a package in one place, ready to be rolled up.

    Rolling texts up takes a sort.  Doing so before the shuffle as well would
    sort all lines that a task reads, and save few of them, as a package's lines
    come with several invoices.
    """
    return dealt_by(lines, "tracking_id", loads)


def _first_line_columns(attributes: tuple = PACKAGE_ATTRIBUTES):
    """One ``min_by`` per attribute, all ordered by ``line_seq``.

    Lines of a package never share a ``line_seq`` (copies are equal in every
    column), so each attribute comes from the same first line, nulls
    included.  Separate aggregates let Catalyst drop the attributes a query
    does not use; a reading only numbers then runs as a hash aggregate.
    """
    return [F.min_by(F.col(a), F.col("line_seq")).alias(a) for a in attributes]


def _fee_order():
    """Ascending order of ACC lines: largest amount (null as 0) first, then earliest line."""
    amount = F.coalesce(F.col("net_amount"), F.lit(0).cast("decimal(18,2)"))
    return F.when(F.col("charge_class") == rules.ACCESSORIAL,
                  F.struct((-amount).alias("a"), F.col("line_seq").alias("s")))


def _costliest_fee():
    """Struct (desc, amount) of the costliest ACC line; null when there is none."""
    amount = F.coalesce(F.col("net_amount"), F.lit(0).cast("decimal(18,2)"))
    return F.min_by(F.struct(F.col("charge_desc").alias("desc"), amount.alias("amount")), _fee_order())


def _class_sum(code: str):
    return F.sum(F.when(F.col("charge_class") == code, F.col("net_amount")))


def package_charges(valid_lines: DataFrame, extras: dict = None, attributes: tuple = PACKAGE_ATTRIBUTES) -> DataFrame:
    """Validated package table: first-line attributes, class totals and primary fee.

    Input is typed valid-zone billable lines.  A class the package lacks
    sums to 0; the primary fee is the text None when there is no ACC line.
    ``extras`` maps further output names to aggregate Columns computed in the
    same pass (for example the account of the first line), appended last.
    Lines that lack some of the ``attributes`` can be rolled up without them.
    """
    extras = extras or {}
    agg = by_package(valid_lines).groupBy("tracking_id").agg(
        *_first_line_columns(attributes),
        *[_class_sum(code).alias(name) for code, name in CLASS_COLUMNS],
        _costliest_fee().alias("fee"),
        *[col.alias(name) for name, col in extras.items()],
    )
    zero = F.lit(0).cast("decimal(18,2)")
    freight, fuel, acc = [money(F.coalesce(F.col(n), zero)) for _, n in CLASS_COLUMNS]
    return agg.select(
        "tracking_id",
        *attributes,
        freight.alias("freight_charge"),
        fuel.alias("fuel_surcharge"),
        acc.alias("accessorial_total"),
        F.when(F.col("fee").isNull(), F.lit(rules.NO_FEE_LABEL))
         .otherwise(F.col("fee.desc")).alias("primary_accessorial"),
        money(freight + fuel + acc).alias("total_charge"),
        *extras.keys(),
    )


def first_of(column: str):
    """Aggregate: ``column`` of the package's earliest line."""
    return F.min_by(F.col(column), F.col("line_seq"))


def first_of_class(column: str, code: str):
    """Aggregate: ``column`` of the package's earliest line of charge class ``code``."""
    return F.min_by(F.col(column), F.when(F.col("charge_class") == code, F.col("line_seq")))


def first_line_attributes(valid_lines: DataFrame) -> DataFrame:
    """The nine package attributes taken together from the earliest surviving line."""
    return by_package(valid_lines).groupBy("tracking_id").agg(*_first_line_columns())


def min_attributes(billable: DataFrame) -> DataFrame:
    """As-billed attributes: a separate null-skipping minimum of each column."""
    return billable.groupBy("tracking_id").agg(
        F.min("txn_date").alias("ship_date"),
        F.min("zone").alias("zone"),
        F.min("billed_weight").alias("weight_lbs"),
        F.min("receiver_state").alias("state"),
        F.min("receiver_city").alias("city"),
        F.min("receiver_postal").alias("zip"),
    )


def class_totals(valid_lines: DataFrame) -> DataFrame:
    """Long form: lines and money per package and charge class present."""
    return valid_lines.groupBy("tracking_id", "charge_class").agg(
        F.count(F.lit(1)).alias("lines"),
        money(F.sum("net_amount")).alias("total_amount"),
    )


def _pivot_sum(code: str):
    """As-billed class column: 0 for other classes, so null only if every line is
    of this class with a null amount."""
    zero = F.lit(0).cast("decimal(18,2)")
    return F.sum(F.when(F.col("charge_class") == code, F.col("net_amount")).otherwise(zero))


def pivot_charges(billable: DataFrame) -> DataFrame:
    """As-billed class columns and total (null amounts skipped) per package."""
    return billable.groupBy("tracking_id").agg(
        *[money(_pivot_sum(code)).alias(name) for code, name in CLASS_COLUMNS],
        money(F.sum("net_amount")).alias("total_charge"),
    )


def primary_accessorial(valid_lines: DataFrame) -> DataFrame:
    """Description and amount of each package's costliest single ACC line."""
    fees = valid_lines.where(F.col("charge_class") == rules.ACCESSORIAL)
    agg = fees.groupBy("tracking_id").agg(_costliest_fee().alias("fee"))
    return agg.select("tracking_id", F.col("fee.desc").alias("primary_accessorial"),
                      F.col("fee.amount").alias("amount"))


def as_billed_packages(billable: DataFrame) -> DataFrame:
    """Fused as-billed roll-up: minimum attributes, pivoted classes, total and
    primary fee in one aggregation (one shuffle)."""
    agg = by_package(billable).groupBy("tracking_id").agg(
        F.min("txn_date").alias("ship_date"),
        F.min("zone").alias("zone"),
        F.min("billed_weight").alias("weight_lbs"),
        F.min("receiver_state").alias("state"),
        F.min("receiver_city").alias("city"),
        F.min("receiver_postal").alias("zip"),
        *[money(_pivot_sum(code)).alias(name) for code, name in CLASS_COLUMNS],
        money(F.sum("net_amount")).alias("total_charge"),
        _costliest_fee().alias("fee"),
    )
    return agg.withColumn(
        "primary_accessorial",
        F.when(F.col("fee").isNull(), F.lit(rules.NO_FEE_LABEL)).otherwise(F.col("fee.desc")),
    ).drop("fee")
