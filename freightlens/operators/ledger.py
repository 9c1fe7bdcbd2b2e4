"""Postings for the books: who bears a package's cost, what is still to come, and which invoice a payment settles."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens import rules
from freightlens.functions.measures import money
from freightlens.operators.lines import is_billable
from freightlens.session import checkpoint_root

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def cost_chargeback(lines: DataFrame) -> DataFrame:
    """Package costs charged back to the references on the invoice's information lines.

    ``lines`` are typed lines without re-sent copies.  A package's cost is
    split over its references in whole cents; the cents that are left over go
    to the references that come first.  What has no reference or no package
    stays under the null reference, so the amounts add up to all billed money.
    A package's few references are gathered in its row; lines without a
    package are only summed.
    """
    c = F.col
    text = F.trim("charge_desc")
    reference = F.when((c("charge_class") == rules.INFORMATION) & c("tracking_id").isNotNull() & (text != ""), text)
    packages = lines.groupBy("tracking_id").agg(
        F.count_if(is_billable()).alias("billed_lines"),
        (F.sum(F.when(is_billable(), c("net_amount"))) * 100).cast("bigint").alias("cents"),
        F.array_sort(F.collect_set(reference)).alias("references")).where(c("billed_lines") > 0)
    bearers = F.when(F.size("references") > 0, c("references")).otherwise(F.array(F.lit(None).cast("string")))
    shares = packages.select("tracking_id", "cents", F.size(bearers).alias("n"), F.posexplode(bearers).alias("place", "reference"))
    left_over = F.pmod("cents", "n")
    share = F.expr("(cents - pmod(cents, n)) div n") + F.when(c("place") < left_over, 1).otherwise(0)
    return shares.groupBy("reference").agg(
        F.count("tracking_id").alias("packages"),
        money(F.sum(share).cast("decimal(20,0)") / 100).alias("amount"))


def _week(day: Column) -> Column:
    """The Monday of a date's week."""
    return F.trunc(day, "week")


def late_charge_accrual(lines: DataFrame, as_of: date) -> DataFrame:
    """What late fees and corrections will still add to each ship week, judged by how earlier weeks grew.

    ``lines`` are typed lines without re-sent copies; those shipped or loaded
    after ``as_of``, the last day of a week, are not known yet.  For every age
    in weeks the growth to the next age is taken over all weeks old enough to
    show it, per charge class; a week still to grow is multiplied by the
    growth of all ages ahead of it.  Lines are first summed by class, ship week and lag,
    so the rest works on a few rows per week.
    """
    c = F.col
    shipped, loaded, today = c("txn_date").cast("date"), c("loaded_at").cast("date"), F.lit(as_of)
    weeks_late = F.greatest(F.datediff(_week(loaded), _week(shipped)) / 7, F.lit(0)).cast("int")
    cells = lines.where(is_billable() & (shipped <= today) & (loaded <= today)).groupBy(
        "charge_class", _week(shipped).alias("ship_week"), weeks_late.alias("lag")).agg(F.sum("net_amount").alias("amount"))
    # Both the growth and the weeks come from these few rows; kept, the lines are read once.
    checkpoint_root(lines.sparkSession)
    cells = cells.withColumn("age", (F.datediff(_week(today), c("ship_week")) / 7).cast("int")).checkpoint()

    first = F.greatest(c("lag") - 1, F.lit(0))
    steps = cells.where(c("age") > first).withColumn("k", F.explode(F.sequence(first, c("age") - 1)))
    growth = steps.groupBy("charge_class", "k").agg(
        F.sum("amount").cast("double").alias("after"),
        F.sum(F.when(c("lag") <= c("k"), c("amount"))).cast("double").alias("before"))
    factor = F.when(c("before") != 0, c("after") / c("before")).otherwise(1.0)
    growth = growth.groupBy("charge_class").agg(F.array_sort(F.collect_list(F.struct("k", factor.alias("f")))).alias("growth"))

    weeks = cells.groupBy("charge_class", "ship_week", "age").agg(money(F.sum("amount")).alias("billed"))
    ahead = F.expr("aggregate(filter(growth, g -> g.k >= age), 1D, (p, g) -> p * g.f)")
    return weeks.join(growth, "charge_class", "left").select(
        "charge_class", "ship_week", "billed",
        money(F.round(c("billed").cast("double") * (F.coalesce(ahead, F.lit(1.0)) - 1), 2)).alias("accrual"))


def _plain(number: Column) -> Column:
    """An invoice number without surrounding spaces and the case of A-Z."""
    return F.translate(F.trim(number), _UPPER, _LOWER)


def payment_application(payments: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Every payment with the invoice it was meant for and the balance it leaves.

    ``lines`` are typed lines without re-sent copies.  A number that matches no
    header is corrected if exactly one header differs from it only in case and
    surrounding spaces.  Payments count in the order of their dates, those
    without a date last.
    """
    c = F.col
    headers = invoices.select(c("invoice_number").alias("exact")).distinct()
    corrected = headers.groupBy(_plain(c("exact")).alias("plain")).agg(
        F.count(F.lit(1)).alias("n"), F.min("exact").alias("corrected")).where(c("n") == 1).drop("n")
    billed = lines.where(is_billable()).groupBy(c("invoice_number").alias("invoice")).agg(F.sum("net_amount").alias("billed"))
    matched = (payments.join(headers, c("invoice_number") == c("exact"), "left")
               .join(corrected, _plain(c("invoice_number")) == c("plain"), "left")
               .withColumn("invoice", F.coalesce("exact", "corrected"))
               .join(billed, "invoice", "left"))
    # Payments without an invoice have no balance; their own ids spread them over all tasks.
    order = Window.partitionBy("invoice", F.when(c("invoice").isNull(), c("payment_id"))).orderBy(
        c("paid_on").asc_nulls_last(), "payment_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("decimal(18,2)")
    balance = F.coalesce("billed", zero) - F.sum(F.coalesce("amount", zero)).over(order)
    return matched.select(
        "payment_id", c("invoice").alias("invoice_number"),
        F.when(c("exact").isNotNull(), "EXACT").when(c("corrected").isNotNull(), "CORRECTED").otherwise("NONE").alias("match"),
        "paid_on", "amount", money(F.when(c("invoice").isNotNull(), balance)).alias("balance_after"))
