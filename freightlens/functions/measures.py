"""Exact decimal arithmetic and the derived shipment measures.

Spark's ``avg`` of a decimal rounds to a fixed scale before a later ``round``
would see it, so means and ratios here divide exact sums with enough scale
and round once, half up.  A zero or null divisor gives null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens import rules


def money(c: Column) -> Column:
    """Cast to the money type, decimal(18,2)."""
    return c.cast("decimal(18,2)")


def div_round(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half up to ``places``, as decimal(18, places).

    The operands are widened so the quotient keeps 17 fractional digits
    before the single rounding step (numerators up to 1e18, divisors up to
    1e14).  Division by zero or null gives null.
    """
    q = F.try_divide(num.cast("decimal(22,4)"), den.cast("decimal(17,3)"))
    return F.round(q, places).cast(f"decimal(18,{places})")


def pct_round(num: Column, den: Column, places: int) -> Column:
    """``100 * num / den`` rounded half up to ``places``."""
    return div_round(num.cast("decimal(22,4)") * F.lit(100), den, places)


def mean_round(c: Column, places: int) -> Column:
    """Exact mean of the non-null values of ``c``, rounded half up (aggregate)."""
    return div_round(F.sum(c), F.count(c), places)


def weight_tier(w: Column) -> Column:
    """Validated tiers [0,1], (1,5], (5,20], (20,300]; outside or null gives null."""
    e = rules.WEIGHT_TIER_EDGES
    t = rules.WEIGHT_TIERS
    return (F.when((w >= e[0]) & (w <= e[1]), t[0])
            .when((w > e[1]) & (w <= e[2]), t[1])
            .when((w > e[2]) & (w <= e[3]), t[2])
            .when((w > e[3]) & (w <= e[4]), t[3]))


def weight_tier_as_billed(w: Column) -> Column:
    """As-billed tiers: below 1, below 5, below 20, else (null too) the top tier."""
    t = rules.WEIGHT_TIERS
    return F.when(w < 1, t[0]).when(w < 5, t[1]).when(w < 20, t[2]).otherwise(t[3])


def zone_group(z: Column) -> Column:
    """Near 1–3, Mid 4–6, Far 7–8; any other zone or null gives null."""
    expr = None
    for label, (lo, hi) in zip(rules.ZONE_GROUPS, rules.ZONE_GROUP_RANGES):
        cond = z.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def zone_group_as_billed(z: Column) -> Column:
    """Near 1–3, Mid 4–6, everything else (special zones, null) Far."""
    near, mid, far = rules.ZONE_GROUPS
    return F.when(z.between(1, 3), near).when(z.between(4, 6), mid).otherwise(far)


def region(state: Column, default: str = rules.OTHER_REGION) -> Column:
    """Receiver region by exact state code; unlisted, lower-case or null give ``default``."""
    expr = None
    for name, states in rules.REGIONS.items():
        cond = state.isin(*states)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(default)


def cost_per_lb(total: Column, weight: Column) -> Column:
    """Total charge per billed pound, 4 places; zero or null weight gives null."""
    return div_round(total, weight, 4)


def has_accessorial(acc_total: Column) -> Column:
    """1 when the net extra-fee total is above zero, else 0 (a refunded fee gives 0)."""
    return F.when(acc_total > 0, F.lit(1)).otherwise(F.lit(0))


_DAY_MICROS = 86_400_000_000


def transit_days(txn: Column, delivery: Column) -> Column:
    """Whole elapsed days from ship to delivery, floored; may be negative."""
    micros = F.timestamp_diff("MICROSECOND", txn, delivery)
    return F.floor(micros / F.lit(_DAY_MICROS)).cast("int")


def ship_month(txn: Column) -> Column:
    """Ship year and month as ``yyyy-MM`` text."""
    return F.date_format(txn, "yyyy-MM")


def iso_week(txn: Column) -> Column:
    """ISO week number (Monday start) of the ship date."""
    return F.weekofyear(txn)


def iso_year(txn: Column) -> Column:
    """ISO week-numbering year of the ship date (2025-12-29 is in 2026)."""
    return F.extract(F.lit("YEAROFWEEK"), txn.cast("date")).cast("int")
