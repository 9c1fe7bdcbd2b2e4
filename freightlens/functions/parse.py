"""Lenient parsing of the carrier's text fields into typed values.

Every function returns a Column and never raises on bad text, so the
expressions stay inside whole-stage codegen and work under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens.rules import NULL_TOKENS

# A number: optional sign, digits, optional point and digits; a leading or
# trailing point is allowed.  Surrounding white space is ignored.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"
# A number whose fraction is zero (004, 6.0, 6.): group 1 is the integer part.
INTEGRAL_PATTERN = r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*$"
# Zero written without integer digits (.0, -.00).
BARE_ZERO_PATTERN = r"^\s*[+-]?\.0+\s*$"

# Accepted date formats: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and M/d/yyyy.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
US_DATE_FORMAT = "M/d/yyyy"


def nullify_tokens(c: Column, tokens=NULL_TOKENS) -> Column:
    """Null when the text is exactly one of the missing-value tokens."""
    return F.when(~c.isin(*tokens), c)


def number_text(c: Column) -> Column:
    """The number inside ``c`` as plain text, or null when it is not a number."""
    return F.nullif(F.regexp_extract(c, NUMBER_PATTERN, 1), F.lit(""))


def parse_amount(c: Column, default=0) -> Column:
    """Money as decimal(18,2), rounded half up; unparseable text gives ``default``."""
    value = number_text(c).try_cast("decimal(18,2)")
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast("decimal(18,2)"))


def parse_weight(c: Column) -> Column:
    """Billed weight as decimal(12,3), rounded half up; unparseable gives null."""
    return number_text(c).try_cast("decimal(12,3)")


def parse_zone(c: Column) -> Column:
    """Rate zone as int when the text is a number with a zero fraction, else null."""
    whole = F.regexp_extract(c, INTEGRAL_PATTERN, 1)
    return (F.when(whole != "", whole.try_cast("decimal(38,0)").try_cast("int"))
            .when(c.rlike(BARE_ZERO_PATTERN), F.lit(0)))


def parse_timestamp(c: Column) -> Column:
    """A ship or delivery date as timestamp_ntz, independent of the session time zone.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` and ``M/d/yyyy``; anything
    else, including impossible dates such as 00/00/0000, gives null.
    """
    iso = c.try_cast("timestamp_ntz")
    us = F.try_to_date(c, US_DATE_FORMAT).cast("timestamp_ntz")
    return F.when(c.rlike(ISO_PATTERN), iso).when(c.contains("/"), us)


def postal5(c: Column) -> Column:
    """First five characters of a postal code (ZIP+4 to ZIP); null stays null."""
    return F.substring(c, 1, 5)
