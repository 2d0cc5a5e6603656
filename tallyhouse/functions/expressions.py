"""Column expressions: text rules, date keys, calendar attributes and rounding.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.  They use ``try_*`` forms so that
results do not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes a strict load accepts.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
QUANTITY_TEXT = r"^[+-]?[0-9]+\z"
MONEY_TEXT = r"^[+-]?[0-9]{1,10}(\.[0-9]{1,2})?\z"
DISCOUNT_TEXT = r"^[+-]?[0-9]{1,3}(\.[0-9]{1,2})?\z"

# The eight digits of a batch date inside a feed file name.
BATCH_DATE_IN_NAME = r"([0-9]{8})"

MONEY = "decimal(12,2)"
DISCOUNT = "decimal(5,2)"
TOTAL = "decimal(22,2)"
RATIO = "decimal(28,2)"
MEAN_DISCOUNT = "decimal(8,4)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c: str | Column) -> Column:
    """Text with NULL read as the empty string; nothing else changes."""
    return F.coalesce(col(c), F.lit(""))


def batch_date(source_file: str | Column = "source_file") -> Column:
    """The batch date written as yyyyMMdd in a feed file name."""
    digits = F.regexp_extract(col(source_file), BATCH_DATE_IN_NAME, 1)
    # A cast reads yyyy-MM-dd many times faster than a date pattern reads any text.
    return F.overlay(F.overlay(digits, F.lit("-"), 5, 0), F.lit("-"), 8, 0).try_cast("date")


def lenient_date(c: str | Column) -> Column:
    """Date from 'yyyy-M-d' text (month and day may lack padding); NULL if not a real date."""
    c = col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def date_key(d: str | Column) -> Column:
    """yyyyMMdd integer key of a date; NULL for a NULL date."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_lenient(c: str | Column) -> Column:
    """yyyyMMdd integer key of date text, NULL when the text is not a real date."""
    return date_key(lenient_date(c))


def _written_as(c: Column, kind: str) -> Column:
    """Whether the text is just what its value is written as; this is faster to tell than a pattern, and true of most texts."""
    return F.coalesce(c.try_cast(kind).cast("string") == c, F.lit(False))


def valid_quantity(c: str | Column) -> Column:
    c = col(c)
    return _written_as(c, "int") | (c.rlike(QUANTITY_TEXT) & c.try_cast("int").isNotNull())


def valid_money(c: str | Column) -> Column:
    c = col(c)
    return _written_as(c, MONEY) | c.rlike(MONEY_TEXT)


def valid_discount(c: str | Column) -> Column:
    return col(c).rlike(DISCOUNT_TEXT)


def parsed_money(c: str | Column) -> Column:
    c = col(c)
    return F.when(c.rlike(MONEY_TEXT), c.try_cast(MONEY))


def parsed_discount(c: str | Column) -> Column:
    c = col(c)
    return F.when(c.rlike(DISCOUNT_TEXT), c.try_cast(DISCOUNT))


def parsed_quantity(c: str | Column) -> Column:
    c = col(c)
    return F.when(c.rlike(QUANTITY_TEXT), c.try_cast("int"))


def too_long(c: str | Column, limit: int) -> Column:
    """True when the text has more characters than the limit; NULL text is never too long."""
    # Characters are counted only where there are bytes enough.
    return F.coalesce((F.octet_length(col(c)) > F.lit(limit)) & (F.length(col(c)) > F.lit(limit)), F.lit(False))


def load_timestamp(d: str | Column) -> Column:
    """Load time of a batch: the day after the batch date at 02:00:00, without a zone."""
    nxt = F.date_add(col(d), 1)
    return F.make_timestamp_ntz(F.year(nxt), F.month(nxt), F.dayofmonth(nxt), F.lit(2), F.lit(0), F.lit(0))


def calendar_columns(d: str | Column) -> list[Column]:
    """The calendar attributes of a date, named as in the calendar dimension.

    Monday is day 0 and Sunday day 6; week is the ISO week while year stays the
    calendar year, so 2021-01-01 is week 53 of year 2021.
    """
    d = col(d)
    dow = F.weekday(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (dow >= 5).alias("is_weekend"),
    ]


def iso_year(d: str | Column) -> Column:
    """ISO week-numbering year: the calendar year of the Thursday of the date's week."""
    d = col(d)
    return F.year(F.date_add(d, 3 - F.weekday(d)))


def week_start(d: str | Column) -> Column:
    """The Monday of the date's ISO week."""
    d = col(d)
    return F.date_sub(d, F.weekday(d))


def ratio_pct(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """numerator / denominator * 100 rounded half away from zero; NULL when the denominator is 0 or NULL."""
    num = col(numerator) * F.lit(100)
    den = F.nullif(col(denominator), F.lit(0))
    return F.round(F.try_divide(num, den), scale).cast(RATIO)


def mean_discount(total: str | Column, n: str | Column) -> Column:
    """Summed discount over the number of facts, rounded half away from zero to 4 places.

    Spark's avg keeps only 6 digits on decimal(5,2) before the final rounding, so the
    sum is divided by the count directly.
    """
    return F.round(F.try_divide(col(total), col(n).cast("decimal(20,0)")), 4).cast(MEAN_DISCOUNT)


def present_codes(*codes: Column) -> Column:
    """Sorted array of the codes that are not NULL (each code given as a when(...) column).

    array_except against a NULL drops the missing codes inside generated code,
    unlike a lambda filter.
    """
    return F.array_sort(F.array_except(F.array(*codes), F.array(F.lit(None).cast("string"))))
