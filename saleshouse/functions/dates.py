"""Calendar arithmetic.

Date differences in the business rules count calendar boundaries crossed, not elapsed time: from
31 January to 1 February is one month, and from 2001-12-31 to 2002-01-01 is one year.  Spark's
``months_between`` measures elapsed fractions instead, so the boundary counts are built from
``year`` and ``month``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleshouse.functions.text import col_of


def year_diff(start: Column | str, end: Column | str) -> Column:
    """Number of year boundaries between two dates."""
    return F.year(col_of(end)) - F.year(col_of(start))


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Number of month boundaries between two dates."""
    return year_diff(start, end) * F.lit(12) + F.month(col_of(end)) - F.month(col_of(start))


def parse_yyyymmdd(c: Column | str) -> Column:
    """The day an eight-digit ``yyyymmdd`` integer spells; NULL for anything else.

    NULL, 0, values of other lengths and impossible days such as 30 February or day 32 all give
    NULL instead of failing the load.  The value is split arithmetically and checked against the
    length of its month, which is much cheaper per row than parsing text with a date pattern.
    """
    v = col_of(c)
    year, month, day = F.floor(v / 10000), F.floor(v / 100) % 100, v % 100
    plausible = v.between(10_000_000, 99_999_999) & month.between(1, 12) & (day >= 1)
    first = F.make_date(year.cast("int"), month.cast("int"), F.lit(1))
    return F.when(plausible, F.when(day <= F.dayofmonth(F.last_day(first)), F.date_add(first, (day - 1).cast("int"))))


def first_of_month(d: Column | str) -> Column:
    return F.trunc(col_of(d), "month")


def first_of_year(d: Column | str) -> Column:
    return F.trunc(col_of(d), "year")
