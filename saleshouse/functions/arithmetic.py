"""Integer and rounding arithmetic with the warehouse's semantics.

Money is held in whole units, and the business rules divide integers with truncation toward zero,
average integers to a truncated integer, and round ratios half away from zero.  Spark's ``/``
returns a double and ``round`` of a double can disagree with decimal rounding at ties, so these
helpers spell the rules out explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleshouse.functions.text import col_of


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncating toward zero; NULL when either side is NULL or ``b`` is 0."""
    divisor = col_of(b)
    return F.call_function("div", col_of(a).cast("long"), F.nullif(divisor, F.lit(0)).cast("long"))


def round2(x: Column | str) -> Column:
    """Rounds a double to two decimals, half away from zero."""
    v = col_of(x).cast("double")
    return F.signum(v) * F.floor(F.abs(v) * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def safe_ratio_pct(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole`` as a double rounded to two decimals; NULL when whole is 0 or NULL."""
    ratio = col_of(part).cast("double") * F.lit(100.0) / F.nullif(col_of(whole).cast("double"), F.lit(0.0))
    return round2(ratio)


def pct_text(pct: Column | str) -> Column:
    """Renders a rounded percentage as text without trailing zeros, followed by ``' %'``."""
    return F.concat(F.call_function("format_number", col_of(pct), F.lit("0.##")), F.lit(" %"))
