"""Business bands and labels.

In every banding rule the first matching branch wins and an unknown (NULL) input falls through to
the last label.  The labels are reproduced exactly as the business reports spell them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleshouse.functions.text import col_of

# Age bands of the customer report, first match winning: (upper bound inclusive, label).
# There is no 50-60 band; older and unknown ages fall into the last label.
AGE_BANDS = [(19, "Under 20"), (30, "20-30"), (40, "30-40"), (50, "40-50")]
AGE_BAND_OTHER = "60 and above"

# Cost bands of the product catalogue: (upper bound inclusive, label), first match winning.
COST_BANDS = [(99, "Below 100"), (500, "100-500"), (1000, "500 -1000"), (1500, "1000 - 1500")]
COST_BAND_OTHER = "Above 1500"

# Customer spend segments: minimum lifespan in months and the spend threshold.
SEGMENT_MIN_MONTHS = 12
SEGMENT_SPEND_THRESHOLD = 5000

# Product performance segments: sales above HIGH, sales from AVG to HIGH inclusive, else low.
PRODUCT_HIGH_SALES = 40000
PRODUCT_AVG_SALES = 10000


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, a NULL part counting as empty text."""
    return F.concat(F.coalesce(col_of(first), F.lit("")), F.lit(" "), F.coalesce(col_of(last), F.lit("")))


def _bands(value: Column, bands: list[tuple[int, str]], other: str) -> Column:
    expr = None
    for upper, label in bands:
        expr = F.when(value <= upper, label) if expr is None else expr.when(value <= upper, label)
    return expr.otherwise(other)


def age_group(age: Column | str, bands: list[tuple[int, str]] | None = None, other: str = AGE_BAND_OTHER) -> Column:
    return _bands(col_of(age), bands or AGE_BANDS, other)


def cost_range(cost: Column | str, bands: list[tuple[int, str]] | None = None, other: str = COST_BAND_OTHER) -> Column:
    return _bands(col_of(cost), bands or COST_BANDS, other)


def customer_segment(
    months: Column | str,
    spend: Column | str,
    min_months: int = SEGMENT_MIN_MONTHS,
    threshold: int = SEGMENT_SPEND_THRESHOLD,
) -> Column:
    """'Prime' above the spend threshold and 'Regular' below it, for customers of at least
    ``min_months``; everyone else, including spend exactly at the threshold, is 'New'."""
    m, s = col_of(months), col_of(spend)
    long_enough = m >= min_months
    return (
        F.when(long_enough & (s > threshold), "Prime")
        .when(long_enough & (s < threshold), "Regular")
        .otherwise("New")
    )


def product_segment(sales: Column | str, high: int = PRODUCT_HIGH_SALES, avg: int = PRODUCT_AVG_SALES) -> Column:
    s = col_of(sales)
    return (
        F.when(s > high, "High Performer")
        .when(s.between(avg, high), "Avg Performer")
        .otherwise("Low performer")
    )


def trend_flag(diff: Column | str, up: str = "Increase", down: str = "Decrease", same: str = "Same") -> Column:
    """Labels the sign of a difference; zero and NULL are ``same``."""
    d = col_of(diff)
    return F.when(d > 0, up).when(d < 0, down).otherwise(same)
