"""Column expressions: text matching, integer arithmetic, calendar arithmetic, cleansing rules and
business bands.  Everything here returns a ``Column`` and runs inside whole-stage codegen."""

from saleshouse.functions.arithmetic import int_div, pct_text, round2, safe_ratio_pct
from saleshouse.functions.bands import (
    age_group,
    cost_range,
    customer_segment,
    full_name,
    product_segment,
    trend_flag,
)
from saleshouse.functions.dates import first_of_month, first_of_year, month_diff, parse_yyyymmdd, year_diff
from saleshouse.functions.text import match_key

__all__ = [
    "age_group",
    "cost_range",
    "customer_segment",
    "first_of_month",
    "first_of_year",
    "full_name",
    "int_div",
    "match_key",
    "month_diff",
    "parse_yyyymmdd",
    "pct_text",
    "product_segment",
    "round2",
    "safe_ratio_pct",
    "trend_flag",
    "year_diff",
]
