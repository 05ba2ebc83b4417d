"""Cleansing rules that turn raw feed values into conformed silver values.

Each rule is a column expression so that a whole table is cleaned in one projection, with no
shuffle.  Rules that repair several columns from the same raw row (sales amount and unit price)
always read the raw values, never each other's output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleshouse.functions.arithmetic import int_div
from saleshouse.functions.text import col_of, match_key, outer_trim

# Code tables of the cleansing rules, as the source systems spell them after upper-casing.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Sport", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY = {"US": "United States of America", "USA": "United States of America",
           "UNITED STATES": "United States of America", "DE": "Germany"}
UNKNOWN = "Unknown"


def recode(normal: Column, mapping: dict[str, str], default: Column | str | None) -> Column:
    """Maps a normalised code through ``mapping``; anything else gives ``default``."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(normal == code, label) if expr is None else expr.when(normal == code, label)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def recode_marital_status(c: Column | str) -> Column:
    """'M' married, 'S' single, else unknown.  Case and trailing spaces are ignored, a leading
    space is not (so ' M' is unknown)."""
    return recode(match_key(c), MARITAL_STATUS, UNKNOWN)


def recode_crm_gender(c: Column | str) -> Column:
    return recode(F.upper(outer_trim(c)), CRM_GENDER, UNKNOWN)


def recode_product_line(c: Column | str) -> Column:
    return recode(F.upper(outer_trim(c)), PRODUCT_LINE, UNKNOWN)


def recode_erp_gender(c: Column | str) -> Column:
    """Standard gender labels; NULL is unknown and any other value is kept exactly as delivered."""
    raw = col_of(c)
    return F.when(raw.isNull(), F.lit(UNKNOWN)).otherwise(recode(F.upper(outer_trim(raw)), ERP_GENDER, raw))


def recode_country(c: Column | str) -> Column:
    """Standard country names; NULL is unknown and other values lose their outer spaces."""
    raw = col_of(c)
    return F.when(raw.isNull(), F.lit(UNKNOWN)).otherwise(recode(F.upper(outer_trim(raw)), COUNTRY, outer_trim(raw)))


def category_id_of(product_key: Column | str) -> Column:
    """Characters 1-5 of the product key with hyphens turned into underscores."""
    return F.translate(F.substring(col_of(product_key), 1, 5), "-", "_")


def sales_key_of(product_key: Column | str) -> Column:
    """Characters 7 onward of the product key (empty when the key is shorter)."""
    return F.substr(col_of(product_key), F.lit(7))


def strip_prefix_ci(c: Column | str, prefix: str) -> Column:
    """Removes one leading ``prefix``, compared ignoring case."""
    raw = col_of(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(raw, 1, n)) == prefix.upper(), F.substr(raw, F.lit(n + 1))).otherwise(raw)


def remove_all(c: Column | str, token: str) -> Column:
    return F.replace(col_of(c), F.lit(token), F.lit(""))


def null_after(d: Column | str, as_of) -> Column:
    """Drops dates later than ``as_of`` (future birth dates); there is no lower bound."""
    v = col_of(d)
    return F.when(v <= F.lit(as_of), v)


def resolve_gender(crm: Column | str, erp: Column | str) -> Column:
    """The CRM gender wins unless it is unknown; then the ERP gender; then unknown."""
    c = col_of(crm)
    return F.when(c != UNKNOWN, c).otherwise(F.coalesce(col_of(erp), F.lit(UNKNOWN)))


def repaired_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Sales amount: |price| x quantity when the raw amount is missing, not positive or
    inconsistent with price and quantity; otherwise the raw amount."""
    s, q, p = col_of(sales), col_of(quantity), col_of(price)
    expected = F.abs(p.cast("long")) * q.cast("long")
    bad = s.isNull() | (s <= 0) | (s.cast("long") != expected)
    return F.when(bad, expected).otherwise(s.cast("long")).try_cast("int")


def derived_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Unit price: raw sales / quantity (truncated) when the raw price is missing or not positive."""
    s, q, p = col_of(sales), col_of(quantity), col_of(price)
    bad = p.isNull() | (p <= 0)
    return F.when(bad, int_div(s, q)).otherwise(p.cast("long")).try_cast("int")
