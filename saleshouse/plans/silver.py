"""Silver layer: one cleansing job per bronze table.

Only the customer and product jobs shuffle (newest row per customer id; version chain per product
key).  Sales, demographics, locations and categories are single projections that Spark runs as
one scan-and-project stage, so the largest table, the order lines, is cleaned without a shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleshouse.functions.cleansing import (
    category_id_of,
    derived_price,
    null_after,
    recode_country,
    recode_crm_gender,
    recode_erp_gender,
    recode_marital_status,
    recode_product_line,
    remove_all,
    repaired_sales,
    sales_key_of,
    strip_prefix_ci,
)
from saleshouse.functions.dates import parse_yyyymmdd
from saleshouse.functions.text import match_key
from saleshouse.operators.dedup import latest_per_key
from saleshouse.operators.versions import close_versions

CUSTOMER_TIE_BREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def customer_rank_order() -> list:
    """Newest first: latest create date (NULL earliest), then the smallest raw values."""
    return [F.col("cst_create_date").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in CUSTOMER_TIE_BREAK]


def clean_customer_columns() -> list[Column]:
    return [
        F.col("cst_id"),
        F.col("cst_key"),
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        recode_marital_status("cst_marital_status").alias("cst_marital_status"),
        recode_crm_gender("cst_gndr").alias("cst_gndr"),
        F.col("cst_create_date"),
    ]


def silver_customers(crm_cust_info: DataFrame) -> DataFrame:
    """One cleaned, newest row per customer id; rows without an id are dropped."""
    newest = latest_per_key(crm_cust_info.filter(F.col("cst_id").isNotNull()), "cst_id", customer_rank_order())
    return newest.select(*clean_customer_columns())


def product_version_order() -> list:
    """Version order within a product: raw start, then id, then the remaining raw columns."""
    return [
        F.col(c).asc_nulls_first()
        for c in ("prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")
    ]


def product_columns() -> list[Column]:
    """The silver columns of product versions whose end dates are rebuilt."""
    return [
        F.col("prd_id"),
        F.col("prd_key"),
        category_id_of("prd_key").alias("prd_cat_id"),
        sales_key_of("prd_key").alias("prd_sl_key"),
        F.col("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        recode_product_line("prd_line").alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("__rebuilt_end").alias("prd_end_dt"),
    ]


def silver_products(crm_prd_info: DataFrame) -> DataFrame:
    """Product version history with split keys, standard lines and rebuilt validity end dates.

    The delivered end dates cannot be trusted, so each version ends the day before the next
    version of the same product key (compared ignoring case and trailing spaces) starts.
    """
    chained = close_versions(
        crm_prd_info, match_key("prd_key"), product_version_order(), "prd_start_dt", "__rebuilt_end"
    )
    return chained.select(*product_columns())


def silver_sales_columns() -> list:
    """The silver order-line projection over the raw columns.

    Both amount repairs read the raw row, so sales = price x quantity need not hold afterwards.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        parse_yyyymmdd("sls_order_dt").alias("sls_order_dt"),
        parse_yyyymmdd("sls_ship_dt").alias("sls_ship_dt"),
        parse_yyyymmdd("sls_due_dt").alias("sls_due_dt"),
        repaired_sales(s, q, p).alias("sls_sales"),
        F.col("sls_quantity"),
        derived_price(s, q, p).alias("sls_price"),
    ]


SILVER_SALES_NAMES = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
    "sls_sales", "sls_quantity", "sls_price",
]


def silver_sales(crm_sales_details: DataFrame) -> DataFrame:
    """Order lines with real dates and repaired amounts, in one projection; no line is dropped."""
    return crm_sales_details.select(*silver_sales_columns())


def silver_demographics(erp_cust_az12: DataFrame, as_of: date) -> DataFrame:
    """Conformed customer numbers (one leading NAS removed), future birth dates removed and
    standard gender labels."""
    return erp_cust_az12.select(
        strip_prefix_ci("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        recode_erp_gender("gen").alias("gen"),
    )


def silver_locations(erp_loc_a101: DataFrame) -> DataFrame:
    """Customer numbers without hyphens and standard country spellings."""
    return erp_loc_a101.select(remove_all("cid", "-").alias("cid"), recode_country("cntry").alias("cntry"))


def silver_categories(erp_px_cat_g1v2: DataFrame) -> DataFrame:
    """The category lookup, unchanged."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance")


def silver_tables(bronze: dict[str, DataFrame], as_of: date) -> dict[str, DataFrame]:
    """All six silver tables, keyed by the name of the bronze table each one cleans."""
    return {
        "crm_cust_info": silver_customers(bronze["crm_cust_info"]),
        "crm_prd_info": silver_products(bronze["crm_prd_info"]),
        "crm_sales_details": silver_sales(bronze["crm_sales_details"]),
        "erp_cust_az12": silver_demographics(bronze["erp_cust_az12"], as_of),
        "erp_loc_a101": silver_locations(bronze["erp_loc_a101"]),
        "erp_px_cat_g1v2": silver_categories(bronze["erp_px_cat_g1v2"]),
    }
