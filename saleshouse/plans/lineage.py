"""From sales figures back to the CSV lines that they came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.functions.cleansing import category_id_of, remove_all, sales_key_of, strip_prefix_ci
from saleshouse.functions.text import match_key
from saleshouse.operators.dedup import latest_per_key
from saleshouse.operators.versions import close_versions
from saleshouse.plans.silver import customer_rank_order, product_version_order
from saleshouse.sources import feeds
from saleshouse.sources.schemas import bronze_schema


def sourced_rows(lines: DataFrame, table: str) -> DataFrame:
    """The well-formed rows of a bronze table, each with the line that it came from as ``source``."""
    schema = bronze_schema(table)
    good = feeds.data_lines(lines).filter((F.col("table_name") == table) & feeds.rejection_reason(schema).isNull())
    return good.select(F.struct(*feeds.LINE_COLUMNS).alias("source"), *feeds.typed_fields(schema))


def in_line_order() -> list[Column]:
    return [F.col("source.file"), F.col("source.line_no")]


def current_products(products: DataFrame) -> DataFrame:
    """The current versions of products.  Of equal rows as many are current as the version chain leaves open, the first ones."""
    chained = close_versions(products, match_key("prd_key"), product_version_order(), "prd_start_dt", "closed_on")
    equal = Window.partitionBy(*(c for c in products.columns if c != "source"))
    counted = chained.withColumns({
        "current": F.count_if(F.col("closed_on").isNull()).over(equal),
        "place": F.row_number().over(equal.orderBy(*in_line_order())),
    })
    return counted.filter("place <= current")


def product_sources(lines: DataFrame) -> DataFrame:
    """``product`` (the key that order lines name), ``role`` and ``source`` of the lines behind each product."""
    current = current_products(sourced_rows(lines, "crm_prd_info")).select(
        match_key(sales_key_of("prd_key")).alias("product"), match_key(category_id_of("prd_key")).alias("category"), "source")
    categories = sourced_rows(lines, "erp_px_cat_g1v2").select(match_key("id").alias("category"), "source")
    own = current.select("product", F.lit("product").alias("role"), "source")
    return own.union(current.select("product", "category").distinct().join(categories, "category").select("product", F.lit("category"), "source"))


def customer_sources(lines: DataFrame) -> DataFrame:
    """``customer`` (the id that order lines name), ``role`` and ``source`` of the lines behind each customer."""
    known = sourced_rows(lines, "crm_cust_info").filter("cst_id IS NOT NULL")
    kept = latest_per_key(known, "cst_id", customer_rank_order() + in_line_order())
    kept = kept.select(F.col("cst_id").alias("customer"), match_key("cst_key").alias("number"), "source")
    erp = {"demographics": ("erp_cust_az12", strip_prefix_ci("cid", "NAS")), "location": ("erp_loc_a101", remove_all("cid", "-"))}
    found = kept.select("customer", F.lit("customer").alias("role"), "source")
    for role, (table, number) in erp.items():
        rows = sourced_rows(lines, table).select(match_key(number).alias("number"), "source")
        found = found.union(kept.select("customer", "number").join(rows, "number").select("customer", F.lit(role), "source"))
    return found


def sales_lineage(lines: DataFrame) -> DataFrame:
    """For each well-formed order line the CSV lines behind its row of the sales fact, one row for each.

    ``role`` tells what a line gave: 'sales' is the order line itself, 'product' and 'category' describe what was sold,
    'customer', 'demographics' and 'location' who bought it.  Roles without a match are absent.  Of equal rows of which cleaning
    keeps one, the first by file and line counts.  A line sent twice is traced twice."""
    sales = sourced_rows(lines, "crm_sales_details").select(
        "source.file", "source.line_no", F.col("sls_ord_num").alias("sales_order_number"), "source",
        match_key("sls_prd_key").alias("product"), F.col("sls_cust_id").alias("customer"))
    sold = ["file", "line_no", "sales_order_number", "role", "source"]
    traced = sales.withColumn("role", F.lit("sales")).select(*sold)
    for key, sources in (("product", product_sources(lines)), ("customer", customer_sources(lines))):
        traced = traced.union(sales.drop("source").join(sources, key).select(*sold))
    return traced.select(*sold[:4], F.col("source.file").alias("source_file"), F.col("source.line_no").alias("source_line_no"), F.col("source.line").alias("source_line"))
