"""Runnable jobs: each takes a Spark session and the folder holding the source tables.

These are the entry points a scheduler calls.  Each reads the Parquet tables it needs from
``base_dir`` (``<base_dir>/<table>.parquet``), builds the silver and gold relations lazily, and
returns the job's result as a DataFrame; nothing is collected to the Spark driver.  Reports that
depend on "today" take ``as_of`` from the session setting ``saleshouse.asOf`` (ISO date) when it
is set, else from the current date, so a rerun for a given day is reproducible.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from saleshouse.plans import analyses, gold, lineage, loads, predictions, quality, reports, silver
from saleshouse.sources import feeds
from saleshouse.sources.tables import read_all_bronze, read_bronze, read_feed_lines_table
from saleshouse.sources.warehouse import Warehouse
from saleshouse.streaming import sales_stream

AS_OF_SETTING = "saleshouse.asOf"


def report_date(spark: SparkSession, as_of: date | None = None) -> date:
    """The business date reports are computed for."""
    if as_of is not None:
        return as_of
    configured = spark.conf.get(AS_OF_SETTING, None)
    return date.fromisoformat(configured) if configured else date.today()


def silver_from_tables(spark: SparkSession, base_dir: str, as_of: date | None = None) -> dict[str, DataFrame]:
    return silver.silver_tables(read_all_bronze(spark, base_dir), report_date(spark, as_of))


def star_from_tables(spark: SparkSession, base_dir: str, as_of: date | None = None) -> gold.StarSchema:
    return gold.build_star(silver_from_tables(spark, base_dir, as_of))


def amounts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact's lines without surrogate keys."""
    return gold.fact_amounts(silver_from_tables(spark, base_dir))


# --- silver ------------------------------------------------------------------------------------


def silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.silver_customers(read_bronze(spark, base_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.silver_products(read_bronze(spark, base_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.silver_sales(read_bronze(spark, base_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    return silver.silver_demographics(read_bronze(spark, base_dir, "erp_cust_az12"), report_date(spark, as_of))


def silver_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.silver_locations(read_bronze(spark, base_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.silver_categories(read_bronze(spark, base_dir, "erp_px_cat_g1v2"))


# --- gold --------------------------------------------------------------------------------------


def dim_customer_info(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    s = silver_from_tables(spark, base_dir, as_of)
    return gold.dim_customer_info(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_product_info(spark: SparkSession, base_dir: str) -> DataFrame:
    s = silver_from_tables(spark, base_dir)
    return gold.dim_product_info(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    return star_from_tables(spark, base_dir, as_of).fact


# --- reports -----------------------------------------------------------------------------------


def customer_report(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """The customer report, also published to the session as the view ``customer_report``."""
    d = report_date(spark, as_of)
    star = star_from_tables(spark, base_dir, d)
    report = reports.customer_report(star.fact, star.dim_customer, d)
    report.createOrReplaceTempView("customer_report")
    return report


def product_report(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """The product report, also published to the session as the view ``product_report``."""
    d = report_date(spark, as_of)
    star = star_from_tables(spark, base_dir, d)
    report = reports.product_report(star.fact, star.dim_product, d)
    report.createOrReplaceTempView("product_report")
    return report


def customer_metrics(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    d = report_date(spark, as_of)
    star = star_from_tables(spark, base_dir, d)
    return reports.customer_metrics(star.fact, star.dim_customer, d)


def product_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_from_tables(spark, base_dir)
    return reports.product_metrics(star.fact, star.dim_product)


# --- analyses ----------------------------------------------------------------------------------


def yearly_cumulative_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.yearly_cumulative_sales(amounts_from_tables(spark, base_dir))


def monthly_cumulative_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.monthly_cumulative_sales(amounts_from_tables(spark, base_dir))


def monthly_running_sales_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.monthly_running_sales_by_year(amounts_from_tables(spark, base_dir))


def monthly_running_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.monthly_running_sales(amounts_from_tables(spark, base_dir))


def monthly_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.monthly_order_value(amounts_from_tables(spark, base_dir))


def product_yearly_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_from_tables(spark, base_dir)
    return analyses.product_yearly_performance(star.fact, star.dim_product)


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_from_tables(spark, base_dir)
    return analyses.category_share(star.fact, star.dim_product)


def subcategory_share_within_category(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_from_tables(spark, base_dir)
    return analyses.subcategory_share_within_category(star.fact, star.dim_product)


def category_yearly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_from_tables(spark, base_dir)
    return analyses.category_yearly_sales(star.fact, star.dim_product)


def yearly_price_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_from_tables(spark, base_dir)
    return analyses.yearly_price_by_category(star.fact, star.dim_product)


def cost_range_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.cost_range_distribution(dim_product_info(spark, base_dir))


def top_products_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_from_tables(spark, base_dir)
    return analyses.top_products_by_category(star.fact, star.dim_product)


def product_line_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    s = silver_from_tables(spark, base_dir)
    star = gold.build_star(s)
    return analyses.product_line_sales(star.fact, star.dim_product, s["crm_prd_info"])


def product_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.product_segment_counts(star_from_tables(spark, base_dir).fact)


def customer_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.customer_segment_counts(star_from_tables(spark, base_dir).fact)


def segment_sales_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.segment_sales_share(star_from_tables(spark, base_dir).fact)


def country_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_from_tables(spark, base_dir)
    return analyses.country_sales(star.fact, star.dim_customer)


def age_group_gender_sales(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    d = report_date(spark, as_of)
    star = star_from_tables(spark, base_dir, d)
    return analyses.age_group_gender_sales(star.fact, star.dim_customer, d)


def customer_yearly_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.customer_yearly_spend(star_from_tables(spark, base_dir).fact)


def first_order_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.first_order_cohorts(star_from_tables(spark, base_dir).fact)


def yearly_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.yearly_active_customers(star_from_tables(spark, base_dir).fact)


def approx_product_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.approx_product_reach(star_from_tables(spark, base_dir).fact)


def approx_monthly_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.approx_monthly_orders(silver_sales(spark, base_dir))


def late_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.late_shipments(silver_sales(spark, base_dir))


# --- data quality ------------------------------------------------------------------------------


def strict_sales_date_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.strict_sales_date_check(read_bronze(spark, base_dir, "crm_sales_details"))


def sales_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.sales_quality_summary(read_bronze(spark, base_dir, "crm_sales_details"))


def customer_dedup_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.customer_dedup_audit(read_bronze(spark, base_dir, "crm_cust_info"))


def product_end_date_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.product_end_date_conflicts(read_bronze(spark, base_dir, "crm_prd_info"))


def bronze_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.bronze_profile(read_all_bronze(spark, base_dir))


def repeated_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repeated_sales_lines(read_bronze(spark, base_dir, "crm_sales_details"))


def erp_key_conflicts(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    s = silver_from_tables(spark, base_dir, as_of)
    return quality.erp_key_conflicts(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def orphan_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_sales(star_from_tables(spark, base_dir).fact)


def unmatched_product_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unmatched_product_categories(
        dim_product_info(spark, base_dir), read_bronze(spark, base_dir, "erp_px_cat_g1v2")
    )


def fact_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    s = silver_from_tables(spark, base_dir)
    star = gold.build_star(s)
    return quality.fact_reconciliation(s["crm_sales_details"], star.fact, star.dim_product, star.dim_customer)


def customer_dimension_profile(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    d = report_date(spark, as_of)
    return quality.customer_dimension_profile(dim_customer_info(spark, base_dir, d), d)


def sales_with_product_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.sales_with_product_version(silver_sales(spark, base_dir), silver_products(spark, base_dir))


def product_cost_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.product_cost_changes(read_bronze(spark, base_dir, "crm_prd_info"))


# --- raw feeds ---------------------------------------------------------------------------------


def bronze_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.bronze_quarantine(read_feed_lines_table(spark, base_dir))


def ingest_sales_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.ingest_sales_feed(read_feed_lines_table(spark, base_dir))


def sales_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.sales_lineage(read_feed_lines_table(spark, base_dir))


# --- stored loads ------------------------------------------------------------------------------


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def load_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the delivery in ``<base_dir>/feed_lines.parquet`` into the bronze layer."""
    return loads.load_bronze(Warehouse(spark), read_feed_lines_table(spark, base_dir))


def load_silver(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Cleans the bronze tables in ``base_dir`` into the silver layer."""
    bronze = read_all_bronze(spark, base_dir)
    return loads.load_silver(Warehouse(spark), report_date(spark, as_of), _now(), bronze=bronze)


def build_gold(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Builds and publishes the star schema from the silver jobs over the tables in ``base_dir``."""
    return loads.build_gold(Warehouse(spark), silver_from_tables(spark, base_dir, as_of))


def warehouse_refresh(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Runs the delivery in ``<base_dir>/feed_lines.parquet`` through every layer."""
    lines = read_feed_lines_table(spark, base_dir)
    return loads.warehouse_refresh(Warehouse(spark), lines, report_date(spark, as_of), _now())


# --- streams -----------------------------------------------------------------------------------


def sales_feed_source(base_dir: str) -> str:
    """The order-line feed of ``base_dir`` as a streaming source (a glob of its Parquet files)."""
    return f"{base_dir.rstrip('/')}/crm_sales_details*.parquet"


def sales_stream_to_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_stream.sales_stream_to_silver(spark, sales_feed_source(base_dir))


def monthly_sales_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_stream.monthly_sales_stream(spark, sales_feed_source(base_dir))


# --- order habits ------------------------------------------------------------------------------


def customer_reactivation(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    d = report_date(spark, as_of)
    return analyses.customer_reactivation(star_from_tables(spark, base_dir, d).fact, d)


def order_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.order_size_distribution(amounts_from_tables(spark, base_dir))


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_from_tables(spark, base_dir)
    return analyses.product_price_history(star.fact, star.dim_product)


def product_line_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.product_line_repairs(read_bronze(spark, base_dir, "crm_sales_details"))


# --- for BI tools and merchandising ------------------------------------------------------------


def sales_data_mart(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Publishes one flat sales table, ``gold.sales_data_mart``, and returns it."""
    cleaned = silver_from_tables(spark, base_dir, as_of)
    star = gold.build_star(cleaned)
    return loads.publish_data_mart(Warehouse(spark), gold.flat_sales(cleaned["crm_sales_details"], star.dim_product, star.dim_customer))


def sales_cube(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Publishes sales by month, country, gender and category with all subtotals, ``gold.sales_cube``, and returns them."""
    cleaned = silver_from_tables(spark, base_dir, as_of)
    star = gold.build_star(cleaned)
    lines = gold.fact_lines(cleaned["crm_sales_details"], star.dim_product, star.dim_customer, ["category"], ["country", "gender"])
    return loads.publish_sales_cube(Warehouse(spark), lines)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_from_tables(spark, base_dir)
    return analyses.products_bought_together(star.fact, star.dim_product)


# --- outlook -----------------------------------------------------------------------------------


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_from_tables(spark, base_dir)
    return predictions.product_demand_forecast(star.fact, star.dim_product)


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_from_tables(spark, base_dir)
    return predictions.product_recommendations(star.fact, star.dim_product)


def customer_value_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_from_tables(spark, base_dir)
    return predictions.customer_value_forecast(star.fact, star.dim_customer)
