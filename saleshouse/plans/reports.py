"""Customer and product reports and the per-key metrics behind them.

Both reports use dated fact lines only.  The fact is first reduced to one row per surrogate key
(partial aggregation runs before the shuffle, so a customer holding a large share of all lines
ships one partial row per map task), and only then joined to the dimension for its attributes:
the join sees one row per key instead of one row per line.  Lines without a key form one group
with a NULL key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.functions.arithmetic import int_div, round2
from saleshouse.functions.bands import age_group, customer_segment, full_name, product_segment
from saleshouse.functions.dates import month_diff, year_diff


def dated_lines(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("sales_order_date").isNotNull())


def customer_aggregates(fact: DataFrame) -> DataFrame:
    """Per customer key: distinct orders and products, sums, first and last order dates."""
    return dated_lines(fact).groupBy("customer_key").agg(
        F.count_distinct("sales_order_number").alias("total_orders"),
        F.sum("total_sales").alias("all_time_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("product_key").alias("total_products"),
        F.min("sales_order_date").alias("first_order_date"),
        F.max("sales_order_date").alias("last_order_date"),
    )


def _customer_attributes(dim_customer: DataFrame, as_of: date) -> DataFrame:
    return dim_customer.select(
        "customer_key",
        "customer_number",
        full_name("first_name", "last_name").alias("customer_name"),
        year_diff("birth_date", F.lit(as_of)).cast("int").alias("age"),
        "country",
        "gender",
        "marital_status",
    )


def _with_customer_attributes(aggs: DataFrame, dim_customer: DataFrame, as_of: date) -> DataFrame:
    attrs = _customer_attributes(dim_customer, as_of)
    joined = aggs.join(attrs, "customer_key", "left")
    # Lines without a customer have no dimension row; their name is still the joining space.
    return joined.withColumn("customer_name", F.coalesce("customer_name", full_name(F.lit(None), F.lit(None))))


def customer_metrics(fact: DataFrame, dim_customer: DataFrame, as_of: date) -> DataFrame:
    """Per-customer aggregates including the attributes the report groups on but does not show."""
    m = _with_customer_attributes(customer_aggregates(fact), dim_customer, as_of)
    return m.select(
        "customer_key",
        "customer_number",
        "customer_name",
        "age",
        "country",
        "gender",
        "marital_status",
        "total_orders",
        "all_time_sales",
        "total_quantity",
        "last_order_date",
        "total_products",
        month_diff("first_order_date", "last_order_date").cast("int").alias("lifespan"),
    )


def customer_report(fact: DataFrame, dim_customer: DataFrame, as_of: date) -> DataFrame:
    """KPIs, age group and spend segment per customer with a dated sale."""
    m = customer_metrics(fact, dim_customer, as_of)
    sales, lifespan = F.col("all_time_sales"), F.col("lifespan")
    return m.select(
        "customer_key",
        "customer_number",
        "customer_name",
        "age",
        age_group("age").alias("age_group"),
        customer_segment(lifespan, sales).alias("customer_segment"),
        "last_order_date",
        month_diff("last_order_date", F.lit(as_of)).cast("int").alias("recency_in_months"),
        "total_orders",
        "all_time_sales",
        "total_quantity",
        "total_products",
        "lifespan",
        F.when(sales == 0, F.lit(0).cast("long")).otherwise(int_div(sales, "total_orders")).alias("avg_order_value"),
        F.when(lifespan == 0, sales).otherwise(int_div(sales, lifespan)).alias("avg_monthly_spend"),
    )


def product_aggregates(fact: DataFrame) -> DataFrame:
    """Per product key: lines, sums, distinct customers, first and last sale, mean unit price."""
    unit_price = F.col("total_sales").cast("double") / F.nullif(F.col("quantity"), F.lit(0)).cast("double")
    return dated_lines(fact).groupBy("product_key").agg(
        F.count("sales_order_number").alias("total_orders"),
        F.sum("total_sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantitiy"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.min("sales_order_date").alias("first_sale_date"),
        F.max("sales_order_date").alias("last_sale_date"),
        round2(F.avg(unit_price)).alias("avg_selling_price"),
    )


def product_metrics(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per-product aggregates including the distinct customer count the report leaves out."""
    attrs = dim_product.select("product_key", "product_name", "category", "subcategory", "cost")
    m = product_aggregates(fact).join(attrs, "product_key", "left")
    return m.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "total_orders",
        "total_sales",
        "total_quantitiy",
        "total_customers",
        month_diff("first_sale_date", "last_sale_date").cast("int").alias("lifespan"),
        "last_sale_date",
        "avg_selling_price",
    )


def product_report(fact: DataFrame, dim_product: DataFrame, as_of: date) -> DataFrame:
    """KPIs and performance segment per product with a dated sale."""
    m = product_metrics(fact, dim_product)
    sales, orders, lifespan = F.col("total_sales"), F.col("total_orders"), F.col("lifespan")
    return m.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "last_sale_date",
        month_diff("last_sale_date", F.lit(as_of)).cast("int").alias("recency_in_months"),
        product_segment(sales).alias("product_segment"),
        "total_orders",
        "total_sales",
        "total_quantitiy",
        "lifespan",
        "avg_selling_price",
        F.when(orders == 0, F.lit(0).cast("long")).otherwise(int_div(sales, orders)).alias("average_selling_value"),
        F.when(lifespan == 0, sales).otherwise(int_div(sales, lifespan)).alias("average_monthly_revenue"),
    )
