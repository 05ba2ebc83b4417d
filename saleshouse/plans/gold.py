"""Gold layer: the star schema of customer and product dimensions and the sales fact.

Dimensions get dense surrogate keys 1..N in a fixed order (see ``operators.keys``), and the fact
swaps the natural product and customer keys of each cleaned order line for those surrogate keys.
Sales always meet the current product version, whatever the order date.  Lookups are left joins,
so no order line is lost: an unknown product or customer leaves a NULL key, and a natural key that
matches several dimension rows (repeated ERP rows) multiplies the line, as the source does.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.functions.cleansing import resolve_gender
from saleshouse.functions.text import match_key
from saleshouse.operators.keys import dense_keys

DIM_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "gender",
    "marital_status",
    "birth_date",
    "create_date",
]

DIM_PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "product_category_id",
    "category",
    "subcategory",
    "maintainence",
    "cost",
    "start_date",
]

FACT_COLUMNS = [
    "sales_order_number",
    "product_key",
    "customer_key",
    "sales_order_date",
    "sales_ship_date",
    "sales_due_date",
    "price",
    "quantity",
    "total_sales",
]


def dim_customer_info(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers enriched with birth date, gender and country from the two ERP feeds.

    Both ERP joins use the same normalised key, so the customer side is shuffled once and the
    second join reuses that partitioning.
    """
    cust = customers.withColumn("__k", match_key("cst_key"))
    demo = demographics.select(match_key("cid").alias("__k"), "bdate", F.col("gen").alias("__erp_gen"))
    loc = locations.select(match_key("cid").alias("__k"), "cntry")
    joined = cust.join(demo, "__k", "left").join(loc, "__k", "left")
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        resolve_gender("cst_gndr", "__erp_gen").alias("gender"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )
    keyed = dense_keys(rows, [F.col(c).asc_nulls_first() for c in DIM_CUSTOMER_COLUMNS], "customer_key")
    return keyed.select("customer_key", *DIM_CUSTOMER_COLUMNS)


def dim_product_info(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (open rebuilt end date) with their category, subcategory and
    maintenance flag; the product line is not exposed."""
    current = products.filter(F.col("prd_end_dt").isNull())
    cats = categories.select(
        match_key("id").alias("__cat_k"), "cat", "subcat", F.col("maintenance").alias("maintainence")
    )
    joined = current.join(cats, match_key("prd_cat_id") == F.col("__cat_k"), "left")
    rows = joined.select(
        F.col("prd_key").alias("__prd_key"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_sl_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_cat_id").alias("product_category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintainence",
        F.col("prd_cost").alias("cost"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = [F.col(c).asc_nulls_first() for c in ["start_date", "__prd_key", *DIM_PRODUCT_COLUMNS]]
    keyed = dense_keys(rows, order, "product_key")
    return keyed.select("product_key", *DIM_PRODUCT_COLUMNS)


def fact_lines(sales: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
               product_attrs: list[str] | None = None, customer_attrs: list[str] | None = None) -> DataFrame:
    """Cleaned order lines with surrogate keys, optionally carrying dimension attributes along.

    Both lookups are left joins that Spark plans by size: a side is broadcast only while its
    estimated size (``spark.sql.autoBroadcastJoinThreshold``) or, under adaptive execution, its
    measured size (``spark.sql.adaptive.autoBroadcastJoinThreshold``) is under the limit.  The
    product catalogue normally is; a large customer dimension is sort-merge joined, and adaptive
    execution splits the partitions of hot customers (or of the NULL key) on the order-line side.
    """
    product_attrs = product_attrs or []
    customer_attrs = customer_attrs or []
    prod = dim_product.select(match_key("product_number").alias("__pk"), "product_key", *product_attrs)
    cust = dim_customer.select(F.col("customer_id").alias("__cid"), "customer_key", *customer_attrs)
    lines = sales.withColumn("__pk", match_key("sls_prd_key"))
    with_product = lines.join(prod, "__pk", "left")
    with_customer = with_product.join(cust, F.col("sls_cust_id") == F.col("__cid"), "left")
    return with_customer.select(
        F.col("sls_ord_num").alias("sales_order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("sales_order_date"),
        F.col("sls_ship_dt").alias("sales_ship_date"),
        F.col("sls_due_dt").alias("sales_due_date"),
        F.col("sls_price").alias("price"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("total_sales"),
        *product_attrs,
        *customer_attrs,
    )


def fact_sales(sales: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """The sales fact: every cleaned order line with its product and customer surrogate keys."""
    return fact_lines(sales, dim_product, dim_customer)


def _repeated(rows: DataFrame, key: str, count: str) -> DataFrame:
    """Normalised keys that several rows share, with their number of rows."""
    return rows.groupBy(match_key(key).alias("__k")).agg(F.count(F.lit(1)).alias(count)).filter(F.col(count) > 1)


def fact_amounts(silver: dict[str, DataFrame]) -> DataFrame:
    """The lines of the sales fact without their surrogate keys, for results that need neither.

    A line is there as often as in the fact: once per product and customer row that it meets.  Only keys
    that meet several rows are looked up, so both lookup sides stay small and no dimension is numbered.
    """
    one = F.lit(1).cast("long")
    customers = silver["crm_cust_info"].select(F.col("cst_id").alias("__cid"), match_key("cst_key").alias("__k"))
    customers = customers.join(_repeated(silver["erp_cust_az12"], "cid", "__d"), "__k", "left")
    customers = customers.join(_repeated(silver["erp_loc_a101"], "cid", "__l"), "__k", "left")
    per_customer = customers.groupBy("__cid").agg(
        F.sum(F.coalesce("__d", one) * F.coalesce("__l", one)).alias("__customers")
    ).filter(F.col("__customers") > 1)
    products = silver["crm_prd_info"].filter(F.col("prd_end_dt").isNull())
    products = products.select(match_key("prd_sl_key").alias("__pk"), match_key("prd_cat_id").alias("__k"))
    products = products.join(_repeated(silver["erp_px_cat_g1v2"], "id", "__c"), "__k", "left")
    per_product = products.groupBy("__pk").agg(F.sum(F.coalesce("__c", one)).alias("__products"))
    per_product = per_product.filter(F.col("__products") > 1)
    lines = silver["crm_sales_details"].withColumn("__pk", match_key("sls_prd_key")).join(per_product, "__pk", "left")
    lines = lines.join(per_customer, F.col("sls_cust_id") == F.col("__cid"), "left")
    copies = (F.coalesce("__products", one) * F.coalesce("__customers", one)).cast("int")
    return lines.select(
        F.col("sls_ord_num").alias("sales_order_number"),
        F.col("sls_order_dt").alias("sales_order_date"),
        F.col("sls_price").alias("price"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("total_sales"),
        F.explode(F.array_repeat(F.lit(True), copies)).alias("__copy"),
    ).drop("__copy")


class StarSchema(NamedTuple):
    dim_customer: DataFrame
    dim_product: DataFrame
    fact: DataFrame


def build_star(silver: dict[str, DataFrame]) -> StarSchema:
    """Both dimensions and the fact from one set of silver tables, so that keys agree."""
    dim_c = dim_customer_info(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dim_p = dim_product_info(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return StarSchema(dim_c, dim_p, fact_sales(silver["crm_sales_details"], dim_p, dim_c))


def sales_data_mart(star: StarSchema) -> DataFrame:
    """Every line of the fact with all attributes of its customer and product, NULL where it has none."""
    with_customer = star.fact.join(star.dim_customer, "customer_key", "left")
    flat = with_customer.join(star.dim_product, "product_key", "left")
    return flat.select(*FACT_COLUMNS, *DIM_CUSTOMER_COLUMNS, *DIM_PRODUCT_COLUMNS)


def flat_sales(sales: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """The rows of ``sales_data_mart``, straight from cleaned order lines.

    The lookups that find a line's keys bring the attributes along, so lines are dealt out twice and not once more per
    dimension.  Products come first: their lines lie side by side then, and repeated attributes take little space on the way
    to the customers."""
    flat = fact_lines(sales, dim_product, dim_customer, DIM_PRODUCT_COLUMNS, DIM_CUSTOMER_COLUMNS)
    return flat.select(*FACT_COLUMNS, *DIM_CUSTOMER_COLUMNS, *DIM_PRODUCT_COLUMNS)
