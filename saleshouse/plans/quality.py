"""Data-quality jobs: validation, profiling, repeated rows, key conflicts and reconciliation.

Each check is a single pass (or a single aggregation) over the tables it inspects.  Checks that
produce one row per rule or per column compute all rules in one aggregate and unpivot the result,
instead of scanning the table once per rule.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.functions.arithmetic import safe_ratio_pct
from saleshouse.functions.bands import age_group
from saleshouse.functions.dates import parse_yyyymmdd, year_diff
from saleshouse.functions.text import match_key
from saleshouse.operators.dealing import dealt
from saleshouse.operators.versions import close_versions
from saleshouse.plans.silver import SILVER_SALES_NAMES, product_version_order, silver_sales_columns
from saleshouse.sources.schemas import BRONZE_TABLES, bronze_schema

SALES_DATE_FIELDS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def _decimal_length(c: str):
    return F.length(F.col(c).cast("string"))


def strict_date_failures(col_name: str):
    """Condition under which the strict sales load rejects a date field.

    An order date fails when it is neither NULL nor 0, has at least eight characters and is not a
    real ``yyyymmdd`` day; a ship or due date fails when it is not 0, has exactly eight characters
    and is not a real day.  Other values are silently nulled by the lenient load.
    """
    v = F.col(col_name)
    not_a_day = parse_yyyymmdd(v).isNull()
    n = _decimal_length(col_name)
    if col_name == "sls_order_dt":
        return v.isNotNull() & (v != 0) & (n >= 8) & not_a_day
    return (v != 0) & (n == 8) & not_a_day


def strict_sales_date_check(crm_sales_details: DataFrame) -> DataFrame:
    """Every bronze order line and date field that would make the strict load fail."""
    failing = F.filter(
        F.array(*[F.when(strict_date_failures(c), F.lit(c)) for c in SALES_DATE_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return crm_sales_details.select("*", F.explode(failing).alias("field"))


class StrictDateError(ValueError):
    """Raised by the strict sales load when a date field is not a real day."""


def assert_strict_sales_dates(crm_sales_details: DataFrame) -> None:
    """Fails when any line would be rejected by the strict load (reads until the first failure)."""
    bad = strict_sales_date_check(crm_sales_details).limit(1).collect()
    if bad:
        row = bad[0]
        raise StrictDateError(f"order line {row['sls_ord_num']!r}: {row['field']} = {row[row['field']]} is not a date")


SALES_RULES = [
    "order_date_nulled",
    "ship_date_nulled",
    "due_date_nulled",
    "sales_changed",
    "price_changed",
    "sales_null",
    "price_null",
    "ship_before_order",
    "customer_id_missing",
]


def sales_quality_summary(crm_sales_details: DataFrame) -> DataFrame:
    """Lines whose values the silver sales rules change, null or flag, one row per rule."""
    both = crm_sales_details.select(
        *[F.col(c).alias(f"raw_{c}") for c in crm_sales_details.columns],
        *[expr.alias(f"clean_{n}") for expr, n in zip(silver_sales_columns(), SILVER_SALES_NAMES)],
    )

    def nulled(c):
        return F.col(f"raw_{c}").isNotNull() & F.col(f"clean_{c}").isNull()

    def changed(c):
        return ~F.col(f"raw_{c}").eqNullSafe(F.col(f"clean_{c}"))

    order, ship = F.col("clean_sls_order_dt"), F.col("clean_sls_ship_dt")
    rules = {
        "order_date_nulled": nulled("sls_order_dt"),
        "ship_date_nulled": nulled("sls_ship_dt"),
        "due_date_nulled": nulled("sls_due_dt"),
        "sales_changed": changed("sls_sales"),
        "price_changed": changed("sls_price"),
        "sales_null": F.col("clean_sls_sales").isNull(),
        "price_null": F.col("clean_sls_price").isNull(),
        "ship_before_order": order.isNotNull() & ship.isNotNull() & (ship < order),
        "customer_id_missing": F.col("raw_sls_cust_id").isNull() | (F.col("raw_sls_cust_id") <= 0),
    }
    counts = both.agg(*[F.count_if(rules[r]).alias(r) for r in SALES_RULES])
    return _unpivot_counts(counts, SALES_RULES, "rule", "line_count")


def _unpivot_counts(one_row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(n).cast("long").alias(value_col)) for n in names])
    return one_row.select(F.inline(pairs))


def customer_dedup_audit(crm_cust_info: DataFrame) -> DataFrame:
    """Customer ids delivered in several rows: rows received, distinct rows, the create date the
    silver table keeps (the latest; NULL only when all are NULL) and the rows it drops."""
    row = F.struct(*[F.col(c) for c in crm_cust_info.columns])
    per_id = (
        crm_cust_info.filter(F.col("cst_id").isNotNull())
        .groupBy("cst_id")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct(row).alias("distinct_rows"),
            F.max("cst_create_date").alias("kept_create_date"),
        )
        .filter(F.col("raw_rows") > 1)
    )
    return per_id.select(
        "cst_id", "raw_rows", "distinct_rows", "kept_create_date",
        (F.col("raw_rows") - F.lit(1)).alias("dropped_rows"),
    )


def product_end_date_conflicts(crm_prd_info: DataFrame) -> DataFrame:
    """Product versions whose delivered end date disagrees with the rebuilt one."""
    chained = close_versions(
        crm_prd_info, match_key("prd_key"), product_version_order(), "prd_start_dt", "rebuilt_end_date"
    )
    rows = chained.select(
        "prd_id",
        "prd_key",
        F.col("prd_start_dt").cast("date").alias("start_date"),
        F.col("prd_end_dt").cast("date").alias("source_end_date"),
        "rebuilt_end_date",
    ).filter(~F.col("source_end_date").eqNullSafe(F.col("rebuilt_end_date")))
    issue = (
        F.when(F.col("source_end_date") < F.col("start_date"), "inverted")
        .when(F.col("rebuilt_end_date").isNull(), "closed_but_latest")
        .when(F.col("source_end_date").isNull(), "open_but_superseded")
        .otherwise("different")
    )
    return rows.withColumn("issue", issue)


def _profile_one(name: str, df: DataFrame) -> DataFrame:
    schema = bronze_schema(name)
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f.name).cast("string").alias("value"),
                (
                    (F.trim(F.col(f.name)) == "") if f.dataType.typeName() == "string" else F.lit(False)
                ).alias("blank"),
            )
            for f in schema.fields
        ]
    )
    return df.select(F.lit(name).alias("table_name"), F.inline(cells))


def bronze_profile(bronze: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blank texts and exact distinct values of every column of every bronze table.

    The tables are unpivoted into (table, column, value) cells and profiled in one aggregation;
    a single distinct aggregate is planned as two hash aggregations, which combine map-side.
    """
    cells = None
    for name in BRONZE_TABLES:
        part = _profile_one(name, bronze[name])
        cells = part if cells is None else cells.unionByName(part)
    profile = cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.count_if(F.col("blank")).alias("blank_count"),
        F.count_distinct("value").alias("distinct_count"),
    )
    # An empty table has no cells, so the columns come from the schemas.
    columns = [(name, f.name) for name in BRONZE_TABLES for f in bronze_schema(name).fields]
    every = bronze[BRONZE_TABLES[0]].sparkSession.createDataFrame(columns, "table_name string, column_name string")
    return every.join(profile, ["table_name", "column_name"], "left").na.fill(0).select(
        "table_name", "column_name", "row_count", "null_count", "blank_count", "distinct_count"
    )


def repeated_sales_lines(crm_sales_details: DataFrame) -> DataFrame:
    """Order lines delivered more than once with identical values in every field."""
    cols = crm_sales_details.columns
    return (
        dealt(crm_sales_details, *cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def erp_key_conflicts(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers whose key matches several ERP demographics or location rows."""
    demo = demographics.groupBy(match_key("cid").alias("__k")).agg(F.count(F.lit(1)).alias("demographic_rows"))
    loc = locations.groupBy(match_key("cid").alias("__k")).agg(F.count(F.lit(1)).alias("location_rows"))
    joined = (
        customers.select("cst_id", "cst_key", match_key("cst_key").alias("__k"))
        .join(demo, "__k", "left")
        .join(loc, "__k", "left")
        .select(
            "cst_id",
            "cst_key",
            F.coalesce("demographic_rows", F.lit(0)).alias("demographic_rows"),
            F.coalesce("location_rows", F.lit(0)).alias("location_rows"),
        )
    )
    conflicts = joined.filter((F.col("demographic_rows") > 1) | (F.col("location_rows") > 1))
    return conflicts.withColumn(
        "dimension_rows",
        F.greatest(F.col("demographic_rows"), F.lit(1)) * F.greatest(F.col("location_rows"), F.lit(1)),
    )


def orphan_sales(fact: DataFrame) -> DataFrame:
    """Fact lines without a product, a customer or both, by reason and order year."""
    p_null, c_null = F.col("product_key").isNull(), F.col("customer_key").isNull()
    reason = F.when(p_null & c_null, "neither").when(p_null, "no_product").when(c_null, "no_customer")
    return (
        fact.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("reason", F.year("sales_order_date").alias("order_year"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("total_sales").alias("total_sales"))
    )


def unmatched_product_categories(dim_product: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids of current products with no entry in the category lookup."""
    lookup = categories.select(match_key("id").alias("__id_k")).distinct()
    missing = dim_product.join(lookup, match_key("product_category_id") == F.col("__id_k"), "left_anti")
    return missing.groupBy(match_key("product_category_id").alias("__k")).agg(
        F.min("product_category_id").alias("product_category_id"), F.count(F.lit(1)).alias("product_count")
    ).select("product_category_id", "product_count")


def fact_reconciliation(sales: DataFrame, fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Line counts and sales totals of the silver order lines against the fact, and the number of
    lines that the dimension lookups multiply.

    The silver side and the fact side are each reduced to one row and stacked; a final global
    aggregate folds the two rows into one, with no cross join.
    """
    prod_rows = dim_product.groupBy(match_key("product_number").alias("__pk")).agg(F.count(F.lit(1)).alias("__p"))
    cust_rows = dim_customer.groupBy(F.col("customer_id").alias("__cid")).agg(F.count(F.lit(1)).alias("__c"))
    annotated = (
        sales.withColumn("__pk", match_key("sls_prd_key"))
        .join(prod_rows, "__pk", "left")
        .join(cust_rows, F.col("sls_cust_id") == F.col("__cid"), "left")
    )
    multiplied = (F.coalesce("__p", F.lit(0)) > 1) | (F.coalesce("__c", F.lit(0)) > 1)
    silver_side = annotated.agg(
        F.count(F.lit(1)).alias("silver_lines"),
        F.lit(None).cast("long").alias("fact_lines"),
        F.count_if(multiplied).alias("multiplied_lines"),
        F.sum("sls_sales").alias("silver_sales"),
        F.lit(None).cast("long").alias("fact_sales_total"),
    )
    fact_side = fact.agg(
        F.lit(None).cast("long").alias("silver_lines"),
        F.count(F.lit(1)).alias("fact_lines"),
        F.lit(None).cast("long").alias("multiplied_lines"),
        F.lit(None).cast("long").alias("silver_sales"),
        F.sum("total_sales").alias("fact_sales_total"),
    )
    stacked = silver_side.unionByName(fact_side)
    return stacked.agg(
        *[F.max(c).alias(c) for c in ["silver_lines", "fact_lines", "multiplied_lines", "silver_sales", "fact_sales_total"]]
    )


CUSTOMER_PROFILE_ATTRIBUTES = ["country", "gender", "marital_status", "age_group"]


def customer_dimension_profile(dim_customer: DataFrame, as_of: date) -> DataFrame:
    """Customer dimension rows per value of country, gender, marital status and age group."""
    with_band = dim_customer.withColumn("age_group", age_group(year_diff("birth_date", F.lit(as_of))))
    cells = F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in CUSTOMER_PROFILE_ATTRIBUTES]
    )
    return (
        with_band.select(F.inline(cells))
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def sales_with_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each cleaned order line with the product version valid on its order date.

    An equi-join on the normalised sales key plus a range condition on the validity dates.  The
    version history is a catalogue that Spark broadcasts while it is under the size limit; above
    it the join shuffles on the sales key, where adaptive execution splits a hot product's
    partition.
    """
    versions = products.select(
        match_key("prd_sl_key").alias("__sk"),
        F.col("prd_start_dt").alias("__start"),
        F.col("prd_end_dt").alias("__end"),
        "prd_id",
        "prd_nm",
        "prd_cost",
        "prd_line",
    )
    d = F.col("sls_order_dt")
    cond = (
        (match_key("sls_prd_key") == F.col("__sk"))
        & (F.col("__start") <= d)
        & (F.col("__end").isNull() | (F.col("__end") >= d))
    )
    joined = sales.join(versions, cond, "left")
    return joined.select(*sales.columns, "prd_id", "prd_nm", "prd_cost", "prd_line")


def product_cost_changes(crm_prd_info: DataFrame) -> DataFrame:
    """Cost of each product version against the preceding version of the same product."""
    w = Window.partitionBy(match_key("prd_key")).orderBy(*product_version_order())
    rows = crm_prd_info.select(
        "prd_key",
        "prd_id",
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.date_sub(F.lead("prd_start_dt").over(w).cast("date"), 1).alias("prd_end_dt"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        F.lag(F.coalesce(F.col("prd_cost"), F.lit(0))).over(w).alias("previous_cost"),
    )
    change = F.col("prd_cost") - F.col("previous_cost")
    return rows.select(
        "*",
        change.alias("cost_change"),
        F.when(change > 0, "Increase").when(change < 0, "Decrease").otherwise("Same").alias("change_flag"),
    )


def product_line_repairs(crm_sales_details: DataFrame) -> DataFrame:
    """Per product sales key (case and trailing spaces ignored): order lines, lines whose dates or
    amounts the silver rules null or change, and their rounded percentage share, to rank the
    feed's quality by product.  ``too_large_lines`` are those whose repaired amount is NULL only because it exceeds
    the column's 32 bits.  One aggregation over raw and cleaned values of each line."""
    both = crm_sales_details.select(
        *[F.col(c).alias(f"raw_{c}") for c in crm_sales_details.columns],
        *[expr.alias(f"clean_{n}") for expr, n in zip(silver_sales_columns(), SILVER_SALES_NAMES)],
    )
    nulled = [F.col(f"raw_{c}").isNotNull() & F.col(f"clean_{c}").isNull() for c in SALES_DATE_FIELDS]
    changed = [~F.col(f"raw_{c}").eqNullSafe(F.col(f"clean_{c}")) for c in ("sls_sales", "sls_price")]
    repaired = nulled[0] | nulled[1] | nulled[2] | changed[0] | changed[1]
    too_large = F.col("clean_sls_sales").isNull() & F.col("raw_sls_price").isNotNull() & F.col("raw_sls_quantity").isNotNull()
    per_key = both.groupBy(match_key("raw_sls_prd_key").alias("__k")).agg(
        F.min("raw_sls_prd_key").alias("sls_prd_key"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(repaired).alias("repaired_lines"),
        F.count_if(too_large).alias("too_large_lines"),
    )
    return per_key.select(
        "sls_prd_key", "lines", "repaired_lines", "too_large_lines", safe_ratio_pct("repaired_lines", "lines").alias("repaired_pct")
    )
