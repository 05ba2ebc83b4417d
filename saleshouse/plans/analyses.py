"""Analyses over the star schema: time series, shares, segments, cohorts and rankings.

Every analysis reduces the fact before it touches a dimension or a window: lines are first
aggregated to one row per surrogate key (and period), then joined to the dimension for the
attribute they are grouped on, and only the resulting per-period series is windowed.  Windows
without a partition therefore see one row per year or month, never raw lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.functions.arithmetic import int_div, pct_text, round2, safe_ratio_pct
from saleshouse.functions.bands import age_group, cost_range, customer_segment, product_segment, trend_flag
from saleshouse.functions.dates import first_of_month, first_of_year, month_diff, year_diff
from saleshouse.functions.text import match_key
from saleshouse.operators.dealing import dealt
from saleshouse.operators.stored import stored
from saleshouse.operators.windows import expanding_int_mean, group_int_mean, previous_value, running_sum
from saleshouse.plans.reports import dated_lines, product_aggregates

DATE = "sales_order_date"


def _group_display(df: DataFrame, text: str, group_cols: list[str]) -> DataFrame:
    """Replaces ``text`` by the smallest spelling of its case/space-insensitive group."""
    return df.withColumn(text, F.min(text).over(Window.partitionBy(*group_cols)))


# --- time series -----------------------------------------------------------------------------


def yearly_cumulative_sales(fact: DataFrame) -> DataFrame:
    """Yearly sales, their running total, and an expanding truncated mean of yearly mean prices."""
    yearly = dated_lines(fact).groupBy(first_of_year(DATE).alias("order_year")).agg(
        F.sum("total_sales").alias("total_sales"),
        int_div(F.sum("price"), F.count("price")).alias("avg_price"),
    )
    return yearly.select(
        "order_year",
        "total_sales",
        running_sum("total_sales", ["order_year"]).alias("cumulative_sales"),
        expanding_int_mean("avg_price", ["order_year"]).alias("moving_average_price"),
    )


def monthly_sales(fact: DataFrame, reset: str | None = "month") -> DataFrame:
    """Monthly sales with a running total that restarts every ``reset`` period.

    ``reset="month"`` restarts every month, so the running value equals the month's own sales;
    ``reset="year"`` gives a year-to-date total; ``None`` never restarts.
    """
    monthly = dated_lines(fact).groupBy(first_of_month(DATE).alias("order_date")).agg(
        F.sum("total_sales").alias("total_sales")
    )
    partition = {"month": [F.col("order_date")], "year": [F.year("order_date")], None: None}[reset]
    return monthly.select(
        "order_date",
        "total_sales",
        running_sum("total_sales", ["order_date"], partition).alias("cumulative_monthly_sales"),
    )


def monthly_cumulative_sales(fact: DataFrame) -> DataFrame:
    return monthly_sales(fact, reset="month")


def monthly_running_sales_by_year(fact: DataFrame) -> DataFrame:
    return monthly_sales(fact, reset="year")


def monthly_running_sales(fact: DataFrame) -> DataFrame:
    return monthly_sales(fact, reset=None)


def monthly_order_value(fact: DataFrame) -> DataFrame:
    """Orders, sales and truncated average order value per calendar month."""
    monthly = dated_lines(fact).groupBy(first_of_month(DATE).alias("order_month")).agg(
        F.count_distinct("sales_order_number").alias("orders"),
        F.sum("total_sales").alias("total_sales"),
    )
    sales = F.col("total_sales")
    return monthly.select(
        "order_month",
        "orders",
        "total_sales",
        F.when(sales == 0, F.lit(0).cast("long")).otherwise(int_div(sales, "orders")).alias("avg_order_value"),
    )


# --- products and categories ------------------------------------------------------------------


def product_yearly_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each product name's yearly sales against its own mean year and its previous active year."""
    per_key = (
        dated_lines(fact)
        .filter(F.col("product_key").isNotNull())
        .groupBy("product_key", F.year(DATE).alias("year"))
        .agg(F.sum("total_sales").alias("sales"))
    )
    named = per_key.join(dim_product.select("product_key", "product_name"), "product_key", "inner")
    grouped = named.groupBy(match_key("product_name").alias("__name_k"), "year").agg(
        F.min("product_name").alias("product_name"), F.sum("sales").alias("current_sales")
    )
    grouped = _group_display(grouped, "product_name", ["__name_k"])
    part = ["__name_k"]
    out = (
        grouped.withColumn("avg_sales", group_int_mean("current_sales", part))
        .withColumn("previous_year_sales", previous_value("current_sales", ["year"], part))
        .select(
            "year",
            "product_name",
            "current_sales",
            "avg_sales",
            (F.col("current_sales") - F.col("avg_sales")).alias("sales_diff"),
            "previous_year_sales",
            (F.col("current_sales") - F.col("previous_year_sales")).alias("diff_py"),
        )
    )
    return out.select(
        "year",
        "product_name",
        "current_sales",
        "avg_sales",
        "sales_diff",
        trend_flag("sales_diff", "Higher", "Lower").alias("sales_flag"),
        "previous_year_sales",
        "diff_py",
        trend_flag("diff_py").alias("year_to_year_flag"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "year")


def _sales_per_product(fact: DataFrame, dated_only: bool, by_year: bool = False) -> DataFrame:
    lines = dated_lines(fact) if dated_only else fact
    keys = ["product_key"] + ([F.year(DATE).alias("year")] if by_year else [])
    return lines.groupBy(*keys).agg(
        F.sum("total_sales").alias("total_sales"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"),
    )


def _with_product(per_product: DataFrame, dim_product: DataFrame, cols: list[str]) -> DataFrame:
    return per_product.join(dim_product.select("product_key", *cols), "product_key", "left")


def category_share(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each category's sales and its share of all sales as percentage text."""
    per_cat = (
        _with_product(_sales_per_product(fact, dated_only=False), dim_product, ["category"])
        .groupBy(match_key("category").alias("__cat_k"))
        .agg(F.min("category").alias("category"), F.sum("total_sales").alias("total_sales"))
    )
    grand = F.sum("total_sales").over(Window.partitionBy())
    return per_cat.select(
        "category", "total_sales", pct_text(safe_ratio_pct("total_sales", grand)).alias("part_to_whole")
    )


def subcategory_share_within_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each subcategory's sales and its rounded percentage share of its category's sales."""
    per_sub = (
        _with_product(_sales_per_product(fact, dated_only=False), dim_product, ["category", "subcategory"])
        .groupBy(match_key("category").alias("__cat_k"), match_key("subcategory").alias("__sub_k"))
        .agg(
            F.min("category").alias("category"),
            F.min("subcategory").alias("subcategory"),
            F.sum("total_sales").alias("total_sales"),
        )
    )
    per_sub = _group_display(per_sub, "category", ["__cat_k"])
    cat_total = F.sum("total_sales").over(Window.partitionBy("__cat_k"))
    return per_sub.select(
        "category", "subcategory", "total_sales", safe_ratio_pct("total_sales", cat_total).alias("share_pct")
    )


def category_yearly_sales(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each category's yearly sales against its previous year with sales."""
    per_year = (
        _with_product(_sales_per_product(fact, dated_only=True, by_year=True), dim_product, ["category"])
        .groupBy(match_key("category").alias("__cat_k"), "year")
        .agg(F.min("category").alias("category"), F.sum("total_sales").alias("total_sales"))
    )
    per_year = _group_display(per_year, "category", ["__cat_k"])
    prev = previous_value("total_sales", ["year"], ["__cat_k"])
    out = per_year.select(
        "category", "year", "total_sales", prev.alias("previous_year_sales")
    ).withColumn("diff_py", F.col("total_sales") - F.col("previous_year_sales"))
    return out.select(
        "category", "year", "total_sales", "previous_year_sales", "diff_py",
        trend_flag("diff_py").alias("year_to_year_flag"),
    )


def yearly_price_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each category's truncated mean unit price per year and its expanding mean over the years."""
    per_year = (
        _with_product(_sales_per_product(fact, dated_only=True, by_year=True), dim_product, ["category"])
        .groupBy(match_key("category").alias("__cat_k"), "year")
        .agg(
            F.min("category").alias("category"),
            int_div(F.sum("price_sum"), F.sum("price_count")).alias("avg_price"),
        )
    )
    per_year = _group_display(per_year, "category", ["__cat_k"])
    return per_year.select(
        "category", "year", "avg_price",
        expanding_int_mean("avg_price", ["year"], ["__cat_k"]).alias("moving_average_price"),
    )


def cost_range_distribution(dim_product: DataFrame) -> DataFrame:
    """Current products per cost band, fewest first."""
    banded = dim_product.select("product_key", cost_range("cost").alias("cost_range"))
    counts = banded.groupBy("cost_range").agg(F.count("product_key").alias("total_products"))
    return counts.select("total_products", "cost_range").orderBy("total_products", "cost_range")


def top_products_by_category(fact: DataFrame, dim_product: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` products by sales within each category.

    Ranking with ``row_number() <= n`` lets Spark keep only ``n`` rows per category in each map
    task before the shuffle, so a category holding most products does not overload one task.
    """
    per_product = (
        dated_lines(fact)
        .filter(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.sum("total_sales").alias("total_sales"))
    )
    named = per_product.join(
        dim_product.select("product_key", "product_name", "category"), "product_key", "left"
    )
    w = Window.partitionBy(match_key("category")).orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("product_key").asc()
    )
    ranked = named.withColumn("sales_rank", F.row_number().over(w)).filter(F.col("sales_rank") <= top_n)
    return ranked.select("category", "product_key", "product_name", "total_sales", "sales_rank")


def product_line_sales(fact: DataFrame, dim_product: DataFrame, products: DataFrame) -> DataFrame:
    """Sales by the cleaned product line of each current product version."""
    current_line = (
        products.filter(F.col("prd_end_dt").isNull())
        .groupBy("prd_id")
        .agg(F.min("prd_line").alias("product_line"))
    )
    lines_of_key = dim_product.select("product_key", F.col("product_id").alias("prd_id")).join(
        current_line, "prd_id", "left"
    )
    per_product = _sales_per_product(fact, dated_only=True)
    per_line = per_product.join(lines_of_key, "product_key", "left").groupBy("product_line").agg(
        F.count("product_key").alias("products"),
        F.sum("lines").alias("lines"),
        F.sum("total_sales").alias("total_sales"),
    )
    return per_line.select("product_line", "products", "lines", "total_sales")


def product_segment_counts(fact: DataFrame) -> DataFrame:
    """Products per performance segment, from the product report's dated sales per product."""
    per_product = product_aggregates(fact).select(
        "product_key", "total_sales", product_segment("total_sales").alias("product_segment")
    )
    keyed = F.col("product_key").isNotNull()
    return per_product.groupBy("product_segment").agg(
        F.count("product_key").alias("product_count"),
        F.sum(F.when(keyed, F.col("total_sales"))).alias("total_sales"),
    )


# --- customers ---------------------------------------------------------------------------------


def customer_spending(fact: DataFrame) -> DataFrame:
    """Per customer key over all lines, dated or not: spend, active months and segment."""
    per_customer = fact.groupBy("customer_key").agg(
        F.sum("total_sales").alias("spending"),
        month_diff(F.min(DATE), F.max(DATE)).alias("months"),
    )
    return per_customer.withColumn("customer_segment", customer_segment("months", "spending"))


def customer_segment_counts(fact: DataFrame) -> DataFrame:
    """Customers per spend and lifespan segment (lines without a customer count as 0)."""
    return customer_spending(fact).groupBy("customer_segment").agg(F.count("customer_key").alias("customer_count"))


def segment_sales_share(fact: DataFrame) -> DataFrame:
    """Each customer segment's customers, sales and rounded share of all sales."""
    per_segment = customer_spending(fact).groupBy("customer_segment").agg(
        F.count("customer_key").alias("customers"), F.sum("spending").alias("total_sales")
    )
    grand = F.sum("total_sales").over(Window.partitionBy())
    return per_segment.select(
        "customer_segment", "customers", "total_sales", safe_ratio_pct("total_sales", grand).alias("share_pct")
    )


def _orders_per_customer(fact: DataFrame) -> DataFrame:
    """Dated lines reduced to one row per customer and order number (sales summed)."""
    lines = dated_lines(fact).select("customer_key", "sales_order_number", "total_sales")
    return dealt(lines, "customer_key", "sales_order_number").groupBy("customer_key", "sales_order_number").agg(
        F.sum("total_sales").alias("total_sales")
    )


def _customers_and_orders(fact: DataFrame, labels: DataFrame, group: list[Column]) -> DataFrame:
    """Customers, orders and sales of each ``group`` of the labels that ``labels`` gives per ``customer_key``, with its smallest labels.

    Customers and orders are counted apart, each from distinct rows, so that no task holds both for all lines it read."""
    names = [c for c in labels.columns if c != "customer_key"]
    keys = [f"__group_{i}" for i in range(len(group))]
    per_order = stored(_orders_per_customer(fact))

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.join(labels, "customer_key", "left").withColumns(dict(zip(keys, group)))

    customers = grouped(per_order.select("customer_key").distinct()).groupBy(*keys).agg(
        F.count("customer_key").alias("customers"), *[F.min(c).alias(c) for c in names]
    )
    orders = dealt(grouped(per_order).select(*keys, "sales_order_number", "total_sales"), *keys, "sales_order_number")
    orders = orders.groupBy(*keys, "sales_order_number").agg(F.sum("total_sales").alias("total_sales")).groupBy(*keys).agg(
        F.count("sales_order_number").alias("orders"), F.sum("total_sales").alias("total_sales")
    )
    both = customers.unionByName(orders, allowMissingColumns=True).groupBy(*keys)
    return both.agg(*[F.min(c).alias(c) for c in names], *[F.sum(c).alias(c) for c in ("customers", "orders", "total_sales")])


def country_sales(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers, orders and sales per customer country (case and trailing spaces ignored)."""
    out = _customers_and_orders(fact, dim_customer.select("customer_key", "country"), [match_key("country")])
    return out.select("country", "customers", "orders", "total_sales")


def age_group_gender_sales(fact: DataFrame, dim_customer: DataFrame, as_of: date) -> DataFrame:
    """Customers, orders and sales by age group and stored gender."""
    attrs = dim_customer.select(
        "customer_key", age_group(year_diff("birth_date", F.lit(as_of))).alias("__age_group"), "gender"
    )
    known = F.coalesce("__age_group", age_group(F.lit(None).cast("int")))
    out = _customers_and_orders(fact, attrs, [known, F.col("gender")])
    return out.select(F.col("__group_0").alias("age_group"), F.col("__group_1").alias("gender"), "customers", "orders", "total_sales")


def customer_yearly_spend(fact: DataFrame) -> DataFrame:
    """Each customer's yearly orders and spend against the previous year with lines."""
    per_year = (
        dated_lines(fact)
        .filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key", F.year(DATE).alias("year"))
        .agg(F.count_distinct("sales_order_number").alias("orders"), F.sum("total_sales").alias("total_sales"))
    )
    prev = previous_value("total_sales", ["year"], ["customer_key"])
    out = per_year.withColumn("previous_year_sales", prev)
    return out.select(
        "customer_key", "year", "orders", "total_sales", "previous_year_sales",
        trend_flag(F.col("total_sales") - F.col("previous_year_sales")).alias("change_flag"),
    )


def _customer_lines(fact: DataFrame) -> DataFrame:
    return dated_lines(fact).filter(F.col("customer_key").isNotNull())


def first_order_cohorts(fact: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first dated order: size, orders, sales and
    first-year sales of each cohort."""
    lines = _customer_lines(fact)
    per_order = lines.groupBy("customer_key", "sales_order_number", DATE).agg(
        F.sum("total_sales").alias("total_sales")
    )
    cohort = lines.groupBy("customer_key").agg(first_of_month(F.min(DATE)).alias("cohort_month"))
    joined = per_order.join(cohort, "customer_key", "inner")
    in_first_year = F.col(DATE) < F.add_months("cohort_month", 12)
    return joined.groupBy("cohort_month").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("sales_order_number").alias("orders"),
        F.sum("total_sales").alias("total_sales"),
        F.sum(F.when(in_first_year, F.col("total_sales"))).alias("first_year_sales"),
    )


def yearly_active_customers(fact: DataFrame) -> DataFrame:
    """Active, new and returning customers per order year, with their orders and sales."""
    lines = _customer_lines(fact)
    per_order = lines.groupBy(F.year(DATE).alias("year"), "customer_key", "sales_order_number").agg(
        F.sum("total_sales").alias("total_sales")
    )
    first_year = lines.groupBy("customer_key").agg(F.year(F.min(DATE)).alias("__first_year"))
    joined = per_order.join(first_year, "customer_key", "inner")
    is_new = F.col("year") == F.col("__first_year")
    per_year = joined.groupBy("year").agg(
        F.count_distinct("customer_key").alias("active_customers"),
        F.count_distinct(F.when(is_new, F.col("customer_key"))).alias("new_customers"),
        F.count_distinct("sales_order_number").alias("orders"),
        F.sum("total_sales").alias("total_sales"),
    )
    return per_year.select(
        "year", "active_customers", "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
        "orders", "total_sales",
    )


# --- approximate distinct counts ----------------------------------------------------------------

# Relative standard deviation of the HyperLogLog++ sketches.  At 1% the 5% error budget is five
# standard deviations; the sketch is a few kilobytes per group and merges map-side.
APPROX_RSD = 0.01


# Binary logarithm of the buckets of a sketch that grows with its values: a standard error of 0.8%, in 16 KB at most.
REACH_LOG_BUCKETS = 14


def approx_product_reach(fact: DataFrame, log_buckets: int = REACH_LOG_BUCKETS) -> DataFrame:
    """Per product: exact dated line count and an estimate of distinct customers.

    Most products have few customers, and there are very many products, so each sketch takes only the space that its
    customers need."""
    per_product = dated_lines(fact).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.hll_sketch_agg("customer_key", log_buckets).alias("__customers"),
    )
    return per_product.select("product_key", "line_count", F.hll_sketch_estimate("__customers").alias("approx_customers"))


def approx_monthly_orders(sales: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per month of the cleaned order date: exact line count and estimated distinct orders and
    customers."""
    dated = sales.filter(F.col("sls_order_dt").isNotNull())
    return dated.groupBy(first_of_month("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("sls_ord_num", rsd).alias("approx_orders"),
        F.approx_count_distinct("sls_cust_id", rsd).alias("approx_customers"),
    )


# --- shipping -----------------------------------------------------------------------------------


def late_shipments(sales: DataFrame) -> DataFrame:
    """Shipping discipline per order month of the cleaned order lines."""
    order, ship, due = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    dated = sales.filter(order.isNotNull())
    return dated.groupBy(first_of_month(order).alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ship > due).alias("shipped_late"),
        F.count_if(ship < order).alias("shipped_before_order"),
        F.count_if(ship.isNull()).alias("missing_ship_date"),
        F.avg(F.datediff(ship, order).cast("double")).alias("avg_days_to_ship"),
    )


# --- order habits ------------------------------------------------------------------------------


def customer_reactivation(fact: DataFrame, as_of: date) -> DataFrame:
    """Customers with at least two distinct dated order days, their usual gap between order days
    and the days since their last order, for win-back lists.

    The mean gap between consecutive order days equals (last - first) / (days - 1), so it comes
    from one aggregation per customer with no window over a customer's orders: a customer with a
    large share of all orders costs one partial row per map task.
    """
    per_customer = (
        dated_lines(fact)
        .filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count_distinct(DATE).alias("order_days"),
            F.min(DATE).alias("first_order_date"),
            F.max(DATE).alias("last_order_date"),
            F.sum("total_sales").alias("total_sales"),
        )
        .filter(F.col("order_days") >= 2)
    )
    usual = F.datediff("last_order_date", "first_order_date").cast("double") / (F.col("order_days") - 1)
    since = F.datediff(F.lit(as_of), F.col("last_order_date"))
    return per_customer.select(
        "customer_key",
        "order_days",
        "last_order_date",
        round2(usual).alias("usual_gap_days"),
        since.alias("days_since_last_order"),
        round2(since.cast("double") / F.nullif(usual, F.lit(0.0))).alias("gap_ratio"),
        "total_sales",
    )



def order_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders per month of their first dated line by number of lines (1, 2, 3, 4 or more), with
    their sales and truncated mean order value."""
    per_order = (
        dated_lines(fact)
        .filter(F.col("sales_order_number").isNotNull())
        .groupBy("sales_order_number")
        .agg(
            F.min(DATE).alias("__first"),
            F.count(F.lit(1)).alias("__lines"),
            F.sum("total_sales").alias("__sales"),
        )
    )
    n = F.col("__lines")
    band = F.when(n == 1, "1 line").when(n == 2, "2 lines").when(n == 3, "3 lines").otherwise("4+ lines")
    out = per_order.groupBy(first_of_month("__first").alias("order_month"), band.alias("order_size")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("__sales").alias("total_sales")
    )
    return out.select("order_month", "order_size", "orders", "total_sales",
                      int_div("total_sales", "orders").alias("avg_order_value"))


def product_price_history(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each product's realised unit price per month against its current catalogue cost.

    Prices come from dated lines that carry both an amount and a quantity ("priced lines"); the
    margin is the share of those sales left after the catalogue cost of their quantity.  The
    lines are reduced to one row per product and month before the dimension join.
    """
    priced = F.col("total_sales").isNotNull() & F.col("quantity").isNotNull()
    per_month = (
        dated_lines(fact)
        .filter(F.col("product_key").isNotNull())
        .groupBy("product_key", first_of_month(DATE).alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(priced, F.col("quantity"))).alias("quantity"),
            F.sum(F.when(priced, F.col("total_sales"))).alias("total_sales"),
        )
    )
    joined = per_month.join(dim_product.select("product_key", "cost"), "product_key", "left")
    sales, qty, cost = F.col("total_sales"), F.col("quantity"), F.col("cost")
    unit_price = round2(sales.cast("double") / F.nullif(qty, F.lit(0)).cast("double"))
    margin = round2((sales - cost * qty).cast("double") * F.lit(100.0) / F.nullif(sales, F.lit(0)).cast("double"))
    return joined.select(
        "product_key", "order_month", "lines", "quantity", "total_sales",
        unit_price.alias("unit_price"), "cost", margin.alias("margin_pct"),
    )


def products_bought_together(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance (lift).

    Lines are reduced to one row per order and product first, so repeated lines pair only once.
    """
    held = stored(fact.select("sales_order_number", "product_key").dropna().distinct())
    orders_of = held.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
    named = orders_of.join(dim_product.select("product_key", "product_name"), "product_key", "left")
    other = held.select("sales_order_number", F.col("product_key").alias("other_product_key"))
    pairs = (
        held.join(other, "sales_order_number")
        .filter(F.col("product_key") < F.col("other_product_key"))
        .groupBy("product_key", "other_product_key")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    first = named.select("product_key", "product_name", F.col("orders").alias("product_orders"))
    second = named.select(
        F.col("product_key").alias("other_product_key"),
        F.col("product_name").alias("other_product_name"),
        F.col("orders").alias("other_product_orders"),
    )
    all_orders = held.agg(F.count_distinct("sales_order_number")).scalar()
    by_chance = F.col("product_orders").cast("double") * F.col("other_product_orders")
    return pairs.join(first, "product_key").join(second, "other_product_key").select(
        "product_key", "other_product_key", "product_name", "other_product_name",
        "orders_together", "product_orders", "other_product_orders",
        (F.col("orders_together") * all_orders / by_chance).alias("lift"),
    )
