"""Steps that keep large tables small on their way: what they pass on, and that their results are whole."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from saleshouse.plans import analyses, cube, gold, quality
from tests.conftest import rows


def test_cube_counts_leave_one_row_per_group(spark):
    # Made-up lines: order A lies in two categories, order B has no country, and each has a line without an order number.
    lines = [("A", date(2015, 1, 1), "X", "F", "p"), ("A", date(2015, 1, 1), "X", "F", "q"), ("B", date(2015, 1, 1), None, "X", "q"), (None, date(2015, 1, 1), "Y", "F", "q")]
    df = spark.createDataFrame(lines, "who string, order_month date, country string, gender string, category string")
    counts = {r["group_id"]: r["n"] for r in cube.counted_once(df, "who", "n").collect()}
    groups = {tuple(r[c] for c in cube.GROUP): r["group_id"] for r in cube.in_all_groups(df).collect()}
    want = {}
    for subset in cube.SUBSETS:
        for who, *values in lines:
            named = dict(zip(cube.ATTRIBUTES, values))
            want.setdefault((",".join(subset), *(named[a] if a in subset else None for a in cube.ATTRIBUTES)), set()).update({who} - {None})
    assert {g: counts.get(i, 0) for g, i in groups.items()} == {g: len(found) for g, found in want.items()}
    assert len(set(groups.values())) == len(groups)


def test_reach_needs_little_space_for_products_with_few_customers(spark):
    # Made-up lines: product 1 has 3 customers, product 2 none, and product 3 has 20,000.
    few = spark.createDataFrame([(1, 7), (1, 8), (1, 9), (1, 9), (1, None), (2, None)], "product_key long, customer_key long")
    fact = few.union(spark.range(20_000).select(F.lit(3).cast("long"), "id")).withColumn("sales_order_date", F.lit(date(2015, 1, 1)))
    reach = analyses.approx_product_reach(fact)
    found = {r[0]: (r[1], r[2]) for r in reach.collect()}
    assert found[1] == (5, 3) and found[2] == (1, 0)
    assert found[3][0] == 20_000 and abs(found[3][1] - 20_000) <= 1_000
    # A plain hash aggregation would hold a sketch of full size for every product.
    assert "ObjectHashAggregate" in reach._jdf.queryExecution().executedPlan().toString()


def test_flat_sales_meet_each_dimension_once(spark):
    # Made-up rows: product P is there twice, customer 9 and product Z are unknown.
    day, blank = date(2015, 1, 1), [None] * 7
    dim_p = spark.createDataFrame([(1, 11, "P", "one", "c", "x", "y", "Yes", 5, day), (2, 12, "p ", "two", None, None, None, None, 6, day)],
                                  "product_key long, product_id long, product_number string, product_name string, product_category_id string, "
                                  "category string, subcategory string, maintainence string, cost int, start_date date")
    dim_c = spark.createDataFrame([(1, 7, "K", "Ann", "Lee", "Peru", "F", "M", day, day)],
                                  "customer_key long, customer_id long, customer_number string, first_name string, last_name string, "
                                  "country string, gender string, marital_status string, birth_date date, create_date date")
    lines = [("A", "P", 7, day, day, day, 10, 1, 10), ("B", "P", 9, None, day, day, 20, 2, 10), ("C", "Z", 7, day, day, day, None, 1, 30), ("C", None, None, *blank[:6])]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, "
                                         "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    flat = gold.flat_sales(sales, dim_p, dim_c)
    want = gold.sales_data_mart(gold.StarSchema(dim_c, dim_p, gold.fact_sales(sales, dim_p, dim_c)))
    assert flat.columns == want.columns and rows(flat) == rows(want) and flat.count() == 6
    assert flat._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 2


def groups_are_whole_before_they_are_held(plan: str) -> bool:
    """Whether no grouping with several rows per task runs before its rows are dealt out."""
    first_step = [line for line in plan.splitlines() if "Aggregate" in line or "REPARTITION_BY_NUM" in line][-1]
    return "REPARTITION_BY_NUM" in first_step


def test_repeated_lines_are_dealt_out_before_they_are_counted(spark):
    # Made-up lines: one is there three times, one twice with NULLs, and two differ by a space only.
    lines = [("A", "p", 1)] * 3 + [(None, "p", None)] * 2 + [("B", "p", 1), ("B", "p ", 1)]
    repeated = quality.repeated_sales_lines(spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string, sls_sales int"))
    assert rows(repeated) == rows(spark.createDataFrame([("A", "p", 1, 3), (None, "p", None, 2)], "a string, b string, c int, d long"))
    assert groups_are_whole_before_they_are_held(repeated._jdf.queryExecution().executedPlan().toString())


def test_customers_and_orders_are_counted_apart(spark, monkeypatch):
    # Made-up lines: order A is shared by two customers, order C has no customer, and a line has no order number.
    day, kept = date(2015, 1, 1), []
    lines = [("A", 1, day, 5), ("A", 1, day, 6), ("A", 2, day, None), ("B", 3, day, 7), ("C", None, day, 8), (None, 3, day, 9), ("D", 4, None, 99)]
    fact = spark.createDataFrame(lines, "sales_order_number string, customer_key long, sales_order_date date, total_sales int")
    people = [(1, "Peru", date(1980, 1, 1), "F"), (2, "PERU ", date(1980, 1, 1), "F"), (3, None, None, None), (4, "Cuba", None, "M")]
    dim = spark.createDataFrame(people, "customer_key long, country string, birth_date date, gender string")
    monkeypatch.setattr(analyses, "stored", lambda df: kept.append(df) or df)
    by_country = analyses.country_sales(fact, dim)
    assert rows(by_country) == rows(spark.createDataFrame([("PERU ", 2, 1, 11), (None, 1, 2, 24)], "a string, b long, c long, d long"))
    by_age = {r["gender"]: tuple(r)[2:] for r in analyses.age_group_gender_sales(fact, dim, day).collect()}
    assert by_age == {"F": (2, 1, 11), None: (1, 2, 24)}
    assert all(groups_are_whole_before_they_are_held(df._jdf.queryExecution().executedPlan().toString()) for df in kept) and len(kept) == 2
    assert "Expand" not in by_country._jdf.queryExecution().executedPlan().toString()
