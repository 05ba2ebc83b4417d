"""Warehouse jobs on small tables built here, covering the rules' edge cases."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from saleshouse.plans import analyses, gold, quality, reports, silver
from saleshouse.sources.schemas import bronze_schema
from tests.conftest import rows

D = date


def bronze(spark, table, data):
    return spark.createDataFrame(data, bronze_schema(table))


def test_newest_customer_row_wins_and_null_ids_are_dropped(spark):
    cust = bronze(spark, "crm_cust_info", [
        (1, "K1", " Ann ", "Lee", "M", "f", D(2000, 1, 1)),
        (1, "K1", "Old", "Lee", "S", "m", D(2001, 1, 1)),
        (1, "K1", "Newest", "Lee", "S", "m", None),
        (None, "K9", "NoId", "X", "M", "F", D(2005, 1, 1)),
        (2, "K2", "b", "B", "S", "M", D(2003, 3, 3)),
        (2, "K2", "a", "B", "S", "M", D(2003, 3, 3)),
    ])
    out = rows(silver.silver_customers(cust))
    assert out == [
        (1, "K1", "Old", "Lee", "Single", "Male", D(2001, 1, 1)),
        (2, "K2", "a", "B", "Single", "Male", D(2003, 3, 3)),
    ]


def test_product_versions_end_the_day_before_the_next_start(spark):
    prd = bronze(spark, "crm_prd_info", [
        (1, "AB-CD-P1", "p", None, "M ", datetime(1999, 3, 1), datetime(1990, 1, 1)),
        (2, "ab-cd-p1 ", "p", 5, "x", datetime(2000, 3, 1, 10, 30), None),
        (3, "AB-CD-P2", "q", -4, None, datetime(2001, 1, 1), datetime(1995, 1, 1)),
    ])
    out = {r["prd_id"]: r for r in silver.silver_products(prd).collect()}
    assert out[1]["prd_end_dt"] == D(2000, 2, 29)
    assert out[2]["prd_end_dt"] is None and out[2]["prd_start_dt"] == D(2000, 3, 1)
    assert out[3]["prd_end_dt"] is None and out[3]["prd_cost"] == -4
    assert out[1]["prd_cost"] == 0 and out[1]["prd_line"] == "Mountain" and out[2]["prd_line"] == "Unknown"
    assert out[1]["prd_cat_id"] == "AB_CD" and out[1]["prd_sl_key"] == "P1"


def test_silver_sales_keeps_every_line(spark):
    sales = bronze(spark, "crm_sales_details", [
        ("SO1", "P1", 1, 20200229, 0, 2020022, 10, 1, 10),
        ("SO1", "P1", 1, 20200229, 0, 2020022, 10, 1, 10),
        ("SO2", None, None, None, 20210230, 20210101, None, None, None),
    ])
    out = silver.silver_sales(sales).collect()
    assert len(out) == 3
    assert out[0]["sls_order_dt"] == D(2020, 2, 29) and out[0]["sls_ship_dt"] is None and out[0]["sls_due_dt"] is None
    assert out[2]["sls_ship_dt"] is None and out[2]["sls_due_dt"] == D(2021, 1, 1)


def _star(spark, sales_rows, loc_rows=None):
    cust = bronze(spark, "crm_cust_info", [(1, "K1", "Ann", "Lee", "M", "F", D(2010, 1, 1))])
    demo = bronze(spark, "erp_cust_az12", [("NASK1", D(1990, 5, 5), "Female")])
    loc = bronze(spark, "erp_loc_a101", loc_rows or [("K-1", "DE")])
    prd = bronze(spark, "crm_prd_info", [(7, "AA-BB-P1", "Bike", 100, "R", datetime(2010, 1, 1), None)])
    cat = bronze(spark, "erp_px_cat_g1v2", [("AA_BB", "Bikes", "Road", "Yes")])
    sales = bronze(spark, "crm_sales_details", sales_rows)
    s = silver.silver_tables(
        {"crm_cust_info": cust, "erp_cust_az12": demo, "erp_loc_a101": loc, "crm_prd_info": prd,
         "erp_px_cat_g1v2": cat, "crm_sales_details": sales},
        D(2015, 1, 1),
    )
    return gold.build_star(s)


def test_repeated_erp_keys_multiply_dimension_and_fact_rows(spark):
    star = _star(spark, [("SO1", "P1", 1, 20120101, 20120108, 20120113, 10, 1, 10)], [("K-1", "DE"), ("K1", "US")])
    dim = star.dim_customer.collect()
    assert sorted(r["customer_key"] for r in dim) == [1, 2]
    assert sorted(r["country"] for r in dim) == ["Germany", "United States of America"]
    assert star.fact.count() == 2


def test_orphan_lines_form_one_report_row_with_a_space_for_a_name(spark):
    star = _star(spark, [
        ("SO1", "P1", 1, 20120101, 0, 0, 10, 1, 10),
        ("SO1", "P1", 1, 20120101, 0, 0, 10, 1, 10),
        ("SO2", "NOPE", 99, 20120301, 0, 0, 5, 1, 5),
        ("SO3", "P1", 99, 0, 0, 0, 5, 1, 5),
    ])
    cr = {r["customer_key"]: r for r in reports.customer_report(star.fact, star.dim_customer, D(2015, 1, 1)).collect()}
    assert cr[None]["customer_name"] == " " and cr[None]["total_orders"] == 1
    assert cr[1]["total_orders"] == 1 and cr[1]["all_time_sales"] == 20 and cr[1]["age"] == 25
    pr = {r["product_key"]: r for r in reports.product_report(star.fact, star.dim_product, D(2015, 1, 1)).collect()}
    assert pr[1]["total_orders"] == 2 and pr[None]["total_orders"] == 1


def test_yearly_moving_average_truncates_twice(spark):
    fact = spark.createDataFrame(
        [(D(2010, 1, 1), 10, 1), (D(2010, 6, 1), 11, 1), (D(2011, 1, 1), 13, 1)],
        "sales_order_date date, price int, total_sales int",
    )
    out = analyses.yearly_cumulative_sales(fact).orderBy("order_year").collect()
    assert [r["moving_average_price"] for r in out] == [10, 11]
    assert [r["cumulative_sales"] for r in out] == [2, 3]


def test_monthly_running_totals(spark):
    fact = spark.createDataFrame(
        [(D(2010, 12, 5), 10), (D(2011, 1, 5), 20), (D(2011, 2, 5), 5), (None, 100)],
        "sales_order_date date, total_sales int",
    )
    by = {reset: [r[2] for r in analyses.monthly_sales(fact, reset).orderBy("order_date").collect()]
          for reset in ("month", "year", None)}
    assert by == {"month": [10, 20, 5], "year": [10, 20, 25], None: [10, 30, 35]}


def test_previous_year_is_the_previous_year_with_sales(spark):
    fact = spark.createDataFrame(
        [(1, D(1998, 1, 1), 10), (1, D(2000, 1, 1), 11)], "product_key long, sales_order_date date, total_sales int"
    )
    dim = spark.createDataFrame([(1, "Bike")], "product_key long, product_name string")
    out = analyses.product_yearly_performance(fact, dim).collect()
    assert [(r["avg_sales"], r["sales_flag"], r["previous_year_sales"], r["year_to_year_flag"]) for r in out] == [
        (10, "Same", None, "Same"),
        (10, "Higher", 10, "Increase"),
    ]


def test_category_share_text(spark):
    fact = spark.createDataFrame(
        [(1, 4, 4, None), (2, 3, 3, None), (3, 1, 1, None)],
        "product_key long, total_sales int, price int, sales_order_date date",
    )
    dim = spark.createDataFrame([(1, "A"), (2, "b"), (3, "B ")], "product_key long, category string")
    out = rows(analyses.category_share(fact, dim))
    assert out == [("A", 4, "50 %"), ("B ", 4, "50 %")]


def test_strict_check_lists_each_failing_field(spark):
    sales = bronze(spark, "crm_sales_details", [
        ("SO1", "P", 1, 202102011, 20210230, 20210101, 1, 1, 1),
        ("SO2", "P", 1, 2021021, 2021021, 0, 1, 1, 1),
    ])
    out = [(r["sls_ord_num"], r["field"]) for r in quality.strict_sales_date_check(sales).collect()]
    assert out == [("SO1", "sls_order_dt"), ("SO1", "sls_ship_dt")]


def test_dedup_audit_counts_distinct_rows_with_nulls_equal(spark):
    cust = bronze(spark, "crm_cust_info", [
        (1, "K1", None, "L", "M", "F", None),
        (1, "K1", None, "L", "M", "F", None),
        (1, "K1", "A", "L", "M", "F", D(2001, 1, 1)),
        (2, "K2", "B", "L", "M", "F", None),
    ])
    out = rows(quality.customer_dedup_audit(cust))
    assert out == [(1, 3, 2, D(2001, 1, 1), 2)]


def test_profile_counts_blank_text_only(spark, tiny):
    from saleshouse.sources.tables import read_all_bronze

    prof = {(r["table_name"], r["column_name"]): r for r in quality.bronze_profile(read_all_bronze(spark, tiny)).collect()}
    assert prof[("crm_sales_details", "sls_sales")]["blank_count"] == 0
    assert len(prof) == 32
    assert {r["row_count"] for k, r in prof.items() if k[0] == "crm_sales_details"} == {5240}


def test_product_version_lookup_uses_validity_ranges(spark):
    sales = silver.silver_sales(bronze(spark, "crm_sales_details", [
        ("SO1", "p1", 1, 20000101, 0, 0, 1, 1, 1),
        ("SO2", "P1", 1, 19990401, 0, 0, 1, 1, 1),
        ("SO3", "P1", 1, 0, 0, 0, 1, 1, 1),
    ]))
    prd = silver.silver_products(bronze(spark, "crm_prd_info", [
        (1, "AB-CD-P1", "old", 1, "M", datetime(1999, 3, 1), None),
        (2, "AB-CD-P1", "new", 2, "M", datetime(2000, 1, 1), None),
    ]))
    out = {r["sls_ord_num"]: r["prd_id"] for r in quality.sales_with_product_version(sales, prd).collect()}
    assert out == {"SO1": 2, "SO2": 1, "SO3": None}


def test_top_products_keep_five_per_category(spark):
    fact = spark.createDataFrame(
        [(k, D(2010, 1, 1), k * 10) for k in range(1, 8)], "product_key long, sales_order_date date, total_sales int"
    )
    dim = spark.createDataFrame([(k, f"p{k}", "Bikes" if k < 7 else None) for k in range(1, 8)],
                                "product_key long, product_name string, category string")
    out = analyses.top_products_by_category(fact, dim).collect()
    assert sorted((r["category"], r["sales_rank"], r["product_key"]) for r in out if r["category"]) == [
        ("Bikes", i, 7 - i) for i in range(1, 6)
    ]
    assert [r["product_key"] for r in out if r["category"] is None] == [7]


def test_no_python_udfs_in_plans(spark, tiny):
    from saleshouse import jobs

    for name in ["customer_report", "product_report", "fact_sales", "bronze_quarantine", "sales_quality_summary"]:
        plan = getattr(jobs, name)(spark, tiny)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_silver_sales_is_a_single_projection_without_shuffle(spark, tiny):
    from saleshouse import jobs

    plan = jobs.silver_sales(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_reports_scan_only_the_columns_they_use(spark, tiny):
    from saleshouse import jobs

    plan = jobs.late_shipments(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "sls_ord_num" not in plan and "sls_prd_key" not in plan


def test_key_filter_reaches_the_scan(spark, tiny):
    from saleshouse import jobs

    plan = jobs.silver_customers(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan


def test_dense_keys_match_a_global_numbering(spark):
    from saleshouse.operators.keys import dense_keys

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("a"), (F.col("id") % 3).alias("b"))
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    want = sorted((r["a"], r["b"]) for r in df.collect())
    keyed = dense_keys(df, order, "k", num_partitions=7)
    got = [(r["a"], r["b"], r["k"]) for r in keyed.orderBy("k").collect()]
    assert [(a, b) for a, b, _ in got] == want
    assert [k for _, _, k in got] == list(range(1, 5001))


def test_dimensions_follow_a_replaced_source(spark, scratch):
    from saleshouse.operators.keys import dense_keys

    path = f"{scratch}/replaced"
    for n in (9, 4):
        spark.range(n).write.mode("overwrite").parquet(path)
        assert dense_keys(spark.read.parquet(path), [F.col("id")], "k").count() == n


def test_amounts_are_the_lines_of_the_fact(spark, tiny):
    from saleshouse import jobs

    amounts = jobs.amounts_from_tables(spark, tiny)
    fact = jobs.star_from_tables(spark, tiny).fact.select(amounts.columns)
    assert rows(amounts) == rows(fact)


def test_results_survive_repartitioning(spark, tiny):
    from saleshouse import jobs
    from saleshouse.plans import analyses as a

    star = jobs.star_from_tables(spark, tiny)
    once = rows(a.country_sales(star.fact, star.dim_customer))
    again = rows(a.country_sales(star.fact.repartition(13), star.dim_customer.repartition(3)))
    assert once == again


def test_silver_jobs_have_the_silver_schemas(spark, tiny):
    from saleshouse import jobs
    from saleshouse.sources.schemas import silver_schema

    produced = jobs.silver_from_tables(spark, tiny)
    for table, df in produced.items():
        want = [(f.name, f.dataType.simpleString()) for f in silver_schema(table).fields]
        assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == want, table


def test_reports_are_queryable_by_name(spark, tiny):
    from saleshouse import jobs

    n = jobs.customer_report(spark, tiny).count()
    assert spark.sql("SELECT count(*) FROM customer_report").collect()[0][0] == n
    m = jobs.product_report(spark, tiny).count()
    assert spark.sql("SELECT count(*) FROM product_report").collect()[0][0] == m
