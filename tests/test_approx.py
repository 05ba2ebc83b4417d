"""Approximate distinct counts stay within 5% of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from saleshouse import jobs
from saleshouse.functions.dates import first_of_month


def within(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact


def test_product_reach(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    fact = jobs.fact_sales(spark, base).filter("sales_order_date IS NOT NULL")
    exact = {r[0]: (r[1], r[2]) for r in fact.groupBy("product_key").agg(
        F.count(F.lit(1)), F.count_distinct("customer_key")).collect()}
    got = jobs.approx_product_reach(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        lines, distinct = exact[r["product_key"]]
        assert r["line_count"] == lines and within(r["approx_customers"], distinct)


def test_monthly_orders(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    sales = jobs.silver_sales(spark, base).filter("sls_order_dt IS NOT NULL")
    exact = {r[0]: r[1:] for r in sales.groupBy(first_of_month("sls_order_dt")).agg(
        F.count(F.lit(1)), F.count_distinct("sls_ord_num"), F.count_distinct("sls_cust_id")).collect()}
    for r in jobs.approx_monthly_orders(spark, base).collect():
        lines, orders, customers = exact[r["order_month"]]
        assert r["lines"] == lines
        assert within(r["approx_orders"], orders) and within(r["approx_customers"], customers)
