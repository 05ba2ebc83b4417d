"""Streaming jobs resume after a stop and end equal to the batch jobs."""

from __future__ import annotations

import os

from saleshouse.plans import analyses, silver
from saleshouse.sources.tables import read_bronze
from saleshouse.sources.warehouse import Warehouse
from saleshouse.streaming import sales_stream
from tests.conftest import rows


def test_streams_resume_and_match_batch_results(spark, scratch, tiny):
    sales = read_bronze(spark, tiny, "crm_sales_details")
    first, second = sales.randomSplit([0.5, 0.5], seed=3)
    feed = os.path.join(scratch, "stream-feed")
    first.write.parquet(f"{feed}/part=1")
    out = os.path.join(scratch, "stream-out")
    wh, clean_ckpt = Warehouse(spark, f"{out}/warehouse"), f"{out}/ck-silver"
    month_sink, month_ckpt = f"{out}/monthly", f"{out}/ck-monthly"
    source = f"{feed}/part=*"
    sales_stream.start_sales_cleaning(wh, source, clean_ckpt, "feed").awaitTermination()
    sales_stream.start_monthly_sales(spark, source, month_sink, month_ckpt).awaitTermination()
    second.write.parquet(f"{feed}/part=2")
    for _ in range(2):
        sales_stream.start_sales_cleaning(wh, source, clean_ckpt, "feed").awaitTermination()
        sales_stream.start_monthly_sales(spark, source, month_sink, month_ckpt).awaitTermination()
    cleaned = wh.read("silver", "crm_sales_details")
    assert rows(cleaned) == rows(silver.silver_sales(sales))
    monthly = sales_stream.latest_monthly_sales(spark, month_sink)
    expected = sales_stream.monthly_totals(silver.silver_sales(sales))
    assert rows(monthly) == rows(expected)
    assert len(rows(monthly)) == analyses.late_shipments(silver.silver_sales(sales)).count()
