"""Deliveries to a running warehouse against full rebuilds."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from saleshouse.plans import gold, loads, reports, silver
from saleshouse.sources.schemas import BRONZE_TABLES, LOAD_STAMP_COLUMN
from saleshouse.sources.tables import read_all_bronze, read_feed_lines_table
from saleshouse.sources.warehouse import Warehouse
from tests.conftest import rows

AS_OF, LOADED = date(2015, 7, 1), datetime(2015, 7, 1, 6, 0, 0)


@pytest.fixture(scope="module")
def bronze(spark, tiny):
    return read_all_bronze(spark, tiny)


@pytest.fixture(scope="module")
def lines(spark, tiny, bronze):
    """The delivery, with made-up ERP rows that replace earlier ones and one that replaces none."""
    cid = bronze["erp_loc_a101"].where("cid IS NOT NULL").first()["cid"]
    more = [("source_erp/loc_a101_900.csv", n, x) for n, x in enumerate(["CID,CNTRY", f"{cid.lower()} ,Peru", f"-{cid},Chile", ",Cuba"], 1)]
    return read_feed_lines_table(spark, tiny).unionByName(spark.createDataFrame(more, "file string, line_no bigint, line string"))


def contents(wh):
    """All rows of the warehouse, without load stamps and surrogate keys."""
    layer = {t: wh.read("silver", t).drop(LOAD_STAMP_COLUMN) for t in BRONZE_TABLES}
    star = gold.StarSchema(*(wh.read("gold", t) for t in ("dim_customer_info", "dim_product_info", "fact_sales")))
    found = {**layer, "mart": gold.sales_data_mart(star), "customers": star.dim_customer.drop("customer_key")}
    found |= {t: wh.read("report", t).drop("customer_key", "product_key") for t in loads.REPORT_TABLES}
    return {name: rows(df) for name, df in found.items()}


def conformed(table, cid):
    """The key of an ERP row as plain Python."""
    if cid is None:
        return None
    cid = cid[3:] if table == "erp_cust_az12" and cid[:3].upper() == "NAS" else cid
    return (cid.replace("-", "") if table == "erp_loc_a101" else cid).rstrip(" ").upper()


def test_a_stored_warehouse_opens_by_name_in_a_new_session(spark, scratch, bronze):
    wh = Warehouse(spark, f"{scratch}/wh-open")
    loads.store_tables(wh, bronze, AS_OF, LOADED)
    other = Warehouse(spark.newSession(), wh.root)
    for _ in range(2):
        found = dict(map(tuple, loads.open_warehouse(other).collect()))
        assert found == {f"{'gold' if layer == 'report' else layer}.{t}": s.row_count for (layer, t), s in wh.everything().items() if layer != "bronze"}
    assert len(found) == 11
    assert other.spark.sql("SELECT count(*) FROM gold.customer_report").first()[0] == found["gold.customer_report"]
