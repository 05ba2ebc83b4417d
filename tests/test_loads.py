"""Stored loads: snapshots, publication, reruns and failures."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from saleshouse.plans import loads
from saleshouse.plans.quality import StrictDateError
from saleshouse.sources.tables import read_all_bronze, read_feed_lines_table
from saleshouse.sources.warehouse import ConflictError, Warehouse

AS_OF, LOADED = date(2015, 7, 1), datetime(2015, 7, 1, 6, 0, 0)


@pytest.fixture()
def wh(spark, scratch, request):
    return Warehouse(spark, f"{scratch}/wh-{request.node.name}")


def test_bronze_load_counts_and_quarantine(spark, wh, tiny):
    lines = read_feed_lines_table(spark, tiny)
    audit = {r["table_name"]: r for r in loads.load_bronze(wh, lines).collect()}
    assert set(audit) == {"crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
                          "erp_px_cat_g1v2"}
    for table, r in audit.items():
        assert wh.read("bronze", table).count() == r["rows_loaded"]
    quarantined = loads.read_quarantine(wh).count()
    assert quarantined == sum(r["rows_rejected"] for r in audit.values()) > 0
    wh.register_all()
    assert spark.table("bronze.crm_sales_details").count() == audit["crm_sales_details"]["rows_loaded"]


def test_silver_rerun_changes_only_the_stamp(spark, wh, tiny):
    bronze = read_all_bronze(spark, tiny)
    first = loads.load_silver(wh, AS_OF, LOADED, bronze=bronze).collect()
    a = wh.read("silver", "crm_sales_details")
    loads.load_silver(wh, AS_OF, datetime(2015, 7, 2), bronze=bronze)
    b = wh.read("silver", "crm_sales_details")
    assert a.drop("dwh_create_date").exceptAll(b.drop("dwh_create_date")).count() == 0
    assert {r[0] for r in b.select("dwh_create_date").distinct().collect()} == {datetime(2015, 7, 2)}
    got = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in first}
    assert got["crm_sales_details"][0] == got["crm_sales_details"][1] == 5240
    assert got["crm_cust_info"][1] == bronze["crm_cust_info"].select("cst_id").dropna().distinct().count()


def test_failed_load_keeps_previous_tables_and_records_the_error(spark, wh, tiny):
    bronze = read_all_bronze(spark, tiny)
    loads.load_silver(wh, AS_OF, LOADED, bronze=bronze)
    before = wh.current("silver", "crm_sales_details")
    bad = dict(bronze)
    # Made-up failure: a date column that does not parse aborts the sales load.
    bad["crm_sales_details"] = bronze["crm_sales_details"].withColumn(
        "sls_order_dt", F.when(F.lit(True), F.lit(20200101) + F.col("sls_order_dt") * 0)
    )
    bad["crm_sales_details"] = bad["crm_sales_details"].withColumn(
        "sls_order_dt", F.lit(202001011).cast("int")
    )
    with pytest.raises(StrictDateError):
        loads.load_silver(wh, AS_OF, LOADED, bronze=bad, strict=True)
    assert wh.current("silver", "crm_sales_details") == before
    audit = loads.read_audit(wh).filter("status = 'failed'").collect()
    assert audit and "sls_order_dt" in audit[0]["error"]


def test_gold_keys_agree_with_the_stored_dimensions(spark, wh, tiny):
    from saleshouse import jobs

    counts = {r["relation_name"]: r["row_count"] for r in loads.build_gold(wh, jobs.silver_from_tables(spark, tiny)).collect()}
    fact, dim_c = wh.read("gold", "fact_sales"), wh.read("gold", "dim_customer_info")
    assert counts["fact_sales"] == fact.count()
    keys = [r[0] for r in dim_c.select("customer_key").collect()]
    assert sorted(keys) == list(range(1, counts["dim_customer_info"] + 1))
    orphans = fact.join(dim_c, "customer_key", "left_anti").filter("customer_key IS NOT NULL").count()
    assert orphans == 0


def test_refresh_restarts_without_duplicates(spark, wh, tiny):
    lines = read_feed_lines_table(spark, tiny)
    first = sorted(tuple(r) for r in loads.warehouse_refresh(wh, lines, AS_OF, LOADED, run_id="r1").collect())
    again = sorted(tuple(r) for r in loads.warehouse_refresh(wh, lines, AS_OF, LOADED, run_id="r1").collect())
    fresh = sorted(tuple(r) for r in loads.warehouse_refresh(wh, lines, AS_OF, LOADED, run_id="r2").collect())
    assert first == again == fresh
    assert len(first) == 17


def test_a_restart_reads_its_own_tables_after_another_load(spark, wh, tiny, monkeypatch):
    lines = read_feed_lines_table(spark, tiny)
    whole = sorted(tuple(r) for r in loads.warehouse_refresh(wh, lines, AS_OF, LOADED, run_id="whole").collect())
    with monkeypatch.context() as m:
        m.setattr(loads, "build_gold", lambda *a: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            loads.warehouse_refresh(wh, lines, AS_OF, LOADED, run_id="stopped")
    loads.warehouse_refresh(wh, lines.limit(50), AS_OF, LOADED, run_id="other")
    resumed = loads.warehouse_refresh(wh, lines, AS_OF, LOADED, run_id="stopped")
    assert sorted(tuple(r) for r in resumed.collect()) == whole


def test_concurrent_publications_all_arrive(spark, wh):
    def publish(i):
        wh.write_and_publish(spark.range(i + 1), "bronze", f"t{i}", f"run{i}")
        audit = loads.Audit(wh, f"run{i}", "bronze")
        audit.add(f"t{i}")
        audit.save()

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(publish, range(12)))
    assert {t: s.row_count for t, s in wh.current_layer("bronze").items()} == {f"t{i}": i + 1 for i in range(12)}
    assert loads.read_audit(wh).count() == 12


def test_only_one_of_several_merges_at_once_is_published(spark, wh):
    first = wh.write_and_publish(spark.range(3), "gold", "merged")

    def merge(i):
        snap = wh.write(spark.range(10 + i), "gold", "merged")
        try:
            wh.publish([snap], based_on={("gold", "merged"): first.snapshot})
        except ConflictError:
            return None
        return snap.row_count

    with ThreadPoolExecutor(6) as pool:
        done = [n for n in pool.map(merge, range(6)) if n]
    assert [wh.current("gold", "merged").row_count] == done


def test_names_show_all_folders_and_private_stores_leave_them_alone(spark, scratch):
    main = Warehouse(spark)
    first = main.write_and_publish(spark.range(5), "gold", "named")
    more = main.write(spark.range(3), "gold", "named")
    main.publish([more.with_parts(first.parts + more.parts)], based_on={("gold", "named"): first.snapshot})
    assert spark.table("gold.named").count() == 8
    Warehouse(spark, f"{scratch}/private").write_and_publish(spark.range(1), "gold", "named")
    assert spark.table("gold.named").count() == 8
    with pytest.raises(ConflictError):
        main.publish([more], based_on={("gold", "named"): first.snapshot})


def test_a_csv_folder_is_reported_file_by_file(spark, wh, tmp_path):
    # Made-up delivery with one malformed line and one file of no feed.
    (tmp_path / "erp").mkdir()
    (tmp_path / "erp" / "loc_a101_000.csv").write_text("CID,CNTRY\r\nK-1,Peru\r\n\nK-2\r\n")
    (tmp_path / "erp" / "loc_a101_001.csv").write_text("CID,CNTRY\nK-3,Chile")
    (tmp_path / "notes.txt").write_text("title\na\n\nb\n")
    for _ in range(2):
        report = sorted(tuple(r) for r in loads.load_csv_folder(wh, str(tmp_path)).collect())
        assert report == [
            ("erp/loc_a101_000.csv", "erp_loc_a101", 1, 1, "loaded"),
            ("erp/loc_a101_001.csv", "erp_loc_a101", 1, 0, "loaded"),
            ("notes.txt", None, 0, 2, "unknown_file"),
        ]
        assert sorted(r["cid"] for r in wh.read("bronze", "erp_loc_a101").collect()) == ["K-1", "K-3"]
