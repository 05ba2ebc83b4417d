"""Incremental merges equal full rebuilds, whatever the batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from saleshouse.plans import merges, silver
from saleshouse.sources.tables import read_all_bronze, read_bronze
from saleshouse.sources.warehouse import Warehouse
from tests.conftest import rows


def batches(df, n, seed):
    tag = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(n))
    return [df.filter(tag == i) for i in range(n)]


def test_customer_upserts_equal_the_silver_table(spark, scratch, tiny):
    cust = read_bronze(spark, tiny, "crm_cust_info")
    store = merges.customer_store(Warehouse(spark, f"{scratch}/merge-cust"), buckets=8)
    parts = batches(cust, 3, 7)
    merged = merges.merge_customer_batches(store, [("b2", parts[2]), ("b0", parts[0]), ("b1", parts[1])])
    assert rows(merged) == rows(silver.silver_customers(cust))
    store.merge(parts[0])
    assert rows(store.read()) == rows(silver.silver_customers(cust))


def test_product_history_matches_a_rebuild_after_every_batch(spark, scratch, tiny):
    prd = read_bronze(spark, tiny, "crm_prd_info")
    store = merges.product_store(Warehouse(spark, f"{scratch}/merge-prd"), buckets=8)
    parts = batches(prd, 3, 11)
    seen = None
    for i, part in enumerate(parts):
        store.merge(part, f"b{i}")
        seen = part if seen is None else seen.unionByName(part)
        assert rows(store.read()) == rows(silver.silver_products(seen))
    store.merge(parts[0], "b0")
    assert rows(store.read()) == rows(silver.silver_products(prd))


def test_a_merge_rewrites_only_touched_buckets(spark, scratch, tiny):
    prd = read_bronze(spark, tiny, "crm_prd_info")
    store = merges.product_store(Warehouse(spark, f"{scratch}/merge-buckets"), buckets=16)
    store.merge(prd, "all")
    before = dict(store.current().parts)
    one_key = prd.limit(1).select("prd_key").collect()[0][0]
    store.merge(prd.filter(F.col("prd_key") == one_key).limit(1), "again")
    after = dict(store.current().parts)
    changed = [p for p in after if p not in before]
    assert len(changed) == 1 and len(after) == len(before)


def test_merges_continue_a_loaded_table_and_a_reload_keeps_them(spark, scratch, tiny):
    wh, all_bronze = Warehouse(spark, f"{scratch}/merge-loaded"), read_all_bronze(spark, tiny)
    for table, make, clean in [("crm_cust_info", merges.customer_store, silver.silver_customers), ("crm_prd_info", merges.product_store, silver.silver_products)]:
        raw = all_bronze[table]
        first, second, third = batches(raw, 3, 5)
        snaps = [wh.write(first, "bronze", table), wh.write(clean(first), "silver", table)]
        wh.publish(snaps)
        store = make(wh, buckets=4)
        store.merge(second, "second")
        store.merge(third, "third")
        assert rows(wh.read("silver", table)) == rows(clean(raw)) == rows(clean(wh.read("bronze", table)))
        assert wh.read("silver", table).columns == clean(raw).columns
