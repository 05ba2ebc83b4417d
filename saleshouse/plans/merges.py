"""Incremental maintenance of stored tables: customer upserts, product history merges and
appending new order lines to the sales fact.

Merged silver tables are stored as hash buckets of their key (see ``sources.warehouse``) and keep the
delivered values in hidden columns.  A merge reads only the buckets its batch touches, recomputes them together
with the batch, and publishes new folders for those buckets while every other bucket keeps its folder.  The same
publication adds the batch to the bronze table, so a later full load gives the same rows.  Merges are idempotent:
the result depends only on the set of rows received, not on batch boundaries, order or repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleshouse.functions.text import match_key
from saleshouse.operators.dedup import latest_per_key
from saleshouse.operators.versions import close_versions
from saleshouse.plans import gold
from saleshouse.plans.silver import clean_customer_columns, customer_rank_order, product_columns, product_version_order
from saleshouse.sources.schemas import bronze_schema
from saleshouse.sources.warehouse import HIDDEN, Snapshot, Warehouse, new_snapshot_id

BUCKET = "bucket"
DEFAULT_BUCKETS = 64
RAW = f"{HIDDEN}raw_"


@dataclass(frozen=True)
class BucketedTable:
    """A silver table split into ``buckets`` hash buckets of ``key``.

    ``rebuild`` makes its rows from raw ones, whose columns it keeps next to their hidden copies."""

    warehouse: Warehouse
    name: str
    key: Column
    rebuild: Callable[[DataFrame], DataFrame]
    buckets: int = DEFAULT_BUCKETS

    def current(self) -> Snapshot | None:
        return self.warehouse.current("silver", self.name)

    def read(self) -> DataFrame:
        return self.warehouse.read("silver", self.name)

    def merge(self, batch: DataFrame, batch_id: str = "") -> Snapshot:
        """Merges raw rows and publishes the new version.

        A batch merged under a ``batch_id`` that was already published is skipped, so a re-delivered batch is never
        applied twice.  A table that a full load has written is first rebuilt in buckets from its bronze rows."""
        wh, table = self.warehouse, ("silver", self.name)
        now = wh.everything()
        if batch_id and wh.current(*table, run_id=batch_id):
            return now[table]
        columns = [f.name for f in bronze_schema(self.name).fields]
        stored, bronze = now.get(table), now.get(("bronze", self.name))
        arrived = wh.write(batch.select(*columns), "bronze", self.name)
        all_rows = arrived.with_parts((bronze.parts if bronze else ()) + arrived.parts)
        in_buckets = stored is None or all(f"/{BUCKET}=" in p for p, _ in stored.parts)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        rows = wh.read_parts(arrived if in_buckets else all_rows).withColumn(BUCKET, bucket)
        # The touched bucket numbers: at most ``buckets`` small integers.
        touched = sorted(r[BUCKET] for r in rows.select(BUCKET).distinct().collect())
        by_bucket = {int(p.rsplit("=", 1)[1]): (p, n) for p, n in stored.parts} if stored and in_buckets else {}
        old_paths = [by_bucket[b][0] for b in touched if b in by_bucket]
        if old_paths:
            old = wh.spark.read.parquet(*old_paths).select(*[F.col(RAW + c).alias(c) for c in columns])
            rows = rows.unionByName(old.withColumn(BUCKET, bucket))
        raw = rows.select("*", *[F.col(c).alias(RAW + c) for c in columns])
        written = wh.write_buckets(self.rebuild(raw), "silver", self.name, BUCKET, touched)
        kept = [part for b, part in by_bucket.items() if b not in touched]
        version = written.with_parts(sorted(kept + list(written.parts)))
        based_on = {table: stored and stored.snapshot, ("bronze", self.name): bronze and bronze.snapshot}
        wh.publish([all_rows, version], batch_id, based_on=based_on)
        return version


def _merge_all(store: BucketedTable, batches: list[tuple[str, DataFrame]]) -> DataFrame:
    for batch_id, rows in batches:
        store.merge(rows, batch_id)
    return store.read()


def _with_raw(df: DataFrame, columns: list[Column]) -> DataFrame:
    return df.select(*columns, *[c for c in df.columns if c.startswith(RAW)], BUCKET)


# --- customers ---------------------------------------------------------------------------------


def customer_store(wh: Warehouse, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    """The silver customers.  Per customer id the highest-ranking raw row by the silver order (latest create date,
    then smallest raw values) survives, so merging the same rows again changes nothing even without a batch id."""

    def newest(raw: DataFrame) -> DataFrame:
        rows = latest_per_key(raw.filter(F.col("cst_id").isNotNull()), "cst_id", customer_rank_order())
        return _with_raw(rows, clean_customer_columns())

    return BucketedTable(wh, "crm_cust_info", F.col("cst_id"), newest, buckets)


def merge_customer_batches(store: BucketedTable, batches: list[tuple[str, DataFrame]]) -> DataFrame:
    """Merges (batch id, raw rows) pairs in order and returns the stored customers."""
    return _merge_all(store, batches)


# --- products ----------------------------------------------------------------------------------


def product_store(wh: Warehouse, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    """The silver product versions, in buckets of the normalised product key.

    New versions re-derive the end dates of their products.  Repeated rows are kept as repeats, so a re-delivered batch
    is recognised by its ``batch_id`` only."""

    def chained(raw: DataFrame) -> DataFrame:
        rows = close_versions(raw, match_key("prd_key"), product_version_order(), "prd_start_dt", "__rebuilt_end")
        return _with_raw(rows, product_columns())

    return BucketedTable(wh, "crm_prd_info", match_key("prd_key"), chained, buckets)


def merge_product_batches(store: BucketedTable, batches: list[tuple[str, DataFrame]]) -> DataFrame:
    """Merges (batch id, raw rows) pairs in order and returns the stored product history."""
    return _merge_all(store, batches)


# --- fact --------------------------------------------------------------------------------------


def append_fact_lines(wh: Warehouse, new_sales: DataFrame, run_id: str = "") -> Snapshot:
    """Adds newly arrived cleaned order lines to the stored fact without rebuilding it.

    The new lines look up their surrogate keys in the published dimensions (the current product
    version and the stored customer rows) and are written as a new segment; the published fact
    becomes the earlier segments plus this one.  Keys of existing lines are left unchanged, so
    a customer or product first seen in the new lines gets a NULL key until the next full build.
    A delivery whose ``run_id`` is already part of the fact is not added again.
    """
    fact = wh.current("gold", "fact_sales")
    if run_id and fact is not None and wh.current("gold", "fact_sales", run_id) is not None:
        return fact
    if fact is None:
        raise LookupError("the sales fact must be built once before lines can be appended")
    dim_p = wh.read("gold", "dim_product_info")
    dim_c = wh.read("gold", "dim_customer_info")
    segment = wh.write(gold.fact_sales(new_sales, dim_p, dim_c), "gold", "fact_sales")
    version = Snapshot("gold", "fact_sales", new_snapshot_id(), tuple(fact.parts) + tuple(segment.parts))
    wh.publish([version], run_id, based_on={("gold", "fact_sales"): fact.snapshot})
    return version
