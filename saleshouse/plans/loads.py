"""Stored loads: bronze from raw feeds, silver from bronze, the gold star schema, and the whole
warehouse refresh.

Each load writes every table of its layer as a new snapshot and publishes the layer's tables
together (see ``sources.warehouse``), so a failed step leaves the previous complete tables in
place and a rerun neither duplicates nor loses rows.  Every load returns its audit rows and also
appends them, with durations, errors and the run id, to the warehouse's ``_audit`` table; on a
failure the audit is recorded and the error is raised.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from saleshouse.plans import cube, gold, reports, silver
from saleshouse.plans.quality import assert_strict_sales_dates
from saleshouse.sources import feeds
from saleshouse.sources.schemas import BRONZE_TABLES, LOAD_STAMP_COLUMN
from saleshouse.sources.staging import staging_root
from saleshouse.sources.warehouse import Warehouse, append_record, new_snapshot_id, read_records, relation_name

AUDIT_SCHEMA = (
    "run_id string, layer string, table_name string, rows_in bigint, rows_out bigint, rows_rejected bigint, "
    "seconds double, status string, error string, recorded_at timestamp"
)


@dataclass
class Audit:
    """Audit rows of one load, appended to the warehouse when the load ends."""

    warehouse: Warehouse
    run_id: str
    layer: str
    rows: list = field(default_factory=list)

    def add(self, table, rows_in=None, rows_out=None, rejected=None, seconds=0.0, status="ok", error=None):
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        self.rows.append((self.run_id, self.layer, table, rows_in, rows_out, rejected, float(seconds), status, error, now))

    def save(self) -> None:
        append_record(self.warehouse.spark, self.rows, AUDIT_SCHEMA, f"{self.warehouse.root}/_audit")


def read_audit(wh: Warehouse) -> DataFrame:
    """All audit rows of a warehouse."""
    return read_records(wh.spark, AUDIT_SCHEMA, f"{wh.root}/_audit")


def _fail(audit: Audit, table: str, started: float, err: Exception) -> None:
    audit.add(table, seconds=time.monotonic() - started, status="failed", error=f"{type(err).__name__}: {err}")
    audit.save()


def _layer_done(published: dict, layer: str, tables: list[str]) -> bool:
    """Whether a run already published every table of a layer (used to resume)."""
    return all((layer, t) in published for t in tables)


# --- bronze ------------------------------------------------------------------------------------


def stage_feed_lines(wh: Warehouse, lines: DataFrame, run_id: str) -> DataFrame:
    """Routes and splits the delivery once and writes it partitioned by target table, so each
    bronze table reads only its own feed's lines."""
    root = staging_root(wh.spark, f"{wh.root}/_staging")
    path = f"{root}/saleshouse-feed-lines/{run_id}-{new_snapshot_id()}"
    feeds.data_lines(lines).write.mode("errorifexists").partitionBy("table_name").parquet(path)
    return wh.spark.read.parquet(path)


def load_bronze(wh: Warehouse, lines: DataFrame, run_id: str | None = None) -> DataFrame:
    """Replaces the six bronze tables with the well-formed typed rows of a feed delivery and the
    quarantine table with its malformed lines; returns one audit row per bronze table."""
    run_id = run_id or new_snapshot_id()
    audit = Audit(wh, run_id, "bronze")
    started = time.monotonic()
    try:
        staged = stage_feed_lines(wh, lines, run_id)
    except Exception as err:
        _fail(audit, "feed_lines", started, err)
        raise
    snaps, rejected = [], {}
    for table in BRONZE_TABLES:
        started = time.monotonic()
        try:
            part = staged.filter(F.col("table_name") == table).withColumn(
                "reason", feeds.rejection_reason(feeds.bronze_schema(table))
            )
            snaps.append(wh.write(feeds.bronze_rows(part, table), "bronze", table))
            bad = wh.write(feeds.quarantine(part).withColumn("table_name", F.lit(table)), "bronze", f"_quarantine_{table}")
            snaps.append(bad)
            rejected[table] = bad.row_count
            audit.add(table, None, snaps[-2].row_count, bad.row_count, time.monotonic() - started)
        except Exception as err:
            _fail(audit, table, started, err)
            raise
    wh.publish(snaps, run_id)
    audit.save()
    rows = [(s.table_name, s.row_count, rejected[s.table_name], "ok") for s in snaps if s.table_name in rejected]
    return wh.spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_rejected bigint, status string")


def load_csv_folder(wh: Warehouse, folder: str, run_id: str | None = None) -> DataFrame:
    """Loads all CSV files below ``folder`` into the bronze tables (see ``load_bronze``) and reports each
    file: the rows loaded and rejected, or its data lines if its name fits no feed.

    The report is stored as ``bronze._feed_files``.
    """
    run_id = run_id or new_snapshot_id()
    lines = feeds.read_feed_folder(wh.spark, folder)
    load_bronze(wh, lines, run_id)
    own = wh.published_by_run(run_id)
    bad = [p for t in BRONZE_TABLES for p, _ in own["bronze", f"_quarantine_{t}"].parts]
    rejected = wh.spark.read.parquet(*bad).groupBy("file").agg(F.count(F.lit(1)).alias("__rejected"))
    is_data = (F.col("line_no") != 1) & (feeds.line_text(F.col("line")) != "")
    table, n = feeds.feed_table(F.col("file")), F.col("__lines")
    wrong = F.coalesce("__rejected", F.lit(0).cast("long"))
    files = lines.groupBy("file").agg(F.count_if(is_data).alias("__lines")).join(rejected, "file", "left").select(
        "file",
        table.alias("table_name"),
        F.when(table.isNull(), 0).otherwise(n - wrong).alias("rows_loaded"),
        F.when(table.isNull(), n).otherwise(wrong).alias("rows_rejected"),
        F.when(table.isNull(), "unknown_file").otherwise("loaded").alias("status"),
    )
    return wh.read_parts(wh.write_and_publish(files, "bronze", "_feed_files", run_id))


def read_quarantine(wh: Warehouse) -> DataFrame:
    parts = [wh.read("bronze", f"_quarantine_{t}") for t in BRONZE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- silver ------------------------------------------------------------------------------------


def read_layer(wh: Warehouse, layer: str, run_id: str | None = None) -> dict[str, DataFrame]:
    """The six published tables of a layer (without their load stamp), of one run if given."""
    current = wh.current_layer(layer) if run_id is None else {t: s for (l, t), s in wh.published_by_run(run_id).items() if l == layer}
    return {t: wh.read_parts(current[t]).drop(LOAD_STAMP_COLUMN) for t in BRONZE_TABLES}


def load_silver(
    wh: Warehouse,
    as_of: date,
    loaded_at: datetime,
    bronze: dict[str, DataFrame] | None = None,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Replaces the six silver tables with the cleansing jobs' rows over the bronze tables (the
    published ones unless given), each row stamped with ``loaded_at``; returns one audit row per
    table.  With ``strict`` the load fails on order-line dates that are not real days."""
    run_id = run_id or new_snapshot_id()
    audit = Audit(wh, run_id, "silver")
    bronze = bronze if bronze is not None else read_layer(wh, "bronze")
    if strict:
        started = time.monotonic()
        try:
            assert_strict_sales_dates(bronze["crm_sales_details"])
        except Exception as err:
            _fail(audit, "crm_sales_details", started, err)
            raise
    # The bronze rows are counted by an observation while each silver table is written, so no
    # separate counting pass reads the bronze tables.
    observed = {t: Observation(f"bronze_rows_{t}_{run_id}".replace("-", "_")) for t in BRONZE_TABLES}
    counted = {t: bronze[t].observe(observed[t], F.count(F.lit(1)).alias("rows")) for t in BRONZE_TABLES}
    cleaned = silver.silver_tables(counted, as_of)
    stamp = F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")
    snaps, rows = [], []
    for table in BRONZE_TABLES:
        started = time.monotonic()
        try:
            snap = wh.write(cleaned[table].withColumn(LOAD_STAMP_COLUMN, stamp), "silver", table)
            rows_read = int(observed[table].get["rows"])
        except Exception as err:
            _fail(audit, table, started, err)
            raise
        snaps.append(snap)
        rows.append((table, rows_read, snap.row_count, "ok"))
        audit.add(table, rows_read, snap.row_count, None, time.monotonic() - started)
    wh.publish(snaps, run_id)
    audit.save()
    return wh.spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint, status string")


# --- gold --------------------------------------------------------------------------------------

GOLD_TABLES = ["dim_customer_info", "dim_product_info", "fact_sales"]


def build_gold(wh: Warehouse, silver_tables: dict[str, DataFrame] | None = None, run_id: str | None = None) -> DataFrame:
    """Rebuilds both dimensions and the fact from one silver snapshot and publishes the three
    together; returns one row per relation with its row count.

    The dimensions are written first and the fact is built from the written dimensions, so its
    surrogate keys are exactly the stored ones and the dimensions are computed once.
    """
    run_id = run_id or new_snapshot_id()
    audit = Audit(wh, run_id, "gold")
    s = silver_tables if silver_tables is not None else read_layer(wh, "silver")
    snaps = []
    steps = [
        ("dim_customer_info", lambda: gold.dim_customer_info(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])),
        ("dim_product_info", lambda: gold.dim_product_info(s["crm_prd_info"], s["erp_px_cat_g1v2"])),
    ]
    for name, make in steps:
        started = time.monotonic()
        try:
            snaps.append(wh.write(make(), "gold", name))
        except Exception as err:
            _fail(audit, name, started, err)
            raise
        audit.add(name, None, snaps[-1].row_count, None, time.monotonic() - started)
    started = time.monotonic()
    try:
        dim_c = wh.spark.read.parquet(snaps[0].path)
        dim_p = wh.spark.read.parquet(snaps[1].path)
        snaps.append(wh.write(gold.fact_sales(s["crm_sales_details"], dim_p, dim_c), "gold", "fact_sales"))
    except Exception as err:
        _fail(audit, "fact_sales", started, err)
        raise
    audit.add("fact_sales", None, snaps[-1].row_count, None, time.monotonic() - started)
    wh.publish(snaps, run_id)
    audit.save()
    return wh.spark.createDataFrame([(x.table_name, x.row_count) for x in snaps], "relation_name string, row_count bigint")


def publish_data_mart(wh: Warehouse, flat: DataFrame, run_id: str = "") -> DataFrame:
    """Stores the flat sales table for BI tools as ``gold.sales_data_mart`` and returns it."""
    return wh.read_parts(wh.write_and_publish(flat, "gold", "sales_data_mart", run_id))


def publish_sales_cube(wh: Warehouse, lines: DataFrame, run_id: str = "") -> DataFrame:
    """Stores the sales cube over fact lines with their attributes as ``gold.sales_cube`` and returns it."""
    return wh.read_parts(wh.write_and_publish(cube.sales_cube(lines), "gold", "sales_cube", run_id))


def open_warehouse(wh: Warehouse) -> DataFrame:
    """Makes every stored table of a warehouse queryable by name in its session, and counts the rows behind each name of
    the silver and gold layers.  No stored table changes."""
    names = sorted(relation_name(s) for s in wh.register_all() if s.layer != "bronze")
    counts = " UNION ALL ".join(f"SELECT '{n}' AS relation_name, count(*) AS row_count FROM {n}" for n in names)
    return wh.spark.sql(counts)


# --- the whole chain ---------------------------------------------------------------------------

REPORT_TABLES = ["customer_report", "product_report"]


def build_reports(wh: Warehouse, as_of: date, run_id: str) -> None:
    """Writes and publishes both reports over the star schema that the run has published."""
    audit = Audit(wh, run_id, "report")
    own = wh.published_by_run(run_id)
    fact, dim_c, dim_p = (wh.read_parts(own["gold", t]) for t in ("fact_sales", "dim_customer_info", "dim_product_info"))
    snaps = []
    for name, df in [
        ("customer_report", reports.customer_report(fact, dim_c, as_of)),
        ("product_report", reports.product_report(fact, dim_p, as_of)),
    ]:
        started = time.monotonic()
        try:
            snaps.append(wh.write(df, "report", name))
        except Exception as err:
            _fail(audit, name, started, err)
            raise
        audit.add(name, None, snaps[-1].row_count, None, time.monotonic() - started)
    wh.publish(snaps, run_id)
    audit.save()


def store_tables(wh: Warehouse, bronze: dict[str, DataFrame], as_of: date, loaded_at: datetime, run_id: str | None = None) -> None:
    """Fills a warehouse from typed bronze tables: stores them and builds silver, gold and both reports."""
    run_id = run_id or new_snapshot_id()
    wh.publish([wh.write(bronze[t], "bronze", t) for t in BRONZE_TABLES], run_id)
    load_silver(wh, as_of, loaded_at, read_layer(wh, "bronze", run_id), run_id=run_id)
    build_gold(wh, read_layer(wh, "silver", run_id), run_id)
    build_reports(wh, as_of, run_id)


def warehouse_refresh(
    wh: Warehouse, lines: DataFrame, as_of: date, loaded_at: datetime, run_id: str | None = None
) -> DataFrame:
    """Feed files through bronze, silver, gold and both reports, in that order.

    Restarting with the same ``run_id`` after a stop reuses every layer the run already
    published and redoes only the rest.  Each layer is built from the run's own tables, so the result
    equals one uninterrupted run even if another load has published in between.
    """
    run_id = run_id or new_snapshot_id()
    done = wh.published_by_run(run_id)
    if not _layer_done(done, "bronze", BRONZE_TABLES):
        load_bronze(wh, lines, run_id)
    if not _layer_done(done, "silver", BRONZE_TABLES):
        load_silver(wh, as_of, loaded_at, bronze=read_layer(wh, "bronze", run_id), run_id=run_id)
    if not _layer_done(done, "gold", GOLD_TABLES):
        build_gold(wh, read_layer(wh, "silver", run_id), run_id)
    if not _layer_done(done, "report", REPORT_TABLES):
        build_reports(wh, as_of, run_id)
    layers = [("bronze", BRONZE_TABLES), ("silver", BRONZE_TABLES), ("gold", GOLD_TABLES), ("report", REPORT_TABLES)]
    published = wh.published_by_run(run_id)
    rows = [(layer, t, published[(layer, t)].row_count) for layer, tables in layers for t in tables]
    return wh.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")

