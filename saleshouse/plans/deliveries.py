"""Deliveries of CSV files to a running warehouse: applying them, and taking a wrong one back.

A delivery adds customer, product and order rows to the stored bronze tables and replaces the ERP rows whose keys it
brings again.  Order lines are the bulk of the data: delivered ones are cleaned and stored as a new segment beside the
earlier ones.  The dimensions are built anew, so customers and products that arrive late get their keys, and so is the
fact, whose earlier lines then find them.  All changed tables are published in one record: a stop at any point leaves the
warehouse with or without the delivery, never between.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleshouse.functions.cleansing import remove_all, strip_prefix_ci
from saleshouse.functions.text import match_key
from saleshouse.plans import gold, reports, silver
from saleshouse.plans.loads import GOLD_TABLES, REPORT_TABLES, stage_feed_lines
from saleshouse.sources import feeds
from saleshouse.sources.schemas import BRONZE_TABLES, LOAD_STAMP_COLUMN, bronze_schema
from saleshouse.sources.warehouse import ConflictError, Snapshot, Warehouse, new_snapshot_id

REPORTED = [("silver", BRONZE_TABLES), ("gold", GOLD_TABLES), ("report", REPORT_TABLES)]
WRITES_AT_ONCE = 4


def replaced_key(table: str) -> Column | None:
    """The key by which a delivered ERP row replaces earlier ones, as the silver layer conforms it."""
    key = {"erp_cust_az12": strip_prefix_ci("cid", "NAS"), "erp_loc_a101": remove_all("cid", "-"), "erp_px_cat_g1v2": F.col("id")}
    return match_key(key[table]) if table in key else None


def name_of(lines: DataFrame) -> str:
    """A name for a delivery that follows from its lines alone, so that the same files are recognised."""
    line = F.xxhash64("file", "line_no", "line")
    n, all_bits, total = lines.agg(F.count(F.lit(1)), F.bit_xor(line), F.sum(F.pmod(line, F.lit(2**31 - 1)))).first()
    return f"delivery-{n}-{(all_bits or 0) % 2**64:016x}-{total or 0:x}"


def is_applied(wh: Warehouse, name: str) -> bool:
    """Whether the warehouse holds a delivery that was not taken back since."""
    return wh.last_number(name) > wh.last_number(f"undo {name}")


def _changes(wh: Warehouse, before: dict, after: dict) -> DataFrame:
    rows = [(layer, t, before[layer, t].row_count, after[layer, t].row_count) for layer, tables in REPORTED for t in tables]
    return wh.spark.createDataFrame(rows, "layer string, table_name string, rows_before bigint, rows_after bigint")


def _bronze_with(wh: Warehouse, now: dict[tuple[str, str], Snapshot], table: str, staged: DataFrame) -> list[Snapshot]:
    """The bronze table with its delivered rows, and the quarantine of the lines that are malformed."""
    part = staged.filter(F.col("table_name") == table).withColumn("reason", feeds.rejection_reason(bronze_schema(table)))
    arrived = wh.write(feeds.bronze_rows(part, table), "bronze", table)
    earlier, key = now["bronze", table].parts, replaced_key(table)
    if key is not None:
        new_keys = wh.read_parts(arrived).select(key.alias("__key")).dropna().distinct()
        kept = wh.read_parts(now["bronze", table]).withColumn("__key", key).join(new_keys, "__key", "left_anti").drop("__key")
        earlier = wh.write(kept, "bronze", table).parts
    quarantine = f"_quarantine_{table}"
    bad = wh.write(feeds.quarantine(part).withColumn("table_name", F.lit(table)), "bronze", quarantine)
    earlier_bad = now["bronze", quarantine].parts if ("bronze", quarantine) in now else ()
    return [arrived.with_parts(earlier + arrived.parts), bad.with_parts(earlier_bad + bad.parts)]


def apply_delivery(wh: Warehouse, lines: DataFrame, as_of: date, loaded_at: datetime, name: str | None = None) -> DataFrame:
    """Brings silver, gold and both reports up to date with a delivery and returns each table's rows before and after.

    The tables then equal a full rebuild over the earlier and the delivered rows.  Malformed lines go to the quarantine
    tables.  A delivery that is already applied changes nothing and returns the rows it once gave.  If another job
    publishes one of the tables meanwhile, ``ConflictError`` is raised and the delivery can be applied again."""
    name = name or name_of(lines)
    if is_applied(wh, name):
        return _changes(wh, wh.before(wh.last_number(name)), wh.published_by_run(name))
    now = wh.everything()
    staged = stage_feed_lines(wh, lines, name)
    stamp = F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        bronze_snaps = [s for snaps in pool.map(lambda t: _bronze_with(wh, now, t, staged), BRONZE_TABLES) for s in snaps]
        new = {("bronze", s.table_name): s for s in bronze_snaps}
        rows = {t: wh.read_parts(new["bronze", t]) for t in BRONZE_TABLES}
        # Order lines are cleaned one by one, so only those that arrived are; they lie in the table's last folder.
        rows["crm_sales_details"] = wh.spark.read.parquet(new["bronze", "crm_sales_details"].parts[-1][0])
        cleaned = silver.silver_tables(rows, as_of)
        for s in pool.map(lambda t: wh.write(cleaned[t].withColumn(LOAD_STAMP_COLUMN, stamp), "silver", t), BRONZE_TABLES):
            new["silver", s.table_name] = s
        sales = new["silver", "crm_sales_details"]
        new["silver", "crm_sales_details"] = sales.with_parts(now["silver", "crm_sales_details"].parts + sales.parts)
        s = {t: wh.read_parts(new["silver", t]) for t in BRONZE_TABLES}
        dims = {
            "dim_customer_info": lambda: gold.dim_customer_info(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
            "dim_product_info": lambda: gold.dim_product_info(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
        }
        for snap in pool.map(lambda t: wh.write(dims[t](), "gold", t), dims):
            new["gold", snap.table_name] = snap
        dim_c, dim_p = (wh.read_parts(new["gold", t]) for t in dims)
        new["gold", "fact_sales"] = wh.write(gold.fact_sales(s["crm_sales_details"], dim_p, dim_c), "gold", "fact_sales")
        fact = wh.read_parts(new["gold", "fact_sales"])
        made = {"customer_report": reports.customer_report(fact, dim_c, as_of), "product_report": reports.product_report(fact, dim_p, as_of)}
        for snap in pool.map(lambda t: wh.write(made[t], "report", t), made):
            new["report", snap.table_name] = snap
    wh.publish(list(new.values()), name, based_on={t: now[t].snapshot if t in now else None for t in new})
    return _changes(wh, now, new)


def undo_delivery(wh: Warehouse, name: str) -> DataFrame:
    """Takes a delivery back: publishes the stored versions from before it, and returns each table's rows before and after.

    Nothing is computed or deleted, so the delivery can be applied again.  Undoing again changes nothing.  A delivery on
    which later publications build cannot be taken out from under them; that raises ``ConflictError``."""
    number, now = wh.last_number(name), wh.everything()
    if not number:
        raise LookupError(f"{name} was never applied to {wh.root}")
    own, earlier = wh.published_by_run(name), wh.before(number)
    if not is_applied(wh, name):
        return _changes(wh, own, earlier)
    if any(now[t].snapshot != snap.snapshot for t, snap in own.items()):
        raise ConflictError(f"tables were published after {name}; undo that first")
    back = []
    for t, snap in own.items():
        empty = None if t in earlier else wh.write(wh.read_parts(snap).limit(0), *t)
        old = earlier.get(t, empty)
        back.append(Snapshot(*t, new_snapshot_id(), old.parts))
    wh.publish(back, f"undo {name}", based_on={t: snap.snapshot for t, snap in own.items()})
    return _changes(wh, own, earlier)
