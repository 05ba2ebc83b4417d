"""The warehouse store: layered Parquet tables published as immutable snapshots.

Every write of a table goes to a new snapshot folder ``<root>/<layer>/<table>/snapshot=<id>``.
Spark's file commit makes the folder's files visible only when the write job succeeds, and the
snapshot becomes the table's current content only when a record naming it appears in the
publication log ``<root>/_published``.  Records are numbered files without gaps, and the file system lets only
one writer create each number (see ``sources.commits``).  A job that finds its number taken checks again whether
the versions it built on are still current, so of two merges at once one wins and the other is told.  A
published version lists one or more data folders
("parts"): a full rewrite has one part, a table merged bucket by bucket keeps the folders of
untouched buckets and lists new folders for the buckets it rewrote, and an incrementally grown
fact lists its earlier segments plus the new one.  Several tables published in one call are named in one
record, so a star schema switches to new dimensions and fact at once.  A failed or interrupted write therefore never replaces a complete table, and readers
always see the last complete snapshot.  Snapshots are never rewritten in place; earlier ones stay
readable for audits and rollbacks until an operator retires them.

The tables of the session's own warehouse are also views ``<layer>.<table>`` (reports: ``gold.<report>``) over
all folders of their current version, so ad-hoc SQL can query them by name; ``register_all`` brings the names into a new
session.  Stores under another root leave those names alone.
"""

from __future__ import annotations

import json
import sys
import time
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from saleshouse.sources.commits import create_once, file_names

ROOT_SETTING = "saleshouse.warehouse"
LOG_SCHEMA = (
    "number bigint, layer string, table_name string, snapshot string, path string, row_count bigint, run_id string, "
    "published_at timestamp_ntz"
)
HIDDEN = "__"
"""Columns whose names begin so serve later merges; readers and names do not show them."""


def default_root(spark: SparkSession) -> str:
    """The warehouse folder: the ``saleshouse.warehouse`` setting, else a folder inside the
    session's SQL warehouse directory (shared storage on a cluster)."""
    configured = spark.conf.get(ROOT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/saleshouse"


class ConflictError(RuntimeError):
    """Another job has published a table since this one read it."""


def append_record(spark: SparkSession, rows: list[tuple], schema: str, log: str) -> None:
    """Adds rows to a log as one new folder, which other writers never touch."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(f"{log}/{new_snapshot_id()}")


def read_records(spark: SparkSession, schema: str, log: str) -> DataFrame:
    """All complete records of a log; none if it has not been written yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(log)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(log)


def new_snapshot_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass(frozen=True)
class Snapshot:
    """A table version: its data folders with their row counts."""

    layer: str
    table_name: str
    snapshot: str
    parts: tuple[tuple[str, int], ...]
    seconds: float = 0.0

    @property
    def row_count(self) -> int:
        return sum(n for _, n in self.parts)

    @property
    def path(self) -> str:
        return self.parts[0][0]

    def with_parts(self, parts) -> "Snapshot":
        return Snapshot(self.layer, self.table_name, self.snapshot, tuple(parts), self.seconds)


def relation_name(snap: Snapshot) -> str:
    """The name under which ad-hoc SQL finds a table; reports stand beside the star schema."""
    return f"{'gold' if snap.layer == 'report' else snap.layer}.{snap.table_name}"


class Warehouse:
    """Layered tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")
        self.names_tables = self.root == default_root(spark)

    @property
    def log_path(self) -> str:
        return f"{self.root}/_published"

    def table_folder(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def write(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> Snapshot:
        """Writes ``df`` as a new, not yet published snapshot and counts its rows while writing."""
        snap = new_snapshot_id()
        path = f"{self.table_folder(layer, table)}/snapshot={snap}"
        obs = Observation(f"rows_{layer}_{table}_{snap}".replace("-", "_"))
        started = time.monotonic()
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = int(obs.get["rows"])
        return Snapshot(layer, table, snap, ((path, rows),), time.monotonic() - started)

    def write_buckets(self, df: DataFrame, layer: str, table: str, bucket_col: str, buckets: list[int]) -> Snapshot:
        """Writes rows of the given hash buckets into one new folder per bucket (not yet
        published); the per-bucket row counts are taken while writing."""
        snap = new_snapshot_id()
        path = f"{self.table_folder(layer, table)}/snapshot={snap}"
        obs = Observation(f"rows_{layer}_{table}_{snap}".replace("-", "_"))
        metrics = [F.count_if(F.col(bucket_col) == b).alias(f"b{b}") for b in buckets] or [F.count(F.lit(1)).alias("n")]
        started = time.monotonic()
        df.observe(obs, *metrics).write.mode("errorifexists").partitionBy(bucket_col).parquet(path)
        counts = obs.get
        parts = tuple((f"{path}/{bucket_col}={b}", int(counts[f"b{b}"])) for b in buckets)
        return Snapshot(layer, table, snap, parts, time.monotonic() - started)

    def publish(self, snapshots: list[Snapshot], run_id: str = "", based_on: dict[tuple[str, str], str | None] | None = None) -> None:
        """Makes the snapshots current, all in one record, and shows them under their names.

        ``based_on`` gives, by layer and table name, the versions that the new ones were derived from (None for
        none yet); if another job has replaced one meanwhile, nothing is published and ``ConflictError`` is raised."""
        if not snapshots:
            return
        for number in range(self._next_number(), sys.maxsize):
            current = self.everything() if based_on else {}
            for table, version in (based_on or {}).items():
                now = current.get(table)
                if (now and now.snapshot) != version:
                    raise ConflictError(f"{'.'.join(table)} was published by another job; run this one again")
            at = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
            names = ("number", "layer", "table_name", "snapshot", "path", "row_count", "run_id", "published_at")
            rows = [(number, s.layer, s.table_name, s.snapshot, p, n, run_id, at) for s in snapshots for p, n in s.parts]
            if create_once(self.spark, f"{self.log_path}/{number:012d}.json", "\n".join(json.dumps(dict(zip(names, r))) for r in rows)):
                break
        for s in snapshots if self.names_tables else []:
            self._register(s)

    def _next_number(self) -> int:
        """The number after the last record."""
        return max((int(n.removesuffix(".json")) for n in file_names(self.spark, self.log_path) if n.endswith(".json")), default=0) + 1

    def register_all(self) -> list[Snapshot]:
        """Shows every published table under its name, also in a session that did not build it."""
        tables = list(self.everything().values())
        for snap in tables:
            self._register(snap)
        return tables

    def write_and_publish(self, df: DataFrame, layer: str, table: str, run_id: str = "") -> Snapshot:
        snap = self.write(df, layer, table)
        self.publish([snap], run_id)
        return snap

    def _log(self) -> DataFrame:
        if self._next_number() == 1:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)

    def current(self, layer: str, table: str, run_id: str | None = None) -> Snapshot | None:
        """The last published version of a table (of one run when ``run_id`` is given)."""
        rows = self._log().filter((F.col("layer") == layer) & (F.col("table_name") == table))
        if run_id is not None:
            rows = rows.filter(F.col("run_id") == run_id)
        return self._latest_versions(rows).get((layer, table))

    def last_number(self, run_id: str) -> int:
        """The number of the last record that a run published; 0 if none."""
        return self._log().filter(F.col("run_id") == run_id).agg(F.max("number")).first()[0] or 0

    def before(self, number: int) -> dict[tuple[str, str], Snapshot]:
        """All tables as they were before the record of that number."""
        return self._latest_versions(self._log().filter(F.col("number") < number))

    def everything(self) -> dict[tuple[str, str], Snapshot]:
        """The current version of every table, by layer and name."""
        return self._latest_versions(self._log())

    def published_by_run(self, run_id: str) -> dict[tuple[str, str], Snapshot]:
        """The last version of every table a run published, from one read of the log."""
        return self._latest_versions(self._log().filter(F.col("run_id") == run_id))

    def current_layer(self, layer: str) -> dict[str, Snapshot]:
        """The current version of every table of a layer, from one read of the log."""
        latest = self._latest_versions(self._log().filter(F.col("layer") == layer))
        return {table: snap for (_, table), snap in latest.items()}

    def _latest_versions(self, log_rows: DataFrame) -> dict[tuple[str, str], Snapshot]:
        """The newest version of each table; only its data folders reach the driver, however long the log."""
        newest = F.max("number").over(Window.partitionBy("layer", "table_name"))
        rows = log_rows.withColumn("newest", newest).filter("number = newest").select("layer", "table_name", "snapshot", "path", "row_count")
        parts: dict[tuple[str, str, str], list] = {}
        for r in rows.collect():
            parts.setdefault((r["layer"], r["table_name"], r["snapshot"]), []).append((r["path"], r["row_count"]))
        return {k[:2]: Snapshot(*k, tuple(sorted(v))) for k, v in parts.items()}

    def read(self, layer: str, table: str) -> DataFrame:
        snap = self.current(layer, table)
        if snap is None:
            raise LookupError(f"table {layer}.{table} has not been published in {self.root}")
        return self.read_parts(snap)

    def read_parts(self, snap: Snapshot, hidden: bool = False) -> DataFrame:
        """The rows of a version; with ``hidden`` also the columns that only merges need."""
        rows = self.spark.read.parquet(*[p for p, _ in snap.parts])
        return rows if hidden else rows.select(*[f"`{c}`" for c in rows.columns if not c.startswith(HIDDEN)])

    def _register(self, snap: Snapshot) -> None:
        """Replaces the view of a table by one over all folders of the given version."""
        name = relation_name(snap)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
        columns = ", ".join(f"`{c}`" for c in self.read_parts(snap).columns)
        folders = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{p}`" for p, _ in snap.parts)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {folders}")
