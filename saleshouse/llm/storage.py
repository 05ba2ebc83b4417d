"""Folders for intermediate tables that every executor can read."""

from __future__ import annotations

import contextlib
import contextvars
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


_inside: contextvars.ContextVar[str | None] = contextvars.ContextVar("inside", default=None)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path under the session's ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then uses its warehouse folder."""
    base = _inside.get() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(frame: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``frame`` as a Parquet table in a new shared folder, and that folder.

    Later steps read the table, so a lost executor repeats reading, not the work before."""
    spark = frame.sparkSession
    path = shared_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path), path


def remove(spark: SparkSession, path: str) -> None:
    """Deletes a folder that ``written`` has made in this run."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


@contextlib.contextmanager
def workspace(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that writes a table to a new shared folder and returns it.

    The folder is deleted at the end, so a result that is read later must be ``written`` before."""
    folder = shared_folder(spark, name)

    def keep(frame: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    try:
        yield keep
    finally:
        remove(spark, folder)


@contextlib.contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Deletes at the end every shared folder that was made inside."""
    folder = shared_folder(spark, "scratch")
    outer = _inside.set(folder)
    try:
        yield
    finally:
        _inside.reset(outer)
        remove(spark, folder)
