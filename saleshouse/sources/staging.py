"""Where intermediate results are written to cut long lineages.

The cluster names a shared folder in ``spark.checkpoint.dir``; when the session has none, the
warehouse's own ``_staging`` folder (on the same shared storage as the tables) is used instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def staging_root(spark: SparkSession, fallback: str) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = (configured or fallback).rstrip("/")
    sc.setCheckpointDir(root)
    return root
