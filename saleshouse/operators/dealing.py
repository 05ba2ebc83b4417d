"""Rows dealt out before they are grouped into many small groups.

Spark groups rows where they are read and again where they arrive.  If nearly every row is a group of its own, the first
pass saves nothing and holds all rows of a large file split in memory.  Dealt out first, a group's rows are together, and each
task holds its share of the groups only, however large the splits are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def dealt(df: DataFrame, *keys: str | Column) -> DataFrame:
    """The rows dealt by ``keys`` to as many tasks as the session allows; the keys should be those of the groups."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
