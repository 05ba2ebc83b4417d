"""Newest row per key.

``row_number() = 1`` over a key partition is planned by Spark with a partial window group limit
before the shuffle (``WindowGroupLimit``), so a key delivered millions of times ships one row per
map task instead of all its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Column, order: list[Column]) -> DataFrame:
    """Keeps the first row of each key under ``order`` (the caller puts "newest first")."""
    rn = "__rank_in_key"
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)
