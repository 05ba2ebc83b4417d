"""Version chains of a type-2 history.

Each version of an entity ends the day before the next version starts; the last version stays
open (NULL end).  Version chains are short (a product has a handful of versions), so a window over
the entity key is the natural plan: one shuffle on the key, one sort, no self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def close_versions(df: DataFrame, entity: Column, order: list[Column], start: str, end_name: str) -> DataFrame:
    """Adds ``end_name`` = date of the next version's ``start`` minus one day (NULL for the last)."""
    w = Window.partitionBy(entity).orderBy(*order)
    next_start = F.lead(F.col(start)).over(w)
    return df.withColumn(end_name, F.date_sub(next_start.cast("date"), 1))

