"""Dense, ordered surrogate keys (1..N) computed without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.  Here the rows are
range-partitioned on the full sort order (Spark samples the keys to balance the ranges), sorted
within each range and checkpointed, and then numbered in three cheap steps over the checkpoint:

1. ``monotonically_increasing_id`` gives each row its position inside its range partition;
2. a per-partition row count (one row per partition) becomes starting offsets through a
   running sum over that tiny table;
3. the offsets are broadcast back, so key = offset + position + 1.

The checkpoint fixes the partitioning that both steps read, cuts the lineage of the rows being
numbered, and lets a lost executor's work be recovered from shared storage instead of recomputed.
The offset table has exactly one row per range partition, so its broadcast has a fixed bound.

Tables of every size take this path, and nothing is cached, so each call sees its sources as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleshouse.sources.staging import staging_root
from saleshouse.sources.warehouse import default_root

_PART = "__range_part"
_POS = "__range_pos"


def _default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def dense_keys(df: DataFrame, order: list[Column], key_name: str, num_partitions: int | None = None) -> DataFrame:
    """Adds ``key_name`` numbering all rows 1..N in ``order`` (ties must be fully broken by the
    caller, e.g. by ordering on every column, for the numbering to be deterministic)."""
    spark = df.sparkSession
    staging_root(spark, default_root(spark) + "/_staging")
    n = num_partitions or _default_partitions(spark)
    # The eager checkpoint runs the range shuffle once; its write pass re-reads that shuffle's
    # output instead of recomputing the rows being numbered.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    positioned = ranged.withColumn(_PART, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)
    )
    counts = ranged.groupBy(F.spark_partition_id().alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = positioned.join(F.broadcast(offsets), _PART, "left")
    return numbered.withColumn(key_name, (F.col("__offset") + F.col(_POS) + F.lit(1)).cast("long")).drop(
        _PART, _POS, "__offset"
    )
