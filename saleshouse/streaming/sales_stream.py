"""Continuous cleaning and monthly totals of the order-line feed with Structured Streaming.

The bronze feed is a folder (or glob) of Parquet files that the loader appends to.  Both jobs keep
their progress in a checkpoint on shared storage, so a job stopped at any point and started again
resumes where it stopped: the file source records which files each micro-batch took, the warehouse
publishes each batch of cleaned lines once, and the monthly totals are kept in the streaming state store.  No lateness limit applies: a late line for an old month
updates that month whenever it arrives.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleshouse.functions.dates import first_of_month
from saleshouse.plans.silver import silver_sales
from saleshouse.sources.schemas import bronze_schema
from saleshouse.sources.warehouse import Snapshot, Warehouse, new_snapshot_id

SALES = "crm_sales_details"


def stream_id(source: str) -> str:
    """A stable folder name for the state of a stream reading ``source``."""
    return hashlib.sha1(source.encode()).hexdigest()[:16]


def read_sales_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(bronze_schema("crm_sales_details"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_sales_cleaning(
    wh: Warehouse, source: str, checkpoint: str, stream: str, once: bool = True, max_files_per_trigger=None
) -> StreamingQuery:
    """Appends each arriving order line, cleaned by the silver sales rules, to ``silver.crm_sales_details``.

    Every micro-batch is published as a new segment under its number, which the version's name holds; a batch that is
    repeated after a stop is recognised and skipped.  ``stream`` names the stream.  Its first batch starts the table anew,
    as a new stream reads its feed from the beginning."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        version, last = f"{stream}-{batch_id:012d}", wh.current("silver", SALES, run_id=stream)
        if last is None or last.snapshot < version:
            segment = wh.write(batch, "silver", SALES)
            wh.publish([Snapshot("silver", SALES, version, (last.parts if last else ()) + segment.parts)], stream)

    cleaned = silver_sales(read_sales_feed(wh.spark, source, max_files_per_trigger))
    writer = cleaned.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_totals(cleaned: DataFrame) -> DataFrame:
    dated = cleaned.filter(F.col("sls_order_dt").isNotNull())
    return dated.groupBy(first_of_month("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").alias("total_sales"),
        F.sum("sls_quantity").alias("quantity"),
    )


def start_monthly_sales(
    spark: SparkSession, source: str, sink: str, checkpoint: str, once: bool = True, max_files_per_trigger=None
) -> StreamingQuery:
    """Maintains per-month totals of the cleaned lines in the state store and publishes the full
    monthly table after every micro-batch as ``<sink>/epoch=<batch>/attempt=<id>``."""
    totals = monthly_totals(silver_sales(read_sales_feed(spark, source, max_files_per_trigger)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("errorifexists").parquet(f"{sink}/epoch={batch_id:012d}/attempt={new_snapshot_id()}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_monthly_sales(spark: SparkSession, sink: str) -> DataFrame:
    """The monthly table published by the last completed micro-batch."""
    published = spark.read.option("basePath", sink).parquet(f"{sink}/epoch=*/attempt=*")
    last = published.agg(F.max("epoch").alias("e")).collect()[0]["e"]
    at_last = published.filter(F.col("epoch") == last)
    first_attempt = at_last.agg(F.min("attempt").alias("a")).collect()[0]["a"]
    return at_last.filter(F.col("attempt") == first_attempt).select("order_month", "lines", "total_sales", "quantity")


def _locations(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """Sink and checkpoint of a stream, side by side in the warehouse so that they always move
    together (a sink's commit log and the checkpoint's progress must describe the same batches)."""
    folder = f"{Warehouse(spark).root}/stream/{name}/{stream_id(source)}"
    return f"{folder}/data", f"{folder}/_checkpoint"


def sales_stream_to_silver(spark: SparkSession, source: str) -> DataFrame:
    """Runs the cleaning stream over everything available in ``source`` and returns the silver
    sales table it maintains."""
    wh, stream = Warehouse(spark), f"stream-{stream_id(source)}"
    start_sales_cleaning(wh, source, _locations(spark, "silver_sales", source)[1], stream).awaitTermination()
    last = wh.current("silver", SALES, run_id=stream)
    return wh.read_parts(last) if last else silver_sales(spark.createDataFrame([], bronze_schema(SALES)))


def monthly_sales_stream(spark: SparkSession, source: str) -> DataFrame:
    """Runs the monthly totals stream over everything available in ``source`` and returns the
    latest published monthly table."""
    sink, checkpoint = _locations(spark, "monthly_sales", source)
    start_monthly_sales(spark, source, sink, checkpoint).awaitTermination()
    return latest_monthly_sales(spark, sink)
