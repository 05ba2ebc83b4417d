"""Reading stored tables into typed DataFrames.

Tables are Parquet datasets named ``<name>.parquet`` under a base folder.  Each read declares the
table's schema up front, so Spark neither runs a schema-inference job over the file footers nor
depends on the physical types of the files, and a projection reaches the scan (``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from saleshouse.sources.schemas import BRONZE_TABLES, bronze_schema

FEED_LINES_SCHEMA = StructType(
    [StructField("file", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_bronze(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One bronze table, typed by its feed schema."""
    return spark.read.schema(bronze_schema(name)).parquet(table_path(base_dir, name))


def read_all_bronze(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_bronze(spark, base_dir, name) for name in BRONZE_TABLES}


def read_feed_lines_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw feed delivery as (file, line_no, line) rows."""
    return spark.read.schema(FEED_LINES_SCHEMA).parquet(table_path(base_dir, "feed_lines"))
