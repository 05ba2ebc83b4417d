"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is written as Parquet before the
next stage reads it; all but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleshouse.llm import packing, pseudonyms, repeated_passages, rule_ledger, simhash
from saleshouse.llm.jobs import pseudonym_key, read, tokenizer_file
from saleshouse.llm.storage import remove, scratch, shared_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the documents that pass the quality rules."""
    return rule_ledger.kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Removes passages that an earlier document holds, and documents that consist of them."""
    return repeated_passages.deduplicated(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Puts pseudonyms in place of personal data."""
    return pseudonyms.pseudonymised(docs, pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences of 1,024."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 0)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the packed sequences.

    Tables between the stages are deleted once the next stage is written."""
    docs, before = read(spark, base_dir, "documents"), None
    for name, stage in STAGES:
        path = shared_folder(spark, name.replace(" ", "-"))
        with scratch(spark):
            result = stage(spark, docs, base_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
        if before:
            remove(spark, before)
        before = path
    return docs
