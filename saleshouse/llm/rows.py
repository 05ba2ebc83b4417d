"""Carrying whole rows through an operator that adds columns of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and, in the struct ``rest``, the other columns; none can clash."""
    others = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.col("doc_id").alias("doc_id"), *others).alias("rest"))


def unpacked(rows: DataFrame, docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """The columns of ``docs`` again, in their order, with ``text`` as given."""
    column = F.col(text) if isinstance(text, str) else text
    return rows.select(*(
        column.alias(c) if c == "text" else F.col("rest.doc_id" if c == "doc_id" else f"rest.c{k}").alias(c)
        for k, c in enumerate(docs.columns)
    ))
