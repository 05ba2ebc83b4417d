"""Quality rules with a ledger: each rule is evaluated once per document and leaves one failure bit
beside the measurements, so that policies can be changed and compared without reading texts again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleshouse.llm.rows import packed, unpacked
from saleshouse.llm.statistics import RULE_MEASURES, rule_measures
from saleshouse.llm.words import text_blocks

RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "shouting": "10 * n_upper_words > 3 * n_words",
    "repeated_lines": "10 * n_dup_line_words > 3 * n_words",
    "word_length": "word_chars < 2 * n_words",
    "few_distinct_words": "n_words >= 50 AND 10 * n_stretch_distinct < n_words",
}
"""Rule name -> condition over the measurements under which a document fails; bit k is the k-th rule."""

BASE_RULES = ("few_words", "repeated_passages")
POLICIES = {"base": BASE_RULES, "v1": tuple(RULES)}
"""Policy version -> the rules that reject a document."""


def rule_mask(names: tuple[str, ...]) -> int:
    return sum(1 << k for k, name in enumerate(RULES) if name in names)


def ledger(docs: DataFrame, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carried`` columns, the measurements and ``failed_rules``, one bit per rule of ``RULES``.

    One row per row of ``docs``: NULL texts count as empty and fail ``few_words``, repeated rows are
    judged each for itself, other columns are left out.  Nothing is shuffled.
    """
    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in carried]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch):
                values = np.array([rule_measures(t) for t in texts], np.int64).T
                yield pa.record_batch([*(part.column(c) for c in carried), *map(pa.array, values)], [*carried, *RULE_MEASURES])

    used = dict.fromkeys((*carried, "text"))
    rows = docs.select(*used).mapInArrow(measured, ", ".join([*kinds, *(f"{m} long" for m in RULE_MEASURES)]))
    bits = sum((F.when(F.expr(rule), 1 << k).otherwise(0) for k, rule in enumerate(RULES.values())), F.lit(0))
    return rows.withColumn("failed_rules", bits.cast("long"))


def rejects(policy: str) -> Column:
    """Whether a policy rejects a ledger row."""
    return F.col("failed_rules").bitwiseAND(rule_mask(POLICIES[policy])) != 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: the documents it fails and those that only it rejects, which the policy
    would keep without the rule.  Rows are first counted per pattern of failure bits."""
    mask = rule_mask(POLICIES[policy])
    patterns = rows.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("failed")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(rule_mask((n,))).cast("long").alias("bit")) for n in POLICIES[policy])))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("failed", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
        )
    )


def verdicts(docs: DataFrame, policy: str = "v1", carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ledger of ``docs`` with ``base_failed`` and ``kept``, the verdict of a policy.

    A document that fails a base rule is never kept, whatever the policy says."""
    return ledger(docs, carried).withColumns({"base_failed": rejects("base"), "kept": ~(rejects("base") | rejects(policy))})


def kept_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with all their columns.

    The texts are read once and rows are judged where they are, so repeated or NULL ids and columns
    named like measurements make no difference."""
    return unpacked(verdicts(packed(docs), policy, ("text", "rest")).where("kept"), docs)
