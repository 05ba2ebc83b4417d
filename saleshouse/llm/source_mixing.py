"""Mixing document sources to target weights by entropy balancing.

Each source gets a target in words.  Of all rates that make its documents add up to the target, balancing takes
those closest to 1 by relative entropy: a document of n words is used exp(t n) times, and never more than the limit.
The tilt t of each source solves a convex problem, whose Newton steps Spark computes for all sources at once from the
number of documents of each length.  Rates are then rounded to whole copies that keep each source's total.

Tilts favour the shorter documents of a source that gives less than it has, and the longer ones of a source that
gives more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.llm.storage import workspace, written
from saleshouse.operators.keys import dense_keys

WORD = r"[^\x20\x09-\x0D]+"

SLICE_DOCS = 50_000
"""About the most documents of one source and length that are ranked together."""


def source_targets(sources: DataFrame, weights: list[float], share: float, limit: float, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds ``number`` and ``target`` to the sources (``source``, ``source_size``).

    Sources in code-point order, NULL last, take the weights in turn and share ``share`` times all words by them.  No
    target exceeds ``limit`` times its source; the excess goes to the others by weight until none does."""
    numbered = dense_keys(sources, [F.col("source").asc_nulls_last()], "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int") + 1)
    numbered = keep(numbered.withColumn("weight", weight.cast("double")))
    most, level, full = limit * F.col("source_size"), 0.0, -1
    words = share * (numbered.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        over = F.col("weight") * level > most
        now = numbered.agg(F.count_if(over), F.sum(F.when(over, most)), F.sum(F.when(~over, F.col("weight")))).first()
        if now[0] == full or not now[2]:
            return numbered.withColumn("target", F.least(F.col("weight") * level, most))
        full, level = now[0], (words - (now[1] or 0)) / now[2]


def tilts(lengths: DataFrame, sources: DataFrame, limit: float, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``number`` and ``tilt`` of each source whose target lies below its limit.

    ``lengths`` counts the documents (``docs``) of each source and ``size``.  A Newton step on the logarithm of the words
    taken that leaves the known bounds of the solution is replaced by their middle.  Words are added up as decimals, so that
    the order of addition changes nothing."""
    ratio = F.col("target") / F.col("source_size")
    state = sources.where((F.col("source_size") > 0) & (F.col("target") < limit * F.col("source_size"))).select(
        "number", "target", F.lit(0.0).alias("tilt"), F.least(F.log(ratio), F.lit(0.0)).alias("low"),
        F.when(ratio > 1, F.log(F.lit(float(limit)))).otherwise(0.0).alias("high"), F.lit(False).alias("done"))
    state = keep(state)
    while not state.where("NOT done").isEmpty():
        rate = F.exp(F.col("tilt") * F.col("size"))
        words = F.col("docs") * F.col("size") * F.least(rate, F.lit(float(limit)))
        slope = F.when(rate < limit, words * F.col("size")).otherwise(0.0)
        sums = lengths.join(state, "number").groupBy(*state.columns).agg(
            F.sum(words.cast("decimal(38,6)")).cast("double").alias("taken"), F.sum(slope.cast("decimal(38,6)")).cast("double").alias("slope"))
        taken, target, tilt = F.col("taken"), F.col("target"), F.col("tilt")
        low = F.when(taken < target, tilt).otherwise(F.col("low"))
        high = F.when(taken < target, F.col("high")).otherwise(tilt)
        newton = tilt - F.try_divide(taken * F.log(F.try_divide(taken, target)), F.col("slope"))
        inside = F.when((newton > low) & (newton < high), newton)
        done = F.abs(taken - target) <= F.greatest(F.lit(0.5), target * 1e-6)
        state = keep(sums.select(
            "number", "target", F.when(done, tilt).otherwise(F.coalesce(inside, (low + high) / 2)).alias("tilt"),
            low.alias("low"), high.alias("high"), done.alias("done")))
    return state.select("number", "tilt")


def whole_copies(groups: DataFrame, limit: int) -> DataFrame:
    """Adds ``copies``, the copies that all documents of a group get together.

    Groups hold ``docs`` documents of one source and length with one rate.  From the longest to the shortest, the running
    sum of copies is rounded, so that no length is favoured.  What a source's words then differ from its target is made up
    by its shortest documents."""
    before = Window.partitionBy("number").orderBy(F.desc("size"), "slice")
    running = F.floor(F.sum(F.col("docs") * F.col("rate")).over(before) + 0.5)
    groups = groups.withColumn("running", running).withColumn("copies", F.col("running") - F.coalesce(F.lag("running").over(before), F.lit(0)))
    missing = F.col("target") - F.sum(F.col("size") * F.col("copies")).over(Window.partitionBy("number"))
    room = F.when(F.col("missing") > 0, limit * F.col("docs") - F.col("copies")).otherwise(F.col("copies"))
    shortest = Window.partitionBy("number").orderBy("size", "slice").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("missing", missing).withColumn("room", room)
    left = F.abs("missing") - F.coalesce(F.sum(F.col("room") * F.col("size")).over(shortest), F.lit(0))
    change = F.greatest(F.least(F.floor(F.try_divide(left, F.col("size"))), F.col("room")), F.lit(0))
    return groups.withColumn("copies", F.col("copies") + F.coalesce(F.signum("missing").cast("long") * change, F.lit(0))).drop("running", "missing", "room")


def mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: int = 2) -> DataFrame:
    """How often a mix of all sources takes each document.

    Reads ``doc_id``, ``source`` and ``text``; other columns are ignored.  ``size`` counts the words of the text, runs of
    characters other than white space (0 for a NULL text).  ``source_size`` and ``target`` are the words that the document's
    source has and that it is to give, see ``source_targets``; documents without a source form one.  ``copies`` is a whole
    number up to ``limit``, and ``taken`` the words of all copies.  Copies go by a hash of the ids, so a rerun gives the
    same mix; rows with one id count as documents of their own."""
    with workspace(docs.sparkSession, "mixing") as keep:
        size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        sizes = keep(docs.select("doc_id", "source", size.alias("size")))
        sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = keep(source_targets(sources, list(weights), share, limit, keep))
        number = targets.select(F.col("source").alias("named"), "number")
        numbered = sizes.join(number, F.col("source").eqNullSafe(F.col("named"))).select("doc_id", "number", "size")
        lengths = keep(numbered.groupBy("number", "size").agg(F.count("*").alias("docs")))
        rate = F.coalesce(F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(limit))), F.lit(float(limit)))
        rates = lengths.join(tilts(lengths.where("size > 0"), targets, limit, keep), "number", "left").select(
            "number", "size", rate.alias("rate"), F.ceil(F.col("docs") / SLICE_DOCS).alias("slices"))
        rates = keep(rates)
        part = F.pmod(F.xxhash64("doc_id"), F.col("slices")).alias("slice")
        sliced = numbered.join(rates, ["number", "size"]).select("doc_id", "number", "size", "rate", part)
        groups = sliced.groupBy("number", "size", "rate", "slice").agg(F.count("*").alias("docs"))
        groups = whole_copies(groups.join(targets.select("number", "source_size", "target"), "number"), limit)
        rank = F.row_number().over(Window.partitionBy("number", "size", "slice").orderBy(F.xxhash64("doc_id"), "doc_id"))
        each = F.call_function("div", "copies", "docs") + F.when(F.col("rank") <= F.pmod("copies", "docs"), 1).otherwise(0)
        dealt = sliced.drop("rate").withColumn("rank", rank).join(keep(groups.drop("rate")), ["number", "size", "slice"])
        result = dealt.withColumn("copies", each).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
        return written(result, "mixture")[0]
