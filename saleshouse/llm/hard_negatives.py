"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors meet all rows in tiles.  A tile's inner products come from Strassen's multiplication, which is exact on
integers.  Each anchor keeps a heap of its best rows per score window; heaps of different tiles are merged.  The
first pass finds the positives, the second the negatives in the windows that the positives' scores open.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.llm.pivot_search import products, whole_vectors
from saleshouse.llm.storage import workspace, written

LEAF = 32
"""Matrices with a side of at most this length are multiplied directly."""

ANCHOR_ROWS = 32_768
CANDIDATE_ROWS = 65_536
"""The most anchors and candidates that one task holds; more are split."""

TILE = (1024, 4096)
"""Anchors and candidates that are multiplied at once."""

NEVER = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by seven products of their quarters.

    Odd sides are padded with zeros.  Sums and differences of quarters are integers, so nothing is rounded."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        return products(a, b.T)
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, side % 2) for side in a.shape])
    b = np.pad(b, [(0, side % 2) for side in b.shape])
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * k), np.int64)
    out[:i, :k] = p1 + p4 - p5 + p7
    out[:i, k:] = p3 + p5
    out[i:, :k] = p2 + p4
    out[i:, k:] = p1 - p2 + p3 + p6
    return out[:rows, :columns]


class Heaps:
    """The ``k`` highest scores of each row with their ids; equal scores go to the smaller id."""

    def __init__(self, rows: int, k: int):
        self.scores, self.ids = np.full((rows, k), NEVER), np.zeros((rows, k), np.int64)

    def push(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offers scores to rows; all heaps that get any are sorted anew."""
        own, k = np.unique(rows), self.scores.shape[1]
        row = np.concatenate((np.repeat(own, k), rows))
        score, ident = np.concatenate((self.scores[own].ravel(), scores)), np.concatenate((self.ids[own].ravel(), ids))
        order = np.lexsort((ident, ~score, row))
        row, score, ident = row[order], score[order], ident[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < k
        self.scores[row[best], rank[best]], self.ids[row[best], rank[best]] = score[best], ident[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _search(anchors: pa.Table, candidates: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best ``k`` candidates in each window of each anchor."""
    candidates = candidates.sort_by("vec_id")
    ids, labels, vectors = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy(), _matrix(candidates["v"])
    anchor_ids, anchor_labels, own = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["v"])
    low, high = _matrix(anchors["low"]), _matrix(anchors["high"])
    heaps = [Heaps(len(own), k) for _ in range(low.shape[1])]
    for at in range(0, len(own), TILE[0]):
        rows = slice(at, at + TILE[0])
        for start in range(0, len(ids), TILE[1]):
            there = slice(start, start + TILE[1])
            scores = strassen(own[rows], vectors[there].T)
            fits = (anchor_labels[rows, None] == labels[there]) == same_label
            fits &= anchor_ids[rows, None] != ids[there]
            for slot, heap in enumerate(heaps):
                for a, b in ((0, 64), (64, 512), (512, TILE[1])):  # a first few scores keep most others out
                    part = scores[:, a:b]
                    least = heap.scores[rows, -1:]
                    row, column = np.nonzero(fits[:, a:b] & (part > least) & (part >= low[rows, slot, None]) & (part <= high[rows, slot, None]))
                    if len(row):
                        heap.push(row + at, part[row, column], ids[there][a:b][column])
    scores = np.stack([h.scores for h in heaps], 1)
    anchor, slot, place = np.nonzero(scores != NEVER)
    found = np.stack([h.ids for h in heaps], 1)[anchor, slot, place]
    return pa.table({"anchor": anchors["anchor"].to_numpy()[anchor], "slot": slot.astype(np.int32), "vec_id": found, "score": scores[anchor, slot, place]})


def best_in_windows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor``, ``slot``, ``rank``, ``vec_id`` and ``score``: for each window of each anchor the ``k`` highest scores
    among rows of the same or of another label.

    ``anchors`` holds ``anchor`` (a number of its own), ``anchor_id``, ``label``, ``v`` and the arrays ``low`` and ``high``,
    one window each.  Heaps of all tasks are merged by rank."""
    n, asked = rows.count(), anchors.count()
    blocks = max(-(-asked // ANCHOR_ROWS), 1)
    slices = max(-(-n // CANDIDATE_ROWS), min(n // TILE[1], n // max(asked, 1)), 1)

    def dealt(frame: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        there = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        return frame.select("*", F.pmod(F.xxhash64("v"), F.lit(parts)).cast("int").alias(own), there)

    asking = dealt(anchors, "block", blocks, "slice", slices).groupBy("block", "slice")
    offered = dealt(rows, "slice", slices, "block", blocks).groupBy("block", "slice")
    schema = "anchor long, slot int, vec_id long, score long"
    nothing = pa.table({"anchor": pa.array([], pa.int64()), "slot": pa.array([], pa.int32()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search(left, right, k, same_label) if left.num_rows and right.num_rows else nothing

    heaps = asking.cogroup(offered).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id"))
    return heaps.withColumn("rank", rank).where(F.col("rank") <= k)


def percent(score: Column, share: int) -> Column:
    """``share`` per cent of a whole number, rounded down without a detour through doubles."""
    rest = F.pmod(score, F.lit(100))
    return F.call_function("div", score - rest, F.lit(100)) * share + F.call_function("div", rest * share, F.lit(100))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its positives the hardest negatives, with both scores.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label``; other columns are ignored, and so are rows with a NULL in
    any of the three or a component that is NULL or not finite.  Components count as floor(256 x), scores are integer inner
    products, and equal scores go to the smaller ``vec_id``.  An anchor's positives are the first rows of its label with
    another id.  Negatives are the first rows of another label with ``least`` to ``most`` per cent of the positive's score; a
    positive without any has no row.  Repeated rows are candidates each, and anchors once."""
    spark = vectors.sparkSession
    with workspace(spark, "hard-negatives") as keep:
        rows = keep(whole_vectors(vectors.where("label IS NOT NULL"), "label").withColumn("vec_id", F.col("vec_id").cast("long")))
        asked = keep(rows.where(anchors).distinct().select(F.monotonically_increasing_id().alias("anchor"), F.col("vec_id").alias("anchor_id"), "label", "v"))
        everything = asked.select("*", F.array(F.lit(NEVER)).alias("low"), F.array(F.lit(HIGHEST)).alias("high"))
        best = keep(best_in_windows(everything, rows, positives, True).select("anchor", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
        n = F.size("scores")
        padding = F.array_repeat(F.lit(0).cast("long"), F.lit(positives) - n)
        windows = best.groupBy("anchor").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"]).alias("scores")).select(
            "anchor",
            F.concat(F.transform("scores", lambda p: -percent(-p, least)), F.transform(padding, lambda p: p + 1)).alias("low"),
            F.concat(F.transform("scores", lambda p: percent(p, most)), padding).alias("high"))
        hard = best_in_windows(keep(asked.join(windows, "anchor")), rows, negatives, False)
        hard = hard.select("anchor", (F.col("slot") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        result = hard.join(best, ["anchor", "place"]).join(asked.select("anchor", "anchor_id"), "anchor")
        return written(result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard-negatives")[0]
