"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more coordinate that puts all on one sphere; then the largest inner product is the
smallest distance.  Each vector is keyed by its nearest pivot and its distance from it.  By the triangle
inequality a query can have a hit only in rings around a pivot that its own distance allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.llm.storage import workspace, written

SCALE = 256
PIVOTS = 64
SAMPLE = 4_000
"""Vectors that the pivots are fitted on; all are indexed."""

RINGS = 8
ROUNDS = ((0, 8), (8, 64), (64, PIVOTS * RINGS))
"""Rings that each round visits at most, counted from a query's nearest."""

CELL_ROWS = 20_000
QUERY_ROWS = 20_000
"""About the most vectors and queries that one task compares at once; larger groups are split."""


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1) if len(flat) else np.zeros((0, 0), np.int64)


def whole_vectors(vectors: DataFrame, *others: str) -> DataFrame:
    """``vec_id``, the columns ``others`` and ``v``, the components as floor(256 x); rows with a NULL or a
    component that is NULL or not finite are left out, shorter vectors end in zeros."""
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda e: F.coalesce(~F.isnan(e) & (F.abs(e) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine).select("vec_id", *others, F.transform(x, lambda e: F.floor(e * SCALE).cast("long")).alias("v"))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    return rows.withColumn("v", F.when(F.size("v") == width, F.col("v")).otherwise(F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows; through doubles where these hold them exactly."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


def fit_pivots(points: np.ndarray, n: int = PIVOTS, rounds: int = 8) -> np.ndarray:
    """A few rounds of k-means from evenly spread sample points."""
    pivots = points[np.linspace(0, len(points) - 1, min(n, len(points))).astype(int)].astype(float)
    for _ in range(rounds):
        near = distances(points, pivots).argmin(1)
        for k in range(len(pivots)):
            if (near == k).any():
                pivots[k] = points[near == k].mean(0)
    return pivots


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def top_products(vectors: DataFrame, k: int = 5, queries: str = "vec_id % 50 = 0") -> DataFrame:
    """Each query's ``k`` highest inner products with all rows of another id: ``query_id``, ``rank``,
    ``vec_id``, ``score``; ties go to the smaller ``vec_id``.

    A query first visits its nearest rings.  The scores found there bound the distance at which a better row can lie, and
    each further round visits the next rings outwards within that bound, which it tightens, until none is left.  No ring within
    the bound is skipped, so the result is exact.  An id that several rows share is listed once per row.  Equal rows of a
    query are searched once, and different ones each for itself."""
    with workspace(vectors.sparkSession, "pivot-search") as keep:
        rows = keep(whole_vectors(vectors))
        norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
        radius2 = rows.agg(F.max(norm)).first()[0]
        if radius2 is None:
            none = rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
            return written(none, "top-products")[0]
        sample = rows.select("v").orderBy(F.xxhash64("vec_id"), "vec_id", "v").limit(SAMPLE).toPandas()["v"]
        pivots = fit_pivots(lifted(np.array(sample.tolist(), np.int64).reshape(len(sample), -1), radius2))
        keyed = keep(_keyed(rows, pivots, radius2))
        widest = keyed.agg(F.max("far")).first()[0] or 1.0
        ring = F.least(F.floor(F.col("far") / (widest / RINGS)), F.lit(RINGS - 1))
        indexed = keyed.select((F.col("pivot") * RINGS + ring).cast("int").alias("cell"), "far", "vec_id", "v")
        sizes = indexed.groupBy("cell").agg(F.min("far").alias("low"), F.max("far").alias("high"), F.count("*").alias("n")).toPandas()
        asked = keep(rows.where(queries).distinct().select(F.monotonically_increasing_id().alias("query"), F.col("vec_id").alias("query_id"), F.col("v").alias("q")))
        best = None
        for first, last in ROUNDS:
            known = asked.withColumn("least", F.lit(None).cast("long")) if best is None else asked.join(
                best.where(F.col("rank") == k).select("query", F.col("score").alias("least")), "query", "left")
            visits = keep(_next_rings(known, pivots, sizes, radius2, first, last))
            found = _search_rings(visits, asked, indexed, sizes, k)
            found = found if best is None else found.union(best.drop("rank"))
            order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
            best = keep(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        return written(best.select("query_id", "rank", "vec_id", "score"), "top-products")[0]


def lifted(v: np.ndarray, radius2: float, query: bool = False) -> np.ndarray:
    """Vectors with one more coordinate that puts them on one sphere; queries stay in its plane."""
    x = v.astype(float)
    return np.column_stack((x, np.zeros(len(x)) if query else np.sqrt(np.maximum(radius2 - (x**2).sum(1), 0))))


def _keyed(rows: DataFrame, pivots: np.ndarray, radius2: float) -> DataFrame:
    """The rows with their nearest pivot and their distance from it."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(lifted(_matrix(batch.column("v")), radius2), pivots)
            near = far.argmin(1)
            yield pa.record_batch({"pivot": near.astype(np.int32), "far": far[np.arange(len(far)), near], "vec_id": batch.column("vec_id"), "v": batch.column("v")})

    return rows.mapInArrow(key, f"pivot int, far double, vec_id {rows.schema['vec_id'].dataType.simpleString()}, v array<long>")


def _next_rings(asked: DataFrame, pivots: np.ndarray, sizes: pd.DataFrame, radius2: float, first: int, last: int) -> DataFrame:
    """``query`` and ``cell`` for the ``first`` to ``last`` nearest rings that may hold a row better than the score ``least``.

    By the triangle inequality a ring is at least as far from a query as its pivot's distance lies outside the ring's."""
    cell, low, high = (sizes[c].to_numpy() for c in ("cell", "low", "high"))

    def outwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                v = _matrix(part.column("q"))
                least = part.column("least").to_numpy(zero_copy_only=False).astype(float)
                reach = np.sqrt(np.maximum((v.astype(float) ** 2).sum(1) + radius2 - 2 * least, 0))
                reach = np.where(np.isnan(reach), np.inf, reach * (1 + 1e-9) + 1e-3 * (1 + radius2**0.5 * 1e-6))
                far = distances(lifted(v, radius2, query=True), pivots)[:, cell // RINGS]
                gap = np.maximum(np.maximum(far - high, low - far), 0)
                order = np.argsort(gap, axis=1, kind="stable")[:, first:last]
                row, place = np.nonzero(np.take_along_axis(gap, order, 1) <= reach[:, None])
                yield pa.record_batch({"query": part.column("query").to_numpy()[row], "cell": cell[order[row, place]].astype(np.int32)})

    return asked.select("query", "q", "least").mapInArrow(outwards, "query long, cell int")


def _search_rings(visits: DataFrame, asked: DataFrame, indexed: DataFrame, sizes: pd.DataFrame, k: int) -> DataFrame:
    """``query``, ``query_id``, ``vec_id`` and ``score`` of each query's ``k`` best rows in each part of the rings it visits.

    Rings of many rows or many visitors are split, and rings that nobody visits are left out."""
    spark = visits.sparkSession
    parts = spark.createDataFrame([(int(c), -(-int(n) // CELL_ROWS)) for c, n in zip(sizes["cell"], sizes["n"])], "cell int, parts int")
    blocks = visits.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks")).join(F.broadcast(parts), "cell")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n, *of: F.pmod(F.xxhash64(*of), F.col(n)).cast("int")
    asking = visits.join(F.broadcast(blocks), "cell").select("query", "cell", own("blocks", "query").alias("block"), every("parts").alias("part")).join(asked, "query")
    there = indexed.join(F.broadcast(blocks), "cell").select("cell", own("parts", "vec_id", "v").alias("part"), every("blocks").alias("block"), "vec_id", "v")
    id_kind = indexed.schema["vec_id"].dataType.simpleString()
    id_type = pa.int64() if id_kind == "bigint" else pa.int32()
    empty = pa.table({"query": pa.array([], pa.int64()), "query_id": pa.array([], id_type), "vec_id": pa.array([], id_type), "score": pa.array([], pa.int64())})

    def search(asking: pa.Table, there: pa.Table) -> pa.Table:
        if not asking.num_rows or not there.num_rows:
            return empty
        there = there.sort_by("vec_id")
        v, ids = _matrix(there.column("v")), there.column("vec_id").to_numpy()
        out = []
        for at in range(0, asking.num_rows, 500):
            part = asking.slice(at, 500)
            own = part.column("query_id").to_numpy()
            for query, query_id, scores in zip(part.column("query").to_numpy(), own, products(_matrix(part.column("q")), v)):
                others = np.flatnonzero(ids != query_id) if query_id in ids[np.searchsorted(ids, query_id) :][:1] else slice(None)
                left, s = ids[others], scores[others]
                best = np.flatnonzero(s >= np.partition(s, -k)[-k]) if len(s) > k else np.arange(len(s))
                best = best[np.argsort(-s[best], kind="stable")[:k]]
                out.append((np.full(len(best), query), np.full(len(best), query_id), left[best], s[best]))
        return pa.table([pa.array(np.concatenate(c), t) for c, t in zip(zip(*out), empty.schema.types)], empty.schema.names)

    keys = ("cell", "part", "block")
    return asking.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(search, f"query long, query_id {id_kind}, vec_id {id_kind}, score long")
