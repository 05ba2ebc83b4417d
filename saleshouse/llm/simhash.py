"""Near-duplicate documents by SimHash: tiles of fingerprints are compared exactly with exclusive-or
and bit counts, and tiles whose population counts differ by more than the radius never meet."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleshouse.llm.components import component_roots
from saleshouse.llm.rows import packed, unpacked
from saleshouse.llm.storage import written
from saleshouse.llm.words import text_blocks

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TILE = 4096
"""About the most fingerprints in a tile; larger groups of equal population counts are split."""

QUARTERS = 4
BITS = 64 // QUARTERS


def fingerprint(text: str, words_each: int = SHINGLE_WORDS) -> int:
    """SimHash as a signed 64-bit number; shorter texts are one shingle, texts without words 0.

    A-Z are lowered, words lie between ASCII white space and repeated shingles count again."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(words_each, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    code = xxhash.xxh64_intdigest
    hashes = np.array([code(joined[a:b], SEED) for a, b in zip(first, last)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, carried: tuple[str, ...] = ("doc_id",), words_each: int = SHINGLE_WORDS) -> DataFrame:
    """The ``carried`` columns and the ``fingerprint`` of every whole text (NULL counts as empty)."""
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in carried)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch):
                found = pa.array([fingerprint(t, words_each) for t in texts], pa.int64())
                yield pa.record_batch([*(part.column(c) for c in carried), found], [*carried, "fingerprint"])

    return docs.select(*dict.fromkeys((*carried, "text"))).mapInArrow(prints, f"{kinds}, fingerprint long")


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs within the radius connect: at most one per fingerprint.

    All pairs are compared; a dense group still gives few links."""
    nodes, where = np.unique(np.concatenate((left, right)), return_inverse=True)
    of_left, of_right = where[: len(left)], where[len(left) :]
    root = np.arange(len(nodes))
    rows = max(1, 1_000_000 // max(len(right), 1))
    for at in range(0, len(left), rows):
        near = np.bitwise_count((left[at : at + rows, None] ^ right[None, :]).view(np.uint64)) <= radius
        i, j = np.nonzero(near)
        a, b = of_left[at + i], of_right[j]
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    joined = root != np.arange(len(nodes))
    return nodes[joined], nodes[root[joined]]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints of ``prints`` (distinct, not NULL) at most
    ``radius`` bits apart.

    A tile holds fingerprints with equal population counts in each quarter of their bits.  Two tiles
    meet only if these counts differ by ``radius`` in total at most, which holds for every near pair.
    Tiles and the groups compared at once are bounded; the table of counts has at most 17^4 rows.
    """
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", BITS * k).bitwiseAND((1 << BITS) - 1)) for k in range(QUARTERS)]
    cell = sum((c * (BITS + 2 * radius + 1) ** k for k, c in enumerate(counts)), F.lit(0)).cast("int")
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius]
    offsets = [o for s in steps if (o := sum(x * (BITS + 2 * radius + 1) ** k for k, x in enumerate(s))) >= 0]
    placed = prints.select("fingerprint", cell.alias("cell"))
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiles = placed.join(F.broadcast(sizes), "cell").groupBy("cell", tile.alias("tile")).agg(F.collect_list("fingerprint").alias("own"))
    tiles, _ = written(tiles, "simhash-tiles")
    visits = (
        tiles.select(F.explode(F.array(*map(F.lit, offsets))).alias("step"), F.col("tile").alias("visitor"), F.col("own").alias("others"), "cell")
        .select((F.col("cell") + F.col("step")).alias("cell"), "visitor", "others")
        .join(F.broadcast(sizes), "cell")
        .select("cell", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), "visitor", "others")
        .groupBy("cell", "tile", "visitor").agg(F.flatten(F.collect_list("others")).alias("others"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, others in zip(batch.column("own"), batch.column("others")):
                a, b = spanning_links(own.values.to_numpy(), others.values.to_numpy(), radius)
                if len(a):
                    yield pa.record_batch({"a": a, "b": b})

    return visits.join(tiles, ["cell", "tile"]).select("own", "others").mapInArrow(compare, "a long, b long")


def _components(rows: DataFrame, least: Column, radius: int) -> DataFrame:
    """``fingerprint`` and ``first``, the smallest ``least`` of all rows that it reaches."""
    prints, _ = written(rows.groupBy("fingerprint").agg(F.min(least).alias("first")), "fingerprints")
    roots = component_roots(near_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return rooted.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable over
    links of at most ``radius`` bits, for every row.

    Equal texts share a fingerprint and are compared once.  A component without any id has NULL."""
    rows, _ = written(with_fingerprints(docs, words_each=words_each), "simhash-rows")
    found = rows.join(_components(rows, F.col("doc_id"), radius), "fingerprint")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each component, with all columns: the one with the smallest id (NULL ids last)."""
    rows, _ = written(with_fingerprints(packed(docs), ("text", "rest"), words_each).withColumn("row", F.monotonically_increasing_id()), "simhash-rows")
    order = F.struct(F.col("rest.doc_id").isNull().alias("none"), F.col("rest.doc_id").alias("id"), "row")
    kept = _components(rows.select("fingerprint", "rest", "row"), order, radius).select(F.col("first.row").alias("row")).distinct()
    return unpacked(rows.join(kept, "row", "left_semi"), docs)
