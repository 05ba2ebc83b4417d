"""Packing tokenised documents into training sequences by non-negative least squares.

Documents are cut into whole windows and a rest.  Combinations of two or three rest lengths that fill
a window exactly are enumerated, their repeat counts are solved against the histogram of rests, and
what rounding leaves over is laid end to end and cut where a window is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from saleshouse.llm.words import library_encoder, text_blocks

WINDOW = 1024
POOL = 10_000
"""Documents packed together; a task packs pool after pool, so its memory does not grow."""


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows of three ascending lengths, 0 for none, that sum to the window; all lengths occur."""
    there = np.zeros(window + 1, bool)
    there[lengths] = there[0] = True
    a, b = np.meshgrid(np.flatnonzero(there), np.flatnonzero(there), indexing="ij")
    c = window - a - b
    fits = (a <= b) & (b <= c) & (b > 0)
    fits[fits] = there[c[fits]]
    return np.column_stack((a[fits], b[fits], c[fits]))


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = 60) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that the lengths used come
    close to the histogram.  Multiplicative updates keep every count at or above zero."""
    weights = histogram.astype(float)
    weights[0] = 0
    counts = np.full(len(combos), histogram.sum() / max(len(combos), 1))
    wanted = weights[combos].sum(1)
    for _ in range(steps):
        used = np.bincount(combos.ravel(), np.repeat(counts, 3), len(histogram))
        used[0] = 0
        counts *= wanted / np.maximum(used[combos].sum(1), 1e-12)
    return counts


def pack(lengths: np.ndarray, window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (item, start in the item, length) that hold each item's ``length`` once.

    Every sequence is full, but for the last ones, whose lengths are falling powers of two, so that
    none needs padding.  Lengths lie between 1 and ``window`` - 1."""
    histogram = np.bincount(lengths, minlength=window + 1)
    items = {n: list(np.flatnonzero(lengths == n)) for n in np.flatnonzero(histogram)}
    combos = combinations(np.flatnonzero(histogram), window)
    counts = np.rint(repeat_counts(combos, histogram)).astype(int)
    sequences = []
    for k in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]:
        own = [int(n) for n in combos[k] if n]
        for _ in range(counts[k]):
            if any(len(items[n]) < own.count(n) for n in own):
                break
            sequences.append([(int(items[n].pop()), 0, n) for n in own])
    rest = [(int(i), n) for n in sorted(items, reverse=True) for i in items[n]]
    left = int(sum(n for _, n in rest))
    room, current = 0, []
    for item, n in rest:
        start = 0
        while start < n:
            if not room:
                room = window if left >= window else 1 << (left.bit_length() - 1)
                left -= room
                current = []
                sequences.append(current)
            take = min(room, int(n) - start)
            current.append((item, start, take))
            start, room = start + take, room - take
    return sequences


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Packs every whole text (NULL: empty), ended by ``end_id``, into sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in its document, ``token_ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and its ``offset`` there.  Repeated
    rows are packed each for itself; other columns are left out.  Each task packs its own
    documents, without a shuffle; a sequence never spans tasks.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 40
        rests: list[tuple] = []  # id, whole tokens, where the rest starts, its ids

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            names = ("doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")
            types = (id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names)

        def pool() -> pa.RecordBatch:
            nonlocal sequence
            pieces = []
            for own in pack(np.array([len(r[3]) // 4 for r in rests]), window):
                offset = 0
                for i, start, n in own:
                    doc_id, total, at, ids = rests[i]
                    pieces.append((doc_id, at + start, n, ids[4 * start : 4 * (start + n)], total, sequence, offset))
                    offset += n
                sequence += 1
            rests.clear()
            return rows(pieces)

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for part, texts in text_blocks(batch):
                whole = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    for at in range(0, total - window + 1, window):
                        whole.append((doc_id, at, window, ids[4 * at : 4 * (at + window)], total, sequence, 0))
                        sequence += 1
                    if total % window:
                        at = total - total % window
                        rests.append((doc_id, total, at, ids[4 * at :]))
                if whole:
                    yield rows(whole)
                while len(rests) >= POOL:
                    yield pool()
        if rests:
            yield pool()

    shape = f"doc_id {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(packed, shape)
