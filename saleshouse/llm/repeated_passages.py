"""Removing passages that an earlier document already holds, with a compressed index per shard.

A passage is a window of 13 words.  The smallest five-word hash in a window is its anchor, so equal
windows have equal anchors wherever they occur.  Neighbouring windows with the same anchor form a
piece; pieces meet in the shard of their anchor.  Each shard indexes its distinct pieces and finds by
backward search, for every window, the earliest document that holds it.

Most text occurs once, so anchors are compared first, and only pieces with an anchor found in several
documents are sent to a shard.  An anchor with very many pieces, such as a common phrase among different
words, would fill one shard: its pieces are cut into single windows, which meet by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.llm.fm_index import FmIndex
from saleshouse.llm.rows import packed, unpacked
from saleshouse.llm.words import text_blocks

WINDOW = 13
ANCHOR_WORDS = 5
BLOCK_ROWS = 1_000
"""About the number of documents whose pieces are looked up together."""

MANY_PIECES = 10_000
"""About the number of pieces with one anchor from which on they are spread over all shards."""

CODE_BYTES = 6
LAST = np.iinfo(np.int64).max
_FACTORS = np.array([xxhash.xxh64_intdigest(bytes([k])) | 1 for k in range(WINDOW)], np.uint64)
"""Unrelated odd numbers, so that words which change places change the sum."""


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


@dataclass
class Pieces:
    """Words of some documents, one after another, and their pieces."""

    words: list[list[bytes]]
    codes: np.ndarray  # of every word
    owner: np.ndarray  # document of every word
    first: np.ndarray  # first window of each piece
    last: np.ndarray
    anchor: np.ndarray
    key: np.ndarray  # stands for the words of a piece


def cut(texts: list[str]) -> Pieces:
    words = [t.encode().split() for t in texts]
    owner = np.repeat(np.arange(len(words)), list(map(len, words)))
    codes = np.fromiter((c for own in words for c in map(xxhash.xxh64_intdigest, own)), np.uint64, len(owner))
    codes = (codes >> np.uint64(8 * (8 - CODE_BYTES))) | np.uint64(1)  # never 0
    n = len(codes) - WINDOW + 1
    if n < 1:
        none = np.empty(0, np.int64)
        return Pieces(words, codes, owner, none, none, none, none)
    grams = _mixed(sum(codes[k : len(codes) - ANCHOR_WORDS + 1 + k] * _FACTORS[k] for k in range(ANCHOR_WORDS)))
    least, at = grams[:n].copy(), np.arange(n)
    for k in range(1, WINDOW - ANCHOR_WORDS + 1):
        smaller = grams[k : n + k] < least
        np.copyto(least, grams[k : n + k], where=smaller)
        at[smaller] = np.flatnonzero(smaller) + k
    inside = owner[:n] == owner[WINDOW - 1 :]
    change = np.ones(n + 1, bool)
    change[1:n] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    first, last = edges[:-1], edges[1:] - 1
    first, last = first[inside[first]], last[inside[first]]
    ends = np.concatenate((first, last))
    hashes = _mixed(sum(codes[ends + k] * _FACTORS[k] for k in range(WINDOW)))
    key = _mixed(hashes[: len(first)] * np.uint64(3) + hashes[len(first) :] + (last - first).astype(np.uint64))
    return Pieces(words, codes, owner, first, last, least[first].view(np.int64), key.view(np.int64))


def _window_keys(codes: np.ndarray) -> np.ndarray:
    """For every window the key of a piece that has no other."""
    n = len(codes) - WINDOW + 1
    hashes = _mixed(sum(codes[k : n + k] * _FACTORS[k] for k in range(WINDOW)))
    return _mixed(hashes * np.uint64(3) + hashes).view(np.int64)


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(part):
            yield int(keys[part[0]]), part


def _places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the distinct ``keys``, and where there."""
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    by_key = np.argsort(keys)
    at = by_key[np.minimum(np.searchsorted(keys, wanted, sorter=by_key), len(keys) - 1)]
    hit = np.flatnonzero(keys[at] == wanted)
    return hit, at[hit]


def _long(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def _texts(table: pa.Table) -> list[str]:
    return [t or "" for t in table.column("text").to_pylist()]


def _order(table: pa.Table) -> np.ndarray:
    return table.column("order").to_numpy().astype(np.int64)


def earliest_holders(codes: np.ndarray, sizes: np.ndarray, holder: np.ndarray) -> np.ndarray:
    """For every window of every piece the smallest ``holder`` of a piece that has the window.

    Pieces lie one after another in ``codes``; a piece of ``size`` words has ``size`` - 12 windows."""
    dense = np.unique(codes, return_inverse=True)[1] + 1
    starts = np.cumsum(sizes + 1) - sizes  # a separator before each piece
    text = np.zeros(len(codes) + len(sizes) + 1, np.int64)
    text[_spans(starts, sizes)] = dense
    index = FmIndex(text, WINDOW)
    windows = _spans(starts, sizes - WINDOW + 1)
    low, high = index.search(text, windows, WINDOW)
    holder_at = np.full(len(text), LAST)
    holder_at[_spans(starts, sizes)] = np.repeat(holder, sizes)
    by_rank = np.append(holder_at[index.order], LAST)
    ranges, where = np.unique(low, return_index=True)  # of windows of one length: equal or apart
    ends = high[where]
    least = np.minimum.reduceat(by_rank, np.column_stack((ranges, ends)).ravel())[::2]
    return least[np.searchsorted(ranges, low)]


KNOWN, ASKED, SHARED = -1, 0, 64
"""Kinds of anchor rows; the last two are raised by the binary logarithm of the number of pieces."""


def _anchor_rows(docs: DataFrame, blocks: int) -> DataFrame:
    """The anchors of all pieces with the block of their document, by bucket.

    An anchor that one document of a batch holds is ASKED about in its bucket.  One that several hold
    is KNOWN to recur: its places are spread over all buckets, and its own bucket gets one SHARED row
    for the other batches, so that very common anchors stay few there."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch):
                p = cut(texts)
                if not len(p.first):
                    continue
                document = p.owner[p.first]
                block = part.column("block").to_numpy().astype(np.int64)[document]
                anchors, once, where = np.unique(p.anchor, return_index=True, return_inverse=True)
                low, high = np.full(len(anchors), LAST), np.full(len(anchors), -1)
                np.minimum.at(low, where, document)
                np.maximum.at(high, where, document)
                shared = low < high
                pieces = np.bincount(where[np.unique(p.key, return_index=True)[1]], minlength=len(anchors))
                size = np.log2(np.maximum(pieces, 1)).astype(np.int8)
                known = np.flatnonzero(shared[where])
                which = np.concatenate((once, known))
                kind = np.concatenate((np.where(shared, SHARED, ASKED) + size, np.full(len(known), KNOWN))).astype(np.int8)
                bucket = (p.anchor[which] + np.where(kind == KNOWN, block[which], 0)) % blocks
                sent = [(b, p.anchor[which[at]].tobytes(), block[which[at]].astype(np.int32).tobytes(), kind[at].tobytes()) for b, at in _groups(bucket)]
                types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*sent), types)], ["bucket", "anchors", "blocks", "kinds"])

    return docs.select("block", "text").mapInArrow(rows, "bucket long, anchors binary, blocks binary, kinds binary")


def _recurring(blocks: int, many: int):
    """Of one bucket the anchors, by block, that more than one document holds, and for all blocks those
    with ``many`` pieces."""

    def found_in(table: pa.Table) -> pa.Table:
        anchors = _long(table.column("anchors"))
        block, kind = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("blocks", np.int32), ("kinds", np.int8)))
        asked = kind != KNOWN
        distinct, where, n = np.unique(anchors[asked], return_inverse=True, return_counts=True)
        found = n > 1  # each batch asks once
        found[where[kind[asked] >= SHARED]] = True
        crowded = distinct[found & (np.bincount(where, 2.0 ** (kind[asked] % SHARED), len(distinct)) >= many)].tobytes()
        yes = ~asked
        yes[asked] = found[where]
        anchors, block = anchors[yes], block[yes]
        rows = [(b, anchors[at].tobytes(), b"") for b, at in _groups(block)]
        if crowded:
            rows += [(b, b"", crowded) for b in range(blocks)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.binary(), pa.binary()))], ["block", "anchors", "crowded"])

    return found_in


def _pieces_to_shards(blocks: int):
    def send(docs: pa.Table, shared: pa.Table) -> pa.Table:
        names = ["shard", "block", "keys", "sizes", "codes", "low", "high"]
        types = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
        rows = []
        if docs.num_rows and shared.num_rows:
            p, order, block = cut(_texts(docs)), _order(docs), docs.column("block")[0].as_py()
            use = np.flatnonzero(np.isin(p.anchor, _long(shared.column("anchors"))))
            first, last, key, meet = p.first[use], p.last[use], p.key[use], p.anchor[use]
            crowded = np.isin(meet, _long(shared.column("crowded")))
            if crowded.any():
                windows = _spans(first[crowded], (last - first + 1)[crowded])
                single = _window_keys(p.codes)[windows]
                first, last = (np.concatenate((x[~crowded], windows)) for x in (first, last))
                key, meet = (np.concatenate((x[~crowded], single)) for x in (key, meet))
            keys, once, where = np.unique(key, return_index=True, return_inverse=True)
            own = order[p.owner[first]]
            low, high = np.full(len(keys), LAST), np.full(len(keys), -LAST)
            np.minimum.at(low, where, own)
            np.maximum.at(high, where, own)
            sizes = last[once] - first[once] + WINDOW
            for shard, at in _groups(meet[once] % blocks):
                codes = p.codes[_spans(first[once[at]], sizes[at])].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]
                rows.append((shard, block, keys[at].tobytes(), sizes[at].tobytes(), codes.tobytes(), low[at].tobytes(), high[at].tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names)

    return send


def _search_shard(table: pa.Table) -> pa.Table:
    """Of one shard, for each block, the pieces with a window that an earlier document holds."""
    keys, sizes, low, high = (_long(table.column(c)) for c in ("keys", "sizes", "low", "high"))
    codes = np.zeros((int(sizes.sum()), 8), np.uint8)
    codes[:, :CODE_BYTES] = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint8).reshape(-1, CODE_BYTES)
    distinct, once, where = np.unique(keys, return_index=True, return_inverse=True)
    holder = np.full(len(distinct), LAST)
    np.minimum.at(holder, where, low)
    starts = np.cumsum(sizes) - sizes
    least = earliest_holders(codes.view("<u8").ravel()[_spans(starts[once], sizes[once])], sizes[once], holder)
    n = sizes[once] - WINDOW + 1
    at = np.cumsum(n) - n
    hit = np.flatnonzero(np.minimum.reduceat(least, at)[where] < high)
    blocks = np.repeat(table.column("block").to_numpy(), [len(k) // 8 for k in table.column("keys").to_pylist()])
    rows = []
    for block, part in _groups(blocks[hit]):
        of = where[hit[part]]
        rows.append((block, distinct[of].tobytes(), n[of].tobytes(), least[_spans(at[of], n[of])].tobytes()))
    columns = zip(*rows) if rows else [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.binary()] * 3])], ["block", "keys", "windows", "least"])


def _kept_text(text: str, keep: np.ndarray) -> str:
    """The kept words, one space between them and lines as before; emptied lines go."""
    lines, at = [], 0
    for line in text.encode().split(b"\n"):
        words = line.split()
        left = [w for w, k in zip(words, keep[at : at + len(words)]) if k]
        at += len(words)
        if left or not words:
            lines.append(b" ".join(left))
    return b"\n".join(lines).decode()


def _remove(docs: pa.Table, found: pa.Table) -> pa.Table:
    texts = docs.column("text").to_pylist()
    p, order = cut([t or "" for t in texts]), _order(docs)
    gone = np.zeros(len(p.codes) + 1, np.int64)
    if found.num_rows and len(p.first):
        keys, n, least = (_long(found.column(c)) for c in ("keys", "windows", "least"))
        starts, single = np.cumsum(n) - n, np.flatnonzero(n == 1)
        hit, of = _places(keys, p.key)
        every = _spans(p.first, p.last - p.first + 1)
        alone, at = _places(keys[single], _window_keys(p.codes)[every])
        windows = np.concatenate((_spans(p.first[hit], n[of]), every[alone]))
        holder = least[np.concatenate((_spans(starts[of], n[of]), starts[single[at]]))]
        windows = windows[holder < order[p.owner[windows]]]
        np.add.at(gone, windows, 1)
        np.add.at(gone, windows + WINDOW, -1)
    keep = np.cumsum(gone)[:-1] == 0
    sizes = np.array(list(map(len, p.words)), np.int64)
    ends = np.cumsum(sizes)
    removed = sizes - np.diff(np.concatenate(([0], np.cumsum(keep)))[np.concatenate(([0], ends))]) if len(keep) else sizes * 0
    new = [_kept_text(t, keep[e - s : e]) if r else t for t, s, e, r in zip(texts, sizes, ends, removed)]
    return pa.table({"rest": docs.column("rest"), "text": pa.array(new, pa.string()), "n_words": sizes, "n_removed": removed})


def _sharded_pieces(shape: DataFrame, blocks: int) -> DataFrame:
    """The pieces that may repeat, as one row for each shard and block."""
    shared = _anchor_rows(shape, blocks).groupBy("bucket").applyInArrow(_recurring(blocks, MANY_PIECES), "block long, anchors binary, crowded binary")
    return shape.select("rest", "text", "order", "block").groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        _pieces_to_shards(blocks), "shard long, block long, keys binary, sizes binary, codes binary, low binary, high binary")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes each word in a window of 13 words that starts in a document with a smaller ``doc_id`` too.

    Returns one row per row of ``docs``: ``text``, the word counts ``n_words`` before and ``n_removed``, and
    the other columns in the struct ``rest``; ``deduplicated`` gives the columns of ``docs`` again.

    Windows are judged on the texts as given.  Rows that share an id count as one document and lose
    nothing to each other; rows without an id come last.  Texts that lose nothing stay as they are, NULL
    included; of others the lines stay and white space within them becomes one space.
    """
    blocks = max(docs.count() // BLOCK_ROWS, 8)
    shape = packed(docs).withColumns({"order": F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST))), "block": F.pmod(F.xxhash64("doc_id"), F.lit(blocks))}).drop("doc_id")
    rest = shape.schema["rest"].dataType.simpleString()
    found = _sharded_pieces(shape, blocks).groupBy("shard").applyInArrow(_search_shard, "block long, keys binary, windows binary, least binary")
    return shape.select("rest", "text", "order", "block").groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_remove, f"rest {rest}, text string, n_words long, n_removed long")


def deduplicated(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` after ``without_repeated_passages``; texts that lost all words go."""
    return unpacked(without_repeated_passages(docs).where("n_words = 0 OR n_removed < n_words"), docs)
