"""Token ids in compact files: canonical Huffman codes of limited length from global counts.

A corpus folder holds three Parquet tables.  ``codes`` gives each id's code length, from which the
canonical codes follow.  ``blocks`` holds the documents in ascending ``doc_id`` order, file after file and
row after row: each row is a block that decodes by itself, with its documents' ids and lengths, the
bit stream and the bit offset of every ``STRIDE``-th token.  ``parts`` gives the tokens of each file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleshouse.llm.storage import remove, written
from saleshouse.llm.words import id_type, library_encoder, text_blocks

LONGEST_CODE = 16
STRIDE = 512
BLOCK_TOKENS = 1_000_000
"""A block ends with the document that brings it to this many tokens."""


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge); 0 for ids that do not occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights, row, is_single = counts[used].astype(np.float64), np.empty(0), []
    for _ in range(longest):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate((weights, pairs))
        order = np.argsort(both, kind="stable")
        row = both[order]
        is_single.append(order < len(used))
    take, own = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for single in reversed(is_single):
        n = int(single[:take].sum())
        own[:n] += 1
        take = 2 * (take - n)
    lengths[used] = own
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes, code, before = np.zeros(len(lengths), np.uint64), 0, 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    for i in order[np.count_nonzero(lengths == 0) :]:
        code <<= int(lengths[i]) - before
        before = int(lengths[i])
        codes[i] = code
        code += 1
    return codes


def pack_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream of some ids and the bit offset of every ``STRIDE``-th one."""
    if not len(ids):
        return b"", np.empty(0, np.int64)
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    window = codes[ids] << (64 - (at & 31) - size).astype(np.uint64)  # 64 bits from the 32-bit word that holds its start
    word = at >> 5
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros(word[-1] + 2, np.uint64)
    out[word[first]] += np.add.reduceat(window >> np.uint64(32), first)
    out[word[first] + 1] += np.add.reduceat(window & np.uint64(0xFFFFFFFF), first)
    return out.astype(">u4").tobytes(), at[::STRIDE]


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and code length for each value of the next ``LONGEST_CODE`` bits."""
    used = np.lexsort((np.arange(len(lengths)), lengths))[np.count_nonzero(lengths == 0) :]
    span = 1 << (LONGEST_CODE - lengths[used].astype(np.int64))
    free = (1 << LONGEST_CODE) - span.sum()
    ids, sizes = np.repeat(used, span), np.repeat(lengths[used], span)
    return np.append(ids, np.zeros(free, int)).astype(np.uint32), np.append(sizes, np.ones(free, int)).astype(np.int64)


def unpack_bits(stream: bytes, offsets: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a bit stream; the runs between bit offsets are decoded side by side."""
    raw = np.frombuffer(stream + bytes(STRIDE * LONGEST_CODE // 8 + 4), np.uint8).astype(np.uint32)
    ahead = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    ids, sizes = table
    at, out = np.array(offsets, np.int64), np.empty((STRIDE, len(offsets)), "<u4")
    for k in range(min(STRIDE, n)):
        bits = (ahead[at >> 3] >> (24 - LONGEST_CODE - (at & 7)).astype(np.uint32)) & ((1 << LONGEST_CODE) - 1)
        out[k] = ids[bits]
        at += sizes[bits]
    return out.T.reshape(-1)[:n] if n > STRIDE else out[:n].T.reshape(-1)


def _token_rows(docs: DataFrame, tokenizer_file: str, end_id: int, kind_of_id: str) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], kind_of_id).tobytes()

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_file, kind_of_id)
        for batch in batches:
            for part, texts in text_blocks(batch):
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": pa.array([x + end for x in encoder.encode(texts)], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(tokens, f"doc_id {kind}, ids binary")


def _counts(rows: DataFrame, kind_of_id: str) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library_encoder.cache_clear()  # all texts are encoded; the words would fill the worker's memory for nothing
        total = np.zeros(1, np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                own = np.bincount(np.frombuffer(b"".join(batch.column("ids")[i : i + 1000].to_pylist()), kind_of_id))
                if len(own) > len(total):
                    own, total = total, own
                total[: len(own)] += own
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": used, "n": total[used]})

    found = rows.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"].to_numpy(int)] = found["n"]
    return counts


def write_corpus(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Encodes every whole text (NULL: empty), ends it with ``end_id`` and writes a corpus folder.

    Texts are tokenised once, into a staged table that is removed at the end.  Rows with an equal
    ``doc_id`` lie next to each other, those with NULL come first; other columns are left out.  The
    driver sees one count per vocabulary entry."""
    spark = docs.sparkSession
    kind = id_type(tokenizer_file)
    width = np.dtype(kind).itemsize
    staged, staged_path = written(_token_rows(docs, tokenizer_file, end_id, kind), "token-ids")
    lengths = code_lengths(_counts(staged, kind))
    codes = canonical_codes(lengths)
    id_kind = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, docs_of, rows, size = 0, [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(rows), kind)
            bits, offsets = pack_bits(ids, lengths, codes)
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()),
                "doc_ids": pa.array([docs_of], pa.list_(batch.schema.field("doc_id").type)),
                "n_tokens": pa.array([[len(r) // width for r in rows]], pa.list_(pa.int64())),
                "offsets": pa.array([offsets], pa.list_(pa.int64())), "bits": pa.array([bits], pa.binary()),
            })

        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else 0
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                docs_of.append(doc_id)
                rows.append(ids.as_py())
                size += len(rows[-1]) // width
                if size >= BLOCK_TOKENS:
                    yield block()
                    start, docs_of, rows, size = start + size, [], [], 0
        if rows:
            yield block()

    ordered = staged.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").withColumn("part", F.spark_partition_id())
    shape = f"part int, start long, doc_ids array<{id_kind}>, n_tokens array<long>, offsets array<long>, bits binary"
    ordered.mapInArrow(blocks, shape).write.parquet(f"{folder}/blocks")
    remove(spark, staged_path)
    sizes = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum(sizes).alias("n_tokens"))
    parts.coalesce(1).write.parquet(f"{folder}/parts")
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id int, length int").coalesce(1).write.parquet(f"{folder}/codes")


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a corpus folder: ``doc_id``, ``start`` (the tokens of all documents before it),
    ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit, the end id included)."""
    table = spark.read.parquet(f"{folder}/codes").toPandas()
    lengths = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.uint8)
    lengths[table["id"].to_numpy(int)] = table["length"]
    bases, total = {}, 0
    for row in spark.read.parquet(f"{folder}/parts").orderBy("part").collect():  # one row per file
        bases[row.part], total = total, total + row.n_tokens
    stored = spark.read.parquet(f"{folder}/blocks")
    id_kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = decode_table(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                of = lambda name: batch.column(name)[k].as_py()
                n = np.array(of("n_tokens"), np.int64)
                ids = unpack_bits(of("bits"), np.array(of("offsets"), np.int64), int(n.sum()), decoder)
                ends = np.cumsum(n)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_ids")[k].values, "start": bases[of("part")] + of("start") + ends - n,
                    "n_tokens": n, "token_ids": pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
                })

    return stored.mapInArrow(documents, f"doc_id {id_kind}, start long, n_tokens long, token_ids binary")
