"""Byte-level BPE encoding by one walk over a trie of the distinct words, and decoding.

The last token of a prefix's encoding is the only vocabulary entry that ends the prefix and stays
apart from the encoding before it.  Words are visited in sorted order, which is a depth-first walk
over their trie, so the encoding of a shared prefix is computed once.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.llm.words import CACHED_WORDS, CachedEncoder, text_blocks

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that the vocabulary file writes for each byte: printable ones stand for themselves,
    the others for the code points from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TrieBpe:
    """Vocabulary, merges and added tokens of a byte-level BPE file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()

        def as_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.id_of = {as_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.code_of = {t: i.to_bytes(4, "little") for t, i in self.id_of.items()}
        self.longest = max(map(len, self.id_of))
        self.merge_rank: dict[tuple[bytes, bytes], int] = {}
        self.parts: dict[bytes, tuple[int, bytes, bytes]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            self.merge_rank[left, right] = rank
            self.parts.setdefault(left + right, (rank, left, right))
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: t for t, i in self.id_of.items()} | {i: t.encode() for t, i in self.added.items()}
        self.words = regex.compile(WORD_PATTERN)
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self._apart: dict[tuple[bytes, bytes], bool] = {}
        self._words: dict[bytes | str, bytes] = {t: i.to_bytes(4, "little") for t, i in self.added.items()}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int, float]]:
        """The tokens at one edge (1: left, 2: right) while the token is merged together: each with
        the merge that makes it and the merge that uses it up."""
        steps, used = [], float("inf")
        while token in self.parts:
            made = self.parts[token]
            steps.append((token, made[0], used))
            token, used = made[side], made[0]
        return [*steps, (token, -1, used)]

    def apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge joins two neighbouring tokens across their border.

        Merges run by rank, equal ones from left to right, so a pair at the border merges if both
        of its tokens exist by then and neither was used up before.
        """
        result = not any(
            made_l < rank < used_l and made_r < rank <= used_r
            for x, made_l, used_l in self._edge(left, 2)
            for y, made_r, used_r in self._edge(right, 1)
            if (rank := self.merge_rank.get((x, y))) is not None
        )
        if len(self._apart) > 600_000:
            self._apart.clear()
        self._apart[left, right] = result
        return result

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of every word; one depth-first walk over the trie of the words."""
        out, code_of, known = {}, self.code_of, self._apart
        before = b""
        last: list[bytes] = [b""]  # the last token of each prefix of the current path
        ids: list[bytes] = [b""]  # and the prefix's ids
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], ids[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - self.longest), end):
                    token = word[start:end]
                    code = code_of.get(token)
                    if code is None:
                        continue
                    if start:
                        pair = last[start], token
                        apart = known.get(pair)
                        if not (self.apart(*pair) if apart is None else apart):
                            continue
                    last.append(token)
                    ids.append(ids[start] + code)
                    break
            out[word] = ids[-1]
            before = word
        return out

    def encode_all(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece of text; strings of added tokens become those tokens."""
        split: list[list[bytes | str]] = []
        for piece in pieces:
            if self.added_pattern and self.added_pattern.search(piece):
                spans = self.added_pattern.split(piece)
                split.append([x for s in spans for x in ([s] if s in self.added else [w.encode() for w in self.words.findall(s)])])
            else:
                split.append([w.encode() for w in self.words.findall(piece)])
        words = set().union(*split) - self.added.keys()
        if len(self._words) + len(words) > CACHED_WORDS:
            self._words = {t: i.to_bytes(4, "little") for t, i in self.added.items()}
        self._words |= self.encode_words(words - self._words.keys())
        ids = self._words
        return [b"".join(map(ids.__getitem__, own)) for own in split]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _codec(tokenizer_file: str) -> tuple[TrieBpe, CachedEncoder]:
    bpe = TrieBpe(tokenizer_file)
    return bpe, CachedEncoder(bpe.encode_all)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    encoder = _codec(tokenizer_file)[1]
    for batch in batches:
        for part, texts in text_blocks(batch):
            yield pa.record_batch({"doc_id": part.column("doc_id"), "token_ids": pa.array(encoder.encode(texts), pa.binary())})


def _decoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    bpe = _codec(tokenizer_file)[0]
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = [bpe.decode(ids or b"") for ids in part.column("token_ids").to_pylist()]
            yield pa.record_batch({**{c: part.column(c) for c in ("doc_id", "token_ids")}, "decoded": pa.array(texts, pa.string())})


def _id_type(rows: DataFrame) -> str:
    return rows.schema["doc_id"].dataType.simpleString()


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` (binary, little-endian unsigned 32-bit) of every whole text.

    NULL and empty texts have no ids.  Repeated rows stay, other columns are left out.  There is no
    shuffle: each task encodes the distinct words of its own texts once.
    """
    shape = f"doc_id {_id_type(docs)}, token_ids binary"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encoded(batches, tokenizer_file), shape)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` as ``encode_documents`` returns it, with the ``decoded`` text of each row."""
    shape = f"doc_id {_id_type(encoded)}, token_ids binary, decoded string"
    return encoded.select("doc_id", "token_ids").mapInArrow(lambda batches: _decoded(batches, tokenizer_file), shape)


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """What decoding the encoded documents gives, in one Python worker a task instead of two."""
    shape = f"doc_id {_id_type(docs)}, token_ids binary, decoded string"
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _decoded(_encoded(batches, tokenizer_file), tokenizer_file), shape
    )


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the number of ids and the SHA-256 of its ids and of its decoded text."""
    return round_trip(docs, tokenizer_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
