"""Text splitting shared by the corpus operators, and a word-level cache around a tokenizer."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 4_000_000
"""Texts are processed in blocks of about this many characters, which bounds a task's memory."""

CACHED_WORDS = 600_000
"""Distinct words after which a worker's cache begins anew; words used again are carried over."""

JOINED_WORDS = 100
"""Plain words that the tokenizer gets as one text."""

PLAIN_WORD = re.compile(" [A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+")
"""A space and letters that every tokenizer keeps together, in either case."""


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with their texts (NULL as empty), each of about ``BLOCK_CHARS``."""
    texts = [t or "" for t in batch.column(column).to_pylist()]
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_CHARS or i == len(texts) - 1:
            yield batch.slice(start, i + 1 - start), texts[start : i + 1]
            start, size = i + 1, 0


def spaced_words(text: str) -> list[str]:
    """Keys of the text's words, cut before each space or line break.

    A key that begins with a space stands for a word without white space before it (the first),
    one that begins with a line break for itself, any other for the word after one space.
    """
    keys = text.replace("\n", " \n").split(" ")
    keys[0] = " " + keys[0]
    return keys


def word_of(key: str) -> str:
    """The piece of text that a key of ``spaced_words`` stands for."""
    return key[1:] if key[:1] == " " else key if key[:1] == "\n" else " " + key


def is_separable(key: str) -> bool:
    """Whether the cuts around the key lie between one white space and other characters.

    Tokenizers treat runs of white space as one unit, so only such cuts leave the ids unchanged.
    """
    body = key[1:] if key[:1] in (" ", "\n") else key
    return bool(body) and not body[0].isspace() and not body[-1].isspace()


class CachedEncoder:
    """Encodes whole texts to the bytes of their ids and encodes equal words once.

    ``encode_all`` maps pieces of text to their ids.  It must not join text over a single white
    space between other characters, nor an ASCII letter or digit with a full stop or comma after it.  Texts with
    runs of white space are encoded as a whole.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[bytes]], cached_words: int = CACHED_WORDS):
        self.encode_all, self.cached_words = encode_all, cached_words
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        self.marks: dict[str, bytes] = {}

    def _ends(self, key: str) -> bytes | None:
        """Ids of a word with a mark at its end, from those of both."""
        stem, mark = self.known[key[:-1]], key[-1]
        if mark not in self.marks:
            self.marks[mark] = self.encode_all([mark])[0]
        return stem if stem is None else stem + self.marks[mark]

    def encode(self, texts: list[str]) -> list[bytes]:
        keys = [spaced_words(t) for t in texts]
        if len(self.known) > self.cached_words:
            self.known, self.older = {}, self.known
        new = set().union(*keys).difference(self.known)
        again = new & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        new -= again
        marked = [k for k in new if k[-1:] in (".", ",") and k[-2:-1].isalnum() and k.isascii()]
        new.difference_update(marked)
        new.update({k[:-1] for k in marked}.difference(self.known))
        words = [k for k in new if is_separable(k)]
        self.known.update(dict.fromkeys(new))
        self.known.update(zip(words, self.encode_all([word_of(k) for k in words])))
        self.known.update({k: self._ends(k) for k in marked})
        ids_of = self.known.__getitem__
        out = []
        for text, own in zip(texts, keys):
            try:
                out.append(b"".join(map(ids_of, own)))
            except TypeError:  # a key with None: a run of white space
                out.append(self.encode_all([text])[0])
        return out


def _tokenizer(tokenizer_file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=8)
def id_type(tokenizer_file: str) -> str:
    """The smallest little-endian type that holds all ids of a vocabulary."""
    return "<u2" if _tokenizer(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"


def _word_edges(tokenizer) -> tuple[np.ndarray, bool]:
    """Which ids stand at an edge of a word, and whether that is its end; else it is the space before it."""
    vocabulary = tokenizer.get_vocab()
    at_end = any(token.endswith("</w>") for token in vocabulary)
    edges = np.zeros(max(vocabulary.values()) + 1, bool)
    edges[[i for token, i in vocabulary.items() if (token.endswith("</w>") if at_end else token[0] == "\u0120")]] = True
    return edges, at_end


def _encode_joined(tokenizer, edges: np.ndarray, at_end: bool, words: list[str], kind: str) -> list[bytes]:
    """Ids of plain words, each with a space before it.

    Many words are encoded as one text, which costs less than a call of the tokenizer's whole chain for
    each, and its ids are cut at the edges of the words."""
    texts = [words[i : i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
    out: list[bytes] = []
    for own, encoding in zip(texts, tokenizer.encode_batch_fast(["".join(t) for t in texts], add_special_tokens=False)):
        ids = np.array(encoding.ids, kind)
        found = np.flatnonzero(edges[ids])
        cuts = np.concatenate(([0], found + 1) if at_end else (found, [len(ids)])) * ids.itemsize
        if len(cuts) != len(own) + 1:
            raise ValueError("the vocabulary does not mark the edges of words")
        data, cuts = ids.tobytes(), cuts.tolist()
        out += [data[a:b] for a, b in zip(cuts, cuts[1:])]
    return out


@functools.lru_cache(maxsize=2)
def library_encoder(tokenizer_file: str, kind: str = "<u4") -> CachedEncoder:
    """An encoder for a byte-level file of the tokenizers library, kept for the worker's later tasks."""
    tokenizer = _tokenizer(tokenizer_file)
    edges, at_end = _word_edges(tokenizer)

    def encode_all(pieces: list[str]) -> list[bytes]:
        plain = list(filter(PLAIN_WORD.fullmatch, pieces))
        ids_of = dict(zip(plain, _encode_joined(tokenizer, edges, at_end, plain, kind)))
        others = [p for p in pieces if p not in ids_of]
        encodings = tokenizer.encode_batch_fast(others, add_special_tokens=False)
        ids_of.update(zip(others, (np.array(e.ids, kind).tobytes() for e in encodings)))
        return [ids_of[p] for p in pieces]

    return CachedEncoder(encode_all)
