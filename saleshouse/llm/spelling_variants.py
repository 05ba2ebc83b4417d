"""Grouping of spelling variants: words one inserted, deleted or replaced code point apart.

Words that differ by one edit agree in their first or their last half.  Words are therefore dealt to groups by
half and length, and within a group a bit-sliced index holds one bitset of words per position and letter.  A
few and/or operations per letter of a word then compare it with 64 others at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.llm.storage import workspace, written

WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

GROUP_LETTERS = 48_000
"""Letters of the words that are compared at once, some 4,000 words of usual length; larger groups are split."""


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the texts, A-Z as small letters; none for a NULL text."""
    text = F.translate("text", CAPITALS, SMALL)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of enough letters and occurrences."""
    long_enough = words.where(F.char_length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def one_edit_apart(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a longest word and another word that one edit separates.

    ``words`` holds a row of code points for each distinct word, zeros after its end, which is at the full
    width or one before it.  Bit k of a bitset stands for word k.  While a longest word is read letter by letter,
    three sets are kept: words equal so far, equal but for one replaced letter, and equal but for one letter
    that they lack, whose letters are looked up one position earlier."""
    width, n = words.shape[1], len(words)
    asked = np.flatnonzero(lengths == width)

    def bits(flags: np.ndarray) -> np.ndarray:
        whole = np.zeros((len(flags), -(-n // 64) * 8), np.uint8)
        whole[:, : -(-n // 8)] = np.packbits(flags, axis=1, bitorder="little")
        return whole.view(np.uint64)

    equal = np.repeat(bits(np.ones((1, n), bool)), len(asked), axis=0)
    replaced, lacking = np.zeros_like(equal), np.zeros_like(equal)
    before = np.zeros_like(equal)
    for at in range(width):
        letters, own = np.unique(words[asked, at], return_inverse=True)
        here = bits(words[:, at] == letters[:, None])[own]
        if at:
            earlier = bits(words[:, at - 1] == letters[:, None])[own]
            lacking &= earlier
        lacking |= equal
        replaced &= here
        np.bitwise_and(equal, ~here, out=before)
        replaced |= before
        equal &= here
    full = bits((lengths == width)[None, :])
    found = (replaced & full) | (lacking & ~full)
    row, block = np.nonzero(found)
    if not len(row):
        return row, block
    hit, bit = np.nonzero(np.unpackbits(found[row, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    other = block[hit] * 64 + bit
    real = other < n
    return asked[row[hit]][real], other[real]


def _compare(group: pa.Table) -> pa.Table:
    """All near pairs of a group, in both directions."""
    group = group.group_by(["word", "n"]).aggregate([])
    words = group.column("word").to_pylist()
    width = group.num_rows and max(map(len, words))
    codes = np.array(words, f"U{max(width, 1)}").view(np.uint32).reshape(len(words), -1)
    a, b = one_edit_apart(codes, (codes != 0).sum(1)) if len(words) > 1 else (np.zeros(0, int), np.zeros(0, int))
    shorter = np.array([len(w) for w in words])[b] < width
    left, right = np.concatenate((a, b[shorter])), np.concatenate((b, a[shorter]))
    near = group.take(pa.array(right))
    return pa.table({"word": group.column("word").take(pa.array(left)), "near": near.column("word"), "near_n": near.column("n")})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that one edit separates, in both directions.

    A word meets words of its own length and one shorter, and in a second group those one longer.  A group
    of very many letters is split into parts, and every two parts meet."""
    size = F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)).alias("size")
    half = (F.col("size") / 2).cast("int")
    ends = F.array(F.concat(F.lit("<"), F.substring("word", F.lit(1), half)), F.concat(F.lit(">"), F.expr("right(word, size div 2)")))
    placed = vocabulary.select("word", "n", size).select("word", "n", "size", F.explode(ends).alias("half"))
    needed = F.least(F.count("*"), F.ceil(F.count("*") * F.col("size") / GROUP_LETTERS)).cast("int")
    groups = placed.groupBy("size", "half").agg(needed.alias("parts"), F.count("*").alias("words")).where("words > 1")
    bins = groups.groupBy("size").agg(F.ceil(F.sum(F.col("words") * F.col("parts")) * F.col("size") / GROUP_LETTERS).alias("bins"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(F.least(x, part).alias("a"), F.greatest(x, part).alias("b")))
    met = placed.join(groups, ["size", "half"]).select("word", "n", "size", "half", F.explode(tiles).alias("tile"))
    met = met.join(bins, "size").withColumn("bin", F.pmod(F.xxhash64("half", "tile"), F.col("bins")))
    pairs = met.select("size", "bin", "word", "n").groupBy("size", "bin").applyInArrow(
        lambda group: _compare(group.select(["word", "n"])), "word string, near string, near_n long")
    return pairs.distinct()


def roots(forms: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at the word.

    Each round doubles the steps taken.  A form is several times as frequent as its word, so chains end soon."""
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(on, "root", "left")
        links = keep(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def spelling_variants(vocabulary: DataFrame, times: int = 5) -> DataFrame:
    """Each word of a vocabulary (``word``, ``n``) with the more frequent form that it is a variant of.

    ``n_near`` counts the words one edit apart.  ``form`` is the most frequent of them (ties: the smallest by
    code points) if it occurs at least ``times`` as often as the word, else NULL, and ``form_n`` its count.
    ``root`` follows forms to the last; it is the word itself if it has none.  A vocabulary without words gives no rows."""
    with workspace(vocabulary.sparkSession, "spelling") as keep:
        words = keep(vocabulary)
        best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
        near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
        frequent = -F.col("best.less") >= times * F.col("n")
        found = keep(words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
        ends = roots(found.where("form IS NOT NULL"), keep)
        result = found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
        return written(result, "spelling-variants")[0]
