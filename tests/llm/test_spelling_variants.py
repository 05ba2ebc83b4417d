"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random

import pytest

from saleshouse.llm import spelling_variants

SCHEMA = "word string, n long"


def edits_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_variants(counts: dict[str, int]) -> list[tuple]:
    near = {w: [x for x in counts if edits_apart(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w], 0)) for w, n in counts.items())


def found(spark, counts):
    rows = spelling_variants.spelling_variants(spark.createDataFrame(list(counts.items()), SCHEMA)).collect()
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in rows)


def invented_vocabulary() -> dict[str, int]:
    """Made-up words of few letters, so that many are near, with a chain of forms and two very long words."""
    rng = random.Random(3)
    words = {"".join(rng.choice("abéÿ") for _ in range(rng.randint(6, 9))) for _ in range(900)}
    counts = {w: rng.choice((5, 6, 30, 200, 200)) for w in sorted(words)}
    return counts | {"colour": 5000, "color": 900, "colr": 100, "colrr": 5, "x" * 3000: 5, "x" * 3001: 40, "😀letters": 7, "letters": 50}


def test_variants_equal_all_pairs(spark):
    counts = invented_vocabulary()
    assert found(spark, counts) == plain_variants(counts)


def test_large_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "GROUP_LETTERS", 60)
    counts = {w: n for w, n in list(invented_vocabulary().items())[:300]}
    assert found(spark, counts) == plain_variants(counts)


def test_an_empty_vocabulary_has_no_variants(spark):
    assert found(spark, {"single": 5}) == [("single", "", "single", 5, 0, 0)]
    assert spelling_variants.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("text, words", [
    (None, []), ("", []), ("12 .", []), ("Été-ÉTÉ Straße", ["Été", "ÉtÉ", "straße"]), ("áb Ω1x", ["a", "b", "x"]),
])
def test_words_are_runs_of_latin_letters(spark, text, words):
    docs = spark.createDataFrame([(1, text, "clash")], "doc_id long, text string, word string")
    assert [r["word"] for r in spelling_variants.words_in(docs).collect()] == words


def test_vocabulary_counts_long_frequent_words(spark):
    words = spark.createDataFrame([("letter",)] * 5 + [("rarely",)] * 4 + [("short",)] * 9, "word string")
    assert [tuple(r) for r in spelling_variants.vocabulary(words).collect()] == [("letter", 5)]
