"""The source mix: targets against a plain computation, totals, limits and odd rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from saleshouse.llm import source_mixing

SCHEMA = "doc_id long, text string, source string, size string, number int"


def invented_documents() -> list[tuple]:
    """Made-up texts of very different lengths from five sources and none, one source far larger."""
    rng = random.Random(11)
    sources = ["a", "B", "é", "z", None, *["hot"] * 6]
    rows = [(i, " ".join(["word"] * min(int(rng.paretovariate(1.1) * 8), 2000)), rng.choice(sources), "clash", 1) for i in range(1500)]
    return rows + [(2000, None, "a", None, None), (2001, " \n", "only blanks", None, None), (2002, "x\u00a0y \x1c", "z", None, None), rows[0], (None, "no id", "a", None, None)]


def plain_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, words = set(), 1.5 * sum(sizes.values())
    while True:
        level = (words - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s in names if s not in full and weights[s] * level > 2 * sizes[s]}
        if not more:
            return {s: 2 * sizes[s] if s in full else weights[s] * level for s in names}
        full |= more


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "SLICE_DOCS", 20)
    rows = invented_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    mix = source_mixing.mixture(docs).collect()
    source = {r[0]: r[2] for r in rows}
    words = {r[0]: len(re.findall("[^ \t-\r]+", r[1] or "")) for r in rows}
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in mix:
        assert r["size"] == words[r["doc_id"]] and r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 2
        name = source[r["doc_id"]]
        sizes[name] += r["size"]
        taken[name] += r["taken"]
        targets[name] = r["target"]
    assert len(mix) == len(rows)
    assert all(r["source_size"] == sizes[source[r["doc_id"]]] for r in mix)
    assert targets == pytest.approx(plain_targets(sizes))
    assert {s: taken[s] for s in sizes} == pytest.approx(targets, abs=10)
    again = source_mixing.mixture(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))


def test_mixes_without_words(spark):
    assert source_mixing.mixture(spark.createDataFrame([], SCHEMA)).collect() == []
    mix = source_mixing.mixture(spark.createDataFrame([(1, None, "a", None, 1), (2, "", None, None, 1)], SCHEMA)).collect()
    assert [(r["size"], r["target"], r["taken"]) for r in mix] == [(0, 0.0, 0)] * 2
