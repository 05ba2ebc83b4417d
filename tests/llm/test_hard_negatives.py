"""Hard negatives against a plain search through all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleshouse.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_hard_negatives(rows, every):
    rows = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], m) for i, v, m, _ in rows
            if None not in (i, v, m) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, v, label in {str(r): r for r in rows if r[0] % every == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, w, m in rows if j != i)
        for less, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -less <= 100 * -s[0] <= 95 * -less][:3]
            out += [(i, positive, k + 1, j, -less, -low) for k, (low, j, _) in enumerate(fits)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors of few values, so that many scores tie, and rows that take no part."""
    rng = np.random.default_rng(5)
    good = [(i, [float(x) for x in rng.integers(-2, 4, 5) / 8], int(rng.integers(0, 3)), "x") for i in range(400)]
    odd = [(500, None, 1, None), (550, [0.5, None, 0.0, 0.0, 0.0], 1, None), (600, [float("nan")] * 5, 1, None), (650, [0.5] * 5, None, None), (None, [0.5] * 5, 1, None)]
    return good + odd + [(700, [0.25, 0.5], 1, None), good[7], good[7]]


@pytest.mark.parametrize("anchor_rows, candidate_rows", [(32_768, 65_536), (7, 50)])
def test_hard_negatives_equal_a_plain_search(spark, rows, monkeypatch, anchor_rows, candidate_rows):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", anchor_rows)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", candidate_rows)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_hard_negatives(rows, 10)


def test_no_rows_have_no_negatives(spark, rows):
    for some in ([], rows[:1], [r for r in rows if r[2] == 1][:5]):
        assert hard_negatives.hard_negatives(spark.createDataFrame(some, SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 34, 35), (130, 67, 101), (64, 64, 64)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(0)
    a, b = rng.integers(-(2**28), 2**28, shape[:2]), rng.integers(-(2**28), 2**28, shape[1:])
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_percent_rounds_down(spark):
    scores = [-(10**17) - 7, -7, -1, 0, 1, 99, 101, 10**17 + 1]
    got = spark.createDataFrame([(s,) for s in scores], "s long").select(hard_negatives.percent(F.col("s"), 95)).collect()
    assert [r[0] for r in got] == [s * 95 // 100 for s in scores]
