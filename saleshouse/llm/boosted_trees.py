"""Quality classifier: histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.llm.statistics import measure
from saleshouse.llm.words import text_blocks

TRAINING_ROWS = 20_000
"""Most labelled documents the trees are fitted on; a hash of the id picks them."""

FEATURES = 12


def features(measures: np.ndarray) -> np.ndarray:
    """Ratios of the measurements (one row per document), which do not depend on the text's length,
    and the length itself."""
    words, chars, symbols, dup, repeat, lines, distinct, upper, exclaims, digits, stops = measures.T.astype(np.float64)
    n, rows, letters = np.maximum(words, 1), np.maximum(lines, 1), np.maximum(chars, 1)
    return np.column_stack((
        np.log1p(words), chars / n, symbols / n, dup / rows, repeat / n, words / rows,
        distinct / n, upper / n, exclaims / n, digits / letters, stops / n, symbols / letters,
    ))


@dataclass
class Trees:
    """All trees in flat arrays: node k splits ``feature[k]`` at ``threshold[k]`` and its children
    are ``left[k]`` and ``left[k] + 1``; a leaf is its own child."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; all rows walk down a tree together."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                down = self.left[node]
                node = np.where(down == node, node, down + (x[rows, self.feature[node]] > self.threshold[node]))
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15, l2: float = 5.0, least: int = 8) -> Trees:
    """Boosts logistic loss; each level takes one histogram of gradients per feature.

    Without rows, or with one label only, there are no trees and the score is the smoothed share of
    label 1."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    feature, threshold, left, value, roots = [], [], [], [], []
    if len(y) and 0 < y.sum() < len(y):
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        binned = np.column_stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)])
        total = np.full(len(y), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            g, h = p - y, p * (1 - p)
            roots.append(len(feature))
            todo = [(np.arange(len(y)), 0)]
            feature.append(0), threshold.append(np.inf), left.append(len(left)), value.append(0.0)
            nodes = [roots[-1]]
            while todo:
                (rows, level), node = todo.pop(), nodes.pop()
                gs, hs = g[rows].sum(), h[rows].sum()
                best = (1e-3, None, None)
                if level < depth and len(rows) >= 2 * least:
                    for f, c in enumerate(cuts):
                        b = binned[rows, f]
                        gl, hl, nl = (np.cumsum(np.bincount(b, w, len(c) + 1))[:-1] for w in (g[rows], h[rows], None))
                        gain = gl**2 / (hl + l2) + (gs - gl) ** 2 / (hs - hl + l2) - gs**2 / (hs + l2)
                        gain[(nl < least) | (len(rows) - nl < least)] = 0
                        if len(gain) and gain.max() > best[0]:
                            best = (gain.max(), f, int(gain.argmax()))
                if best[1] is None:
                    value[node] = -rate * gs / (hs + l2)
                    total[rows] += value[node]
                    continue
                feature[node], threshold[node], left[node] = best[1], cuts[best[1]][best[2]], len(feature)
                low = binned[rows, best[1]] <= best[2]
                for part in (rows[low], rows[~low]):
                    nodes.append(len(feature))
                    todo.append((part, level + 1))
                    feature.append(0), threshold.append(np.inf), left.append(len(left)), value.append(0.0)
    return Trees(base, np.array(roots, int), np.array(feature, int), np.array(threshold), np.array(left, int), np.array(value), depth)


def document_features(docs: DataFrame, extra: str = "") -> DataFrame:
    """``doc_id``, the columns named in ``extra`` and the feature vector of every whole text."""
    names = ["doc_id", *extra.split()]
    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in names]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch):
                x = features(np.array([measure(t) for t in texts]))
                yield pa.record_batch([*(part.column(c) for c in names), pa.array(list(x), pa.list_(pa.float64()))], [*names, "features"])

    return docs.select(*names, "text").mapInArrow(rows, ", ".join([*kinds, "features array<double>"]))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees:
    """Fits the trees on at most ``training_rows`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1).

    Rows with a NULL are left out.  Only the chosen rows' feature vectors reach the driver."""
    chosen = labels.select("doc_id", F.col("label").cast("int")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(training_rows)
    rows = document_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "label").select("label", "features").toPandas()
    x = np.array(rows["features"].tolist()).reshape(-1, FEATURES)
    order = np.lexsort((*x.T, rows["label"]))
    return fit(x[order], rows["label"].to_numpy(float)[order])


def score(docs: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row; empty texts included."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch):
                x = features(np.array([measure(t) for t in texts]))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": trees.score(x)})

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")
