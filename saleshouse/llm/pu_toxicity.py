"""Toxicity classifier learned from confirmed toxic examples and unlabelled text.

A linear model over words minimises the non-negative positive-unlabelled risk: the unlabelled texts
count as clean, corrected by the share of toxic texts among them, and the corrected part never
falls below zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.llm.words import text_blocks

POSITIVE_ROWS = 5_000
UNLABELLED_ROWS = 20_000
"""Most toxic and unlabelled documents the model is fitted on; a hash of the id picks them."""

VOCABULARY = 4_000
"""Most words with a weight: those whose rate among toxic texts stands out most."""

LEAST_SCORE = 4.0
"""Standard errors by which a word's rate must stand out; below that, words would only add noise."""

COUNTED_WORDS = 300_000
"""Distinct words after which a task hands on its counts."""

MARKS = 1 << 24
"""Bits of the filter that keeps most texts out of the exact search for toxic ones."""

_TO_SPACE = bytes(b if b >= 128 or chr(b).isalnum() or b == 39 else 32 for b in range(256))


def word_set(text: str) -> set[bytes]:
    """Distinct lower-case words; ASCII punctuation separates them."""
    return set(text.lower().encode().translate(_TO_SPACE).split())


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, words: int, steps: int = 400, rate: float = 0.1, l2: float = 3e-5) -> np.ndarray:
    """Weights of ``words`` words and, last, the intercept.

    Each document is an array of distinct word numbers.  When the corrected clean risk is negative,
    the step goes up that part's gradient instead, which keeps the model from fitting noise."""
    docs = [*positive, *unlabelled]
    index = np.concatenate([np.append(d, words) for d in docs]).astype(int)
    row = np.repeat(np.arange(len(docs)), [len(d) + 1 for d in docs])
    is_p = np.arange(len(docs)) < len(positive)
    n_p, n_u = max(is_p.sum(), 1), max((~is_p).sum(), 1)
    w, m, v = np.zeros(words + 1), np.zeros(words + 1), np.zeros(words + 1)
    w[-1] = np.log(prior / (1 - prior))
    for t in range(1, steps + 1):
        z = np.bincount(row, w[index], len(docs))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        clean = as_clean[~is_p].sum() / n_u - prior * as_clean[is_p].sum() / n_p
        g_clean = np.where(is_p, -prior * p / n_p, p / n_u)
        g = g_clean + np.where(is_p, prior * (p - 1) / n_p, 0) if clean >= 0 else -g_clean
        grad = np.bincount(index, g[row], words + 1) + l2 * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= rate * (1 - (t - 1) / steps) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def _word_numbers(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch):
                found = [sorted(vocabulary[w] for w in word_set(t) & vocabulary.keys()) for t in texts]
                yield pa.record_batch({"toxic": part.column("toxic"), "words": pa.array(found, pa.list_(pa.int32()))})

    return docs.select("toxic", "text").mapInArrow(numbers, "toxic boolean, words array<int>")


def _word_counts(docs: DataFrame, name: str) -> DataFrame:
    """In how many texts each word occurs, as the column ``name``."""

    def handed_on(n: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(n.keys(), pa.binary()), "n": pa.array(n.values(), pa.int64())})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: Counter = Counter()
        for batch in batches:
            for _, texts in text_blocks(batch):
                n.update(chain.from_iterable(map(word_set, texts)))
                if len(n) > COUNTED_WORDS:
                    yield handed_on(n)
                    n = Counter()
        yield handed_on(n)

    return docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias(name))


def of_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``) whose id is among ``ids``.

    A bitmap of fixed size over hashes of the ids goes to every task and drops nearly all other texts before the
    exact join moves any."""
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(MARKS))
    marks = np.zeros(MARKS // 64, np.int64)
    words = ids.groupBy((place / 64).cast("int").alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")).toPandas()
    marks[words["at"].to_numpy(int)] = words["bits"].to_numpy(np.int64)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy()
            yield batch.filter(pa.array((marks[at // 64] >> (at % 64)) & 1 == 1)).drop_columns("place")

    kind = docs.schema["doc_id"].dataType.simpleString()
    likely = docs.select("doc_id", "text", place.alias("place")).mapInArrow(marked, f"doc_id {kind}, text string")
    return likely.join(ids.distinct(), "doc_id", "left_semi")


def train(docs: DataFrame, labels: DataFrame, positive_rows: int = POSITIVE_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> dict[bytes, float]:
    """Word weights (the intercept under the empty word) from ``labels`` (``doc_id``, ``label``).

    Toxic labels give the positive examples; the clean ones serve only to estimate the share of toxic
    texts.  The unlabelled texts are drawn from ``docs`` without their labels.  The vocabulary is chosen
    by word counts over all texts, summed in Spark; the weights are fitted on bounded samples, and only
    the vocabulary and the samples' word numbers reach the driver.  Without a toxic example every text scores the smoothed share, near zero."""
    known = labels.select("doc_id", F.col("label").cast("int")).dropna()
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    prior = (toxic + 0.5) / (total + 1) if toxic else 1e-3
    intercept = {b"": float(np.log(prior / (1 - prior)))}
    picked = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.where("label = 1").select("doc_id").distinct().orderBy(*picked).limit(positive_rows).withColumn("toxic", F.lit(True))
    others = docs.select("doc_id").dropna().orderBy(*picked).limit(unlabelled_rows).withColumn("toxic", F.lit(False))
    if not toxic:
        return intercept
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.union(others)), "doc_id")
    whole = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    toxic_ids = known.where("label = 1").select("doc_id")
    positive = of_documents(whole, toxic_ids)
    n_p, n_u = max(docs.select("doc_id").join(toxic_ids.distinct(), "doc_id", "left_semi").count(), 1), max(whole.count(), 1)
    counts = _word_counts(positive, "p").join(_word_counts(whole, "u"), "word")
    rate = (F.col("p") + F.col("u")) / (n_p + n_u)
    score = (F.col("p") / n_p - F.col("u") / n_u) / F.sqrt(rate * (1.0001 - rate) * (1 / n_p + 1 / n_u))  # in standard errors
    telling = counts.where((F.col("p") >= 3) & (score >= LEAST_SCORE)).orderBy(score.desc(), "word").limit(VOCABULARY)
    words = [bytes(r[0]) for r in telling.select("word").collect()]
    rows = _word_numbers(sample, {w: i for i, w in enumerate(words)}).collect()
    if not rows:
        return intercept
    sides = [sorted((r.words for r in rows if r.toxic is side)) for side in (True, False)]
    weights = fit(*([np.array(d, int) for d in side] for side in sides), prior, len(words))
    return dict(zip([*words, b""], map(float, weights)))


def score(docs: DataFrame, weights: dict[bytes, float]) -> DataFrame:
    """``doc_id`` and ``score``, the probability of being toxic, for every whole text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    words = {w: x for w, x in weights.items() if w}

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch):
                z = np.array([weights[b""] + sum(map(words.__getitem__, sorted(word_set(t) & words.keys()))) for t in texts])
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(z, -30, 30)))})

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")
