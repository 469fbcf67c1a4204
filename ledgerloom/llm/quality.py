"""Quality classifier learned from trusted positives and unlabelled text.

Good documents are known for a few sources; bad ones are whatever else the web
holds.  The classifier therefore minimises the non-negative unbiased risk of
positive-unlabelled learning (Kiryo et al., 2017): the loss on unlabelled text,
taken as negative, less the part that the positives hidden in it account for,
and never below zero.  The share of positives, the class prior, is an input
of that risk and is estimated from labelled rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.language_id import held_out
from ledgerloom.llm.shingles import shingle_sets, slices
from ledgerloom.llm.text_arrays import SPACE, utf8, word_hashes
from ledgerloom.sources.tables import read_table

SAMPLE_ROWS = 20_000  # positives, and as many unlabelled documents, to learn from
KEEP_SCORE = 0.3

_GROUPS = ([*range(48, 58)], [*range(65, 91)], [*range(97, 123)], [44, 46], [39, 45, 58, 59, 40, 41, 34], [33, 63],
           [*range(35, 39), 42, 43, 47, 60, 61, 62, 64, *range(91, 97), *range(123, 127)], [*range(128, 256)], [10],
           [9, 11, 12, 13, 32])
_GROUP = np.full(256, len(_GROUPS), dtype=np.int64)
for _number, _codes in enumerate(_GROUPS):
    _GROUP[_codes] = _number
_WIDTH = len(_GROUPS) + 1


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of shape statistics per text: characters, word lengths and endings, repetition."""
    data, offsets = utf8(texts)
    rows, size = len(texts), np.diff(offsets)
    row = np.repeat(np.arange(rows), size)
    group = _GROUP[data]
    chars = np.bincount(row * _WIDTH + group, minlength=rows * _WIDTH).reshape(rows, _WIDTH)
    last = ~SPACE[data]
    last[:-1] &= SPACE[data[1:]] | (row[1:] != row[:-1])
    ends = np.bincount(row[last] * _WIDTH + group[last], minlength=rows * _WIDTH).reshape(rows, _WIDTH)
    words = np.maximum(ends.sum(axis=1), 1)
    distinct, phrases = (np.diff(shingle_sets(texts, n)[1]) for n in (1, 5))
    hashes, firsts = word_hashes(data, offsets)
    echo = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])
    repeated = np.maximum(echo[np.maximum(firsts[1:] - 1, 0)] - echo[np.minimum(firsts[:-1], max(len(hashes) - 1, 0))], 0)
    visible = size - chars[:, -2] - chars[:, -3]
    return np.column_stack([
        chars / np.maximum(size, 1)[:, None], ends / words[:, None], np.log1p(words), visible / words / 10,
        distinct / words, distinct / np.sqrt(words) / 10, np.minimum(phrases / np.maximum(words - 4, 1), 1), repeated / words,
        np.sqrt(repeated / words)])


def _expanded(features: np.ndarray, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    x = np.clip((features - center) / scale, -6, 6)
    return np.column_stack([x, x * x / 3, np.ones(len(x))])


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500,
                            rate: float = 0.02, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, center and scale of a logistic model that minimises the non-negative risk."""
    center, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = _expanded(positive, center, scale), _expanded(unlabelled, center, scale)
    weights = np.zeros(p.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        at_p, at_u = 1 / (1 + np.exp(-p @ weights)), 1 / (1 + np.exp(-u @ weights))
        as_positive = -prior * (p.T @ (1 - at_p)) / len(p)
        as_negative = (u.T @ at_u) / len(u) - prior * (p.T @ at_p) / len(p)
        negative_risk = (-np.log1p(-np.minimum(at_u, 1 - 1e-9)).mean()
                         + prior * np.log1p(-np.minimum(at_p, 1 - 1e-9)).mean())
        # Below zero the model fits the sample's noise: step back from it, as the method asks.
        grad = as_positive + as_negative if negative_risk >= 0 else -as_negative
        grad = grad + decay * weights
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad * grad
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights, center, scale


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values = text_features(part.column("text"))
            offsets = pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], ["features"])


def _scores(texts: pa.Array, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    weights, center, scale = model
    return 1 / (1 + np.exp(-np.clip(_expanded(text_features(texts), center, scale) @ weights, -50, 50)))


def _scorer(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_scores(part.column("text"), model.value))],
                                                 ["doc_id", "score"])
    return score


def _selector(model, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(_scores(part.column("text"), model.value) >= least))
    return select


def _features(docs: DataFrame, most: int) -> np.ndarray:
    """Features of a sample of documents, at most ``most`` of them: rows that share a doc_id are drawn together."""
    found = docs.select("text").mapInArrow(_measure, "features array<double>").limit(most).toPandas()["features"]
    return np.array(found.tolist(), dtype=float).reshape(len(found), -1)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
    """Learn a model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    A quality of 1 marks a trusted document; the share of ones is the class prior.
    About ``sample_rows`` trusted and as many unlabelled documents are learned from, never more
    than twice as many; documents without a doc_id are only scored.  Returns None where there is no trusted document.
    """
    labels = labels.filter("doc_id is not null and quality is not null").select("doc_id", "quality")
    known = labels.agg(F.count(F.lit(1)).alias("n"), F.sum(F.expr("cast(quality = 1 as int)")).alias("good")).first()
    if not known["good"]:
        return None
    prior = min(max(known["good"] / known["n"], 0.02), 0.98)
    share = min(sample_rows / known["good"], 1)
    # About sample_rows ids, whatever the size of the tables.
    trusted = (labels.filter("quality = 1")
               .filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
               .select("doc_id").distinct())
    texts = docs.select("doc_id", "text")
    positive = _features(texts.join(F.broadcast(trusted), "doc_id", "left_semi"), 2 * sample_rows)
    share = min(sample_rows / max(docs.count(), 1), 1)
    unlabelled = _features(texts.filter(F.col("doc_id").isNotNull() & (
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))), 2 * sample_rows)
    if not len(positive) or not len(unlabelled):
        return None
    return docs.sparkSession.sparkContext.broadcast(fit_positive_unlabelled(positive, unlabelled, prior))


def quality_scores(docs: DataFrame, model) -> DataFrame:
    """Return (doc_id, score) for every row of ``docs`` (doc_id, text), over its whole text.

    NULL counts as empty text.  Without a model the score is 0.5 throughout.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if model is None:
        return texts.select("doc_id", F.lit(0.5).alias("score"))
    return texts.mapInArrow(_scorer(model), "doc_id long, score double")


def drop_poor(docs: DataFrame, model, least: float = KEEP_SCORE) -> DataFrame:
    """``docs`` with all their columns, without the rows that score below ``least``."""
    return docs if model is None else docs.mapInArrow(_selector(model, least), docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned without the held-out fifth."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    found = quality_scores(docs, learn_quality(docs, labels.filter(~held_out())))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                        F.when(F.col("score") >= KEEP_SCORE, 1).otherwise(0).alias("predicted"))
