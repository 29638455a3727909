"""Text quality by a factorisation machine over hashed words, structure statistics and size.

The score of a document with features x is

    w0 + sum(w_i x_i) + 1/2 * sum_f((sum_i v_if x_i)^2 - sum_i(v_if x_i)^2)

so that all pairs of features interact through low-rank factors at linear cost. The model
learns from a bounded sample of labelled documents; every document is scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtvault.llm.training import held_out, training_sample
from stmtvault.llm.words import Words, chunks

BUCKETS = 1024
FACTORS = 4
DEFAULT_SAMPLE = 2000
DEFAULT_LIMIT = 0.3
STEPS = 300


def _ranges(*pairs: str) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    for low, high in pairs:
        found[ord(low) : ord(high) + 1] = True
    return found


BYTE_KINDS = np.stack([_ranges("09"), _ranges("AZ"), _ranges("az", "\x80\xff"), _ranges("!/", ":@", "[`", "{~"), _ranges("\n\n")])


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of hashed words, then structure statistics, all of about unit size."""
    words = Words(texts, fold_case=True)
    n, count = len(words), words.counts
    text = np.repeat(np.arange(n), count)
    hashes = words.hashes()
    bucket = (hashes >> np.uint64(54)).astype(np.int64)
    shares = np.bincount(text * BUCKETS + bucket, minlength=n * BUCKETS).reshape(n, BUCKETS)
    shares = np.sqrt(shares / np.maximum(count, 1)[:, None])

    size = np.diff(words.offsets)
    at_least_one = np.maximum(size, 1)
    per_byte = []
    for kind in BYTE_KINDS:
        total = np.concatenate([[0], np.cumsum(kind[words.data])])
        per_byte.append(np.diff(total[words.offsets]) / at_least_one)
    length = np.bincount(text, words.ends - words.starts, minlength=n) / np.maximum(count, 1)
    symbol_end = np.bincount(text, BYTE_KINDS[3][words.data[words.ends - 1]] if len(text) else None, minlength=n) / np.maximum(count, 1)
    order = np.lexsort((hashes, text))
    repeated = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    again = np.bincount(text[order][1:][repeated], minlength=n) / np.maximum(count, 1)
    follows = np.bincount(text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])], minlength=n) / np.maximum(count, 1)
    statistics = [*per_byte, length / 10, symbol_end, again, follows, np.log1p(count) / 10, np.log1p(size) / 10, count == 0]
    return np.concatenate([shares, np.stack(statistics, axis=1)], axis=1).astype(np.float32)


@dataclass(frozen=True)
class FactorisationMachine:
    mean: np.ndarray
    scale: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        return 1 / (1 + np.exp(-np.clip(self._raw((x - self.mean) * self.scale), -30, 30)))

    def _raw(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2 - (x**2) @ (self.factors**2)).sum(axis=1) / 2
        return self.bias + x @ self.linear + pairs


def fit(x: np.ndarray, label: np.ndarray, weight: np.ndarray, seed: int = 7) -> FactorisationMachine:
    """Minimise the weighted logistic loss by Adam steps over the whole sample."""
    x, label, weight = x.astype(np.float32), label.astype(np.float32), (weight / weight.sum()).astype(np.float32)
    mean, spread = x.mean(axis=0), x.std(axis=0)
    # Word shares keep one common scale, so that rare words don't weigh more; statistics get unit spread.
    scale = np.where(np.arange(x.shape[1]) < BUCKETS, 3.0, 1 / np.maximum(spread, 1e-2)).astype(np.float32)
    x = (x - mean) * scale
    squares = x**2
    rng = np.random.default_rng(seed)
    share = float(np.clip((label * weight).sum(), 1e-3, 1 - 1e-3))
    parameters = [np.float32(np.log(share / (1 - share))), np.zeros(x.shape[1], np.float32), rng.normal(0, 0.01, (x.shape[1], FACTORS)).astype(np.float32)]
    first, second = [0 * p for p in parameters], [0 * p for p in parameters]
    for step in range(1, STEPS + 1):
        bias, linear, factors = parameters
        sums = x @ factors
        raw = bias + x @ linear + (sums**2 - squares @ factors**2).sum(axis=1) / 2
        error = weight * (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label)
        slopes = [
            error.sum(),
            x.T @ error + 1e-3 * linear,
            x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * factors + 1e-3 * factors,
        ]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            parameters[i] = parameters[i] - 0.02 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return FactorisationMachine(mean, scale, float(parameters[0]), parameters[1], parameters[2])


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        rows = pa.array([x.tobytes() for x in features(part.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("label"), rows], names=["label", "features"])


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = DEFAULT_SAMPLE) -> FactorisationMachine | None:
    """Learn `labels.quality` from at most `per_class` documents of each class; None without any labelled document."""
    sample, stands_for = training_sample(docs, labels, "quality", per_class)
    rows = sample.mapInArrow(_sampled, "label int, features binary").collect()
    if not rows:
        return None
    label = np.array([r.label for r in rows])
    x = np.frombuffer(b"".join(bytes(r.features) for r in rows), dtype=np.float32).reshape(len(rows), -1)
    order = np.lexsort((*x[:, BUCKETS : BUCKETS + 6].T, label))
    return fit(x[order], label[order], np.where(label[order] == 1, stands_for[1], stands_for[0]))


def _scores(model: FactorisationMachine | None, texts: pa.Array) -> np.ndarray:
    return np.full(len(texts), 0.5) if model is None else model.score(features(texts)).astype(np.float64)


def score_quality(docs: DataFrame, labels: DataFrame, limit: float = DEFAULT_LIMIT, per_class: int = DEFAULT_SAMPLE) -> DataFrame:
    """Per row: doc_id, whether it is held out from training, its score from 0 to 1, and 1 if that reaches `limit`.

    Null and empty texts get a score like any other. Without labels every score is 0.5.
    """
    model = train_quality(docs, labels, per_class)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            scores = _scores(model, part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def keep_good_texts(docs: DataFrame, labels: DataFrame, limit: float = DEFAULT_LIMIT, per_class: int = DEFAULT_SAMPLE) -> DataFrame:
    """`docs` without the rows whose score is below `limit`; all columns stay.

    Null and empty texts are scored like any other, and go when they fall below it.
    """
    model = train_quality(docs, labels, per_class)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            yield part.filter(pa.array(_scores(model, part.column("text")) >= limit))

    return docs.mapInArrow(run, docs.schema)
