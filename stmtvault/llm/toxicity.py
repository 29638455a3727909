"""Toxic documents by a support vector machine with a subsequence string kernel on words.

Two words are alike when they share subsequences of three different letters. These may have gaps;
each skipped character lowers its weight. Inserted characters and changed endings so leave an
insult recognisable. The kernel is projected on landmark words (Nyström), and the machine is
linear there.

A document's suspicious words add up. The kernel of a document with a landmark is the sum over
its distinct suspicious words, and a second machine, trained on whole documents, weighs these
sums and the document's worst word. One such word can so be harmless where several are not.

Labels are given for whole documents. Words that are much more frequent in toxic training
documents than in clean ones are suspects; what clean documents hold of them counts against
them. The machine learns to tell them from words of clean documents, drops the suspects
that it finds harmless, and learns anew.

As a landmark's features are its subsequences, each trained machine folds into one weight per
subsequence, and a word costs a few table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtvault.llm.training import held_out, training_sample
from stmtvault.llm.words import Words, chunks, expand

DEFAULT_SAMPLE = 3000
DEFAULT_LIMIT = 0.5
LANDMARKS = 96
TRAINING_WORDS = 4000
BLOCK_WORDS = 1000
GAP_WEIGHT = 0.6
REACH = 5
CODES = 1 << 15
# How fast the influence of less similar words fades. A suspect counts as toxic from this log-likelihood ratio. It and
# the words like it must be so many times as frequent in toxic documents as in clean ones.
SHARPNESS = 8
LEAST_EVIDENCE = 12
LEAST_RATIO = 10
# About how many bytes of suspicious words are compared with the landmarks at once.
COMPARED_BYTES = 5000
# Distinct words that a task remembers; beyond it, it starts anew.
REMEMBERED = 2_000_000
# Offsets of a subsequence's second and third letter from its first one.
STEPS = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]


def _letters() -> np.ndarray:
    """A number from 1 to 31 for each letter byte; other characters are 0 and only count as gaps."""
    codes = np.zeros(256, dtype=np.int64)
    codes[0x61:0x7B] = codes[0x41:0x5B] = np.arange(1, 27)
    codes[0x80:] = 27 + np.arange(128) % 5
    return codes


LETTERS = _letters()


def subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, code, weight) of the distinct subsequences of some words, each word's squared weights adding up to 1."""
    sizes = ends - starts
    at, word = expand(starts, sizes), np.repeat(np.arange(len(starts)), sizes)
    end, letter = ends[word], LETTERS[data]
    keys, weights = [], []
    for a, b in STEPS:
        fits = at + b < end
        i = at[fits]
        one, two, three = letter[i], letter[i + a], letter[i + b]
        real = (one > 0) & (two > 0) & (three > 0) & (one != two) & (two != three) & (one != three)
        keys.append((word[fits] * CODES | one << 10 | two << 5 | three)[real])
        weights.append(np.full(len(keys[-1]), GAP_WEIGHT ** (b - 2)))
    key, weight = np.concatenate(keys), np.concatenate(weights)
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, dtype=np.int64)
    weight = np.add.reduceat(weight[order], first) if len(key) else weight
    word, code = key[first] // CODES, key[first] % CODES
    norm = np.sqrt(np.bincount(word, weight**2, minlength=len(starts)))
    return word, code, weight / norm[word]


class _Features:
    """Subsequence weights of some words, kept sparse; only blocks of them are ever spread out."""

    def __init__(self, words: list[bytes]):
        ends = np.cumsum([len(w) for w in words])
        starts = np.concatenate([[0], ends[:-1]])
        self.word, code, weight = subsequences(np.frombuffer(b"".join(words), dtype=np.uint8), starts, ends)
        self.used, self.column = np.unique(code, return_inverse=True)
        self.weight, self.n = weight.astype(np.float32), len(words)

    def rows(self, first: int, end: int, columns: np.ndarray | None = None) -> np.ndarray:
        """Some words' weights for all subsequences, or for those of `columns`."""
        a, b = np.searchsorted(self.word, [first, end])
        columns = np.arange(len(self.used)) if columns is None else columns
        place = np.full(len(self.used), -1)
        place[columns] = np.arange(len(columns))
        column = place[self.column[a:b]]
        inside = column >= 0
        dense = np.zeros((end - first, len(columns)), dtype=np.float32)
        dense[self.word[a:b][inside] - first, column[inside]] = self.weight[a:b][inside]
        return dense

    def blocks(self, first: int, end: int, size: int = BLOCK_WORDS) -> Iterator[tuple[int, int]]:
        return ((i, min(i + size, end)) for i in range(first, end, size))

    def times(self, other: np.ndarray) -> np.ndarray:
        """Kernel of every word with each row of `other`."""
        return np.concatenate([self.rows(*block) @ other.T for block in self.blocks(0, self.n)])


def _influence(kernel: np.ndarray) -> np.ndarray:
    return np.maximum(kernel, 0) ** SHARPNESS


@dataclass(frozen=True)
class ToxicWords:
    """Weight of each subsequence for telling suspicious words; words above 0 are suspicious."""

    table: np.ndarray
    bias: float

    def word_scores(self, words: Words, picked: np.ndarray) -> np.ndarray:
        return _table_sums(self.table, words, picked) + self.bias


@dataclass(frozen=True)
class ToxicDocuments:
    """What suspicious words add to a document, by subsequence, and how the total turns into a probability."""

    words: ToxicWords
    table: np.ndarray
    worst: float
    slope: float
    shift: float

    def probability(self, added: np.ndarray, worst: np.ndarray) -> np.ndarray:
        total = added + self.worst * np.maximum(worst, 0)
        return 1 / (1 + np.exp(-np.clip(self.slope * total + self.shift, -30, 30)))


def _table_sums(table: np.ndarray, words: Words, picked: np.ndarray) -> np.ndarray:
    word, code, weight = subsequences(words.data, words.starts[picked], words.ends[picked])
    return np.bincount(word, weight * table[code], minlength=len(picked))


class Judge:
    """Scores the words of texts, and remembers the words that it has met.

    `table` holds what a suspicious word adds to its document, by subsequence.
    """

    def __init__(self, model: ToxicWords, table: np.ndarray | None = None):
        self.model, self.table = model, table
        self.hashes, self.scores, self.adds = np.zeros(0, dtype=np.uint64), np.zeros(0), np.zeros(0)

    def _scored(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A place of each distinct word, which of them each word is, their scores, and what they add."""
        distinct, place, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > REMEMBERED:
            self.hashes, self.scores, self.adds = self.hashes[:0], self.scores[:0], self.adds[:0]
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        scores = self.model.word_scores(words, place[new])
        adds = np.zeros(len(scores))
        if self.table is not None:
            adds[scores > 0] = _table_sums(self.table, words, place[new][scores > 0])
        self.scores, self.adds = np.insert(self.scores, at[new], scores), np.insert(self.adds, at[new], adds)
        self.hashes = np.insert(self.hashes, at[new], distinct[new])
        known = np.searchsorted(self.hashes, distinct)
        return place, which, self.scores[known], self.adds[known]

    def _worst(self, words: Words, scores: np.ndarray) -> np.ndarray:
        result = np.full(len(words), self.model.bias)
        full = np.flatnonzero(words.counts)
        if len(full):
            result[full] = np.maximum.reduceat(scores, words.first[full])
        return result

    def worst(self, texts: pa.Array) -> np.ndarray:
        """The highest word score of each text; the model's bias without words."""
        words = Words(texts, fold_case=True)
        _, which, scores, _ = self._scored(words)
        return self._worst(words, scores[which])

    def judged(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """What the distinct suspicious words of each text add up to, and its highest word score."""
        words = Words(texts, fold_case=True)
        _, which, scores, adds = self._scored(words)
        text, word = _suspicious(words, which, scores)
        return np.bincount(text, adds[word], minlength=len(words)), self._worst(words, scores[which])

    def compared(self, texts: pa.Array, project: np.ndarray) -> np.ndarray:
        """For each text the sum of its distinct suspicious words' projections, and its highest word score if above 0."""
        words = Words(texts, fold_case=True)
        place, which, scores, _ = self._scored(words)
        text, word = _suspicious(words, which, scores)
        used, word = np.unique(word, return_inverse=True)
        order = np.argsort(word, kind="stable")
        text, word = text[order], word[order]
        result = np.zeros((len(words), project.shape[1] + 1))
        starts, ends = words.starts[place[used]], words.ends[place[used]]
        cuts = np.flatnonzero(np.diff(np.cumsum(ends - starts) // COMPARED_BYTES, prepend=-1, append=-1))
        for i, j in pairwise(cuts.tolist()):
            own, code, weight = subsequences(words.data, starts[i:j], ends[i:j])
            values = np.zeros((j - i, project.shape[1]))
            np.add.at(values, own, weight[:, None] * project[code])
            a, b = np.searchsorted(word, [i, j])
            np.add.at(result[:, :-1], text[a:b], values[word[a:b] - i])
        result[:, -1] = np.maximum(self._worst(words, scores[which]), 0)
        return result


def _suspicious(words: Words, which: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, distinct word) of the suspicious words, each once a text."""
    bad = np.flatnonzero(scores[which] > 0)
    text = np.searchsorted(words.first, bad, side="right") - 1
    pairs = np.unique(text * len(scores) + which[bad])
    return pairs // max(len(scores), 1), pairs % max(len(scores), 1)


def _machine(x: np.ndarray, label: np.ndarray, weight: np.ndarray, cost: float = 100.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    w = np.zeros(x.shape[1])
    keep = np.eye(x.shape[1])
    keep[-1, -1] = 1e-3
    for _ in range(25):
        inside = label * (x @ w) < 1
        xi, scaled = x[inside], cost * weight[inside]
        new = np.linalg.solve(keep + (xi * scaled[:, None]).T @ xi, xi.T @ (scaled * label[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_words(suspects: list[tuple[bytes, int]], clean: list[tuple[bytes, int]], balance: float = 1.0) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias from suspect and clean words with the number of documents that hold them.

    `balance` is the number of clean documents for each toxic one.
    """
    return fit_landmarks(suspects, clean, balance)[:2]


def fit_landmarks(suspects: list[tuple[bytes, int]], clean: list[tuple[bytes, int]], balance: float) -> tuple[np.ndarray, float, np.ndarray]:
    """As `fit_words`, and the projection of each subsequence on the landmarks."""
    words = [w for w, _ in suspects + clean]
    count = np.array([c for _, c in suspects + clean], dtype=np.float64)
    features, n = _Features(words), len(suspects)
    bad = np.arange(len(words)) < n
    support, against = np.zeros(n), np.zeros(n)
    for a, b in features.blocks(0, n, BLOCK_WORDS // 10):
        some = features.rows(a, b)
        columns = np.flatnonzero(some.any(axis=0))
        some = some[:, columns]
        for total, first, end in ((support, 0, n), (against, n, len(words))):
            for c, d in features.blocks(first, end):
                total[a:b] += count[c:d] @ _influence(features.rows(c, d, columns) @ some.T)
    evidence = support * np.log((support + 1e-9) / (support + against + 0.5) * (1 + balance))
    evidence = np.where(support * balance >= LEAST_RATIO * against, evidence, 0)
    value, landmarks = np.where(evidence > LEAST_EVIDENCE, evidence, 0), []
    for _ in range(min(LANDMARKS, len(suspects))):
        best = int(value.argmax())
        if value[best] <= 0:
            break
        landmarks.append(best)
        kernel = np.bincount(features.word, features.weight * features.rows(best, best + 1)[0][features.column], minlength=features.n)
        value = value * (1 - np.clip(_influence(kernel[:n]), 0, 1))
        value[best] = 0
    if not landmarks:
        return np.zeros(CODES), 0.0, np.zeros((CODES, 0))
    marks = np.concatenate([features.rows(i, i + 1) for i in landmarks])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6
    project = vectors[:, good] / np.sqrt(values[good])
    x = features.times(marks) @ project
    harmful = bad.copy()
    harmful[:n] &= evidence > LEAST_EVIDENCE
    for _ in range(4):
        known = harmful | ~bad
        label = np.where(harmful, 1.0, -1.0)
        weight = np.sqrt(count) / np.where(harmful, np.sqrt(count[harmful]).sum(), np.sqrt(count[~bad]).sum())
        w = _machine(x[known], label[known], weight[known])
        now = harmful & (x @ w[:-1] + w[-1] > 0)
        if not now.any() or (now == harmful).all():
            break
        harmful = now
    projection = np.zeros((CODES, project.shape[1]))
    projection[features.used] = marks.T @ project
    return projection @ w[:-1], float(w[-1]), projection


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist(), strict=True):
            words = pa.array(sorted({w for w in text.encode().lower().split() if len(w) > 2}), pa.binary())
            yield pa.RecordBatch.from_arrays([words, pa.array([label] * len(words), pa.int32())], names=["word", "label"])


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = DEFAULT_SAMPLE) -> ToxicDocuments | None:
    """Learn `labels.toxic` from at most `per_class` documents of each class; None if a class has none."""
    sample, stands_for = training_sample(docs, labels, "toxic", per_class)
    if not all(stands_for.values()):
        return None
    sampled = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    balance = sampled.get(0, 0) / max(sampled.get(1, 0), 1)
    found = sample.mapInArrow(_words_of, "word binary, label int").groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    ).persist()
    order = F.xxhash64("word")
    toxic, harmless = F.col("toxic"), F.col("clean")
    evidence = toxic * F.log(toxic / (toxic + harmless + 0.5) * (1 + balance))
    suspects = found.where((toxic > 0) & (toxic * balance >= LEAST_RATIO * harmless)).orderBy(evidence.desc(), order).limit(TRAINING_WORDS).collect()
    clean = found.where("clean > 0").orderBy(F.desc("clean"), order).limit(TRAINING_WORDS).collect()
    rare = found.where("clean = 1").orderBy(order).limit(TRAINING_WORDS).collect()
    found.unpersist()
    if not suspects or not clean:
        return None
    others = {bytes(r.word): r.clean for r in [*clean, *rare, *suspects] if r.clean}
    table, bias, projection = fit_landmarks([(bytes(r.word), r.toxic) for r in suspects], list(others.items()), balance)
    model = ToxicWords(table, bias)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(model)
        for part in chunks(batches):
            values = pa.array(list(judge.compared(part.column("text"), projection)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([values, part.column("label")], names=["values", "label"])

    # At most 2 * per_class rows of LANDMARKS + 1 numbers each.
    rows = sample.mapInArrow(compared, "values array<double>, label int").toArrow()
    x = np.stack(rows.column("values").to_numpy())
    label = rows.column("label").to_numpy()
    weight = np.where(label == 1, 1 / max((label == 1).sum(), 1), 1 / max((label == 0).sum(), 1))
    w = _machine(x, np.where(label == 1, 1.0, -1.0), weight)[:-1]
    slope, shift = _calibrated(x @ w, label, np.where(label == 1, stands_for[1], stands_for[0]))
    return ToxicDocuments(model, projection @ w[:-1], float(w[-1]), slope, shift)


def _calibrated(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from scores to labels, by damped Newton steps."""
    x = np.stack([score, np.ones(len(score))], axis=1)
    w = np.array([1.0, 0.0])
    weight = weight / weight.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - label)) + 1e-4 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w = w - step * min(1, 5 / (np.abs(step).max() + 1e-9))
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, limit: float = DEFAULT_LIMIT, per_class: int = DEFAULT_SAMPLE) -> DataFrame:
    """Per row: doc_id, whether it is held out from training, its score from 0 to 1, and 1 if that reaches `limit`.

    A null or empty text has no toxic word. Without labels of both classes every score is 0.
    """
    model = train_toxicity(docs, labels, per_class)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = model and Judge(model.words, model.table)
        for part in chunks(batches):
            scores = model.probability(*judge.judged(part.column("text"))) if model else np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))
