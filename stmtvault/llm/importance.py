"""Drawing documents that look like a target text collection, by hashed word features.

Each run of words is a feature and falls into a bucket by its CRC-32. Buckets that are more
frequent in the target than in the corpus have a gain above 0, others one below. A document's
weight adds up the gains of its features, and documents are drawn with random noise on it.

Words are found by an Aho-Corasick automaton over the distinct words met so far, each between
two blanks. A match yields the word's CRC and length; those of neighbouring words combine to
the CRC of the run, so longer runs are never put together as text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtvault.llm.order import numbered
from stmtvault.llm.scratch import saved
from stmtvault.llm.words import ALPHANUMERIC, chunks, expand, text_buffer

DEFAULT_BUCKETS = 10_000
STRETCH_BYTES = 4 << 20
# Longer words would make the automaton large; a short stand-in takes their place in it.
LONGEST = 64
# Letters of all words that a task's automaton holds before it starts anew.
REMEMBERED = 8_000_000

_FOLD = bytes(c + 32 if 0x41 <= c <= 0x5A else c if ALPHANUMERIC[c] else 0x20 for c in range(256))
_BETWEEN_TEXTS = "\n"
_LONG_WORD = re.compile(f"[^ {_BETWEEN_TEXTS}]{{{LONGEST + 1},}}")


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _zero_bytes() -> list[np.ndarray]:
    """Tables that carry a CRC over 1, 2, 4 ... zero bytes, by each of its four bytes."""
    one = np.arange(256, dtype=np.int64)
    for _ in range(8):
        one = one >> 1 ^ (one & 1) * 0xEDB88320
    values = np.arange(256, dtype=np.int64)
    tables = [np.stack([one, values, values << 8, values << 16])]
    while len(tables) < 40:
        tables.append(_apply(tables[-1], tables[-1]))
    return tables


_ZERO_BYTES = _zero_bytes()


def joined_crc(crc: np.ndarray, next_crc: np.ndarray, next_size: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings in a row, from that of each and the length of the second."""
    for i in range(int(next_size.max(initial=0)).bit_length()):
        crc = np.where(next_size >> i & 1, _apply(_ZERO_BYTES[i], crc), crc)
    return crc ^ next_crc


class WordScanner:
    """Finds the words of texts, with their CRC-32 and length in bytes; learns new words as it meets them."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.automaton.add_word(_BETWEEN_TEXTS, 0)
        self.known, self.letters = {"", _BETWEEN_TEXTS}, 0
        self.crc, self.size = np.zeros(1, dtype=np.int64), np.full(1, -1, dtype=np.int64)

    def _learn(self, words: list[str]) -> dict[str, str]:
        """Add words to the automaton; returns the stand-ins of long ones."""
        stand_ins, crc, size = {}, [], []
        for i, word in enumerate(words, len(self.crc)):
            raw = word.encode()
            crc.append(zlib.crc32(raw))
            size.append(len(raw))
            if len(word) > LONGEST:
                stand_ins[word] = word = f"\x01{i}"
            else:
                self.known.add(word)
            self.automaton.add_word(f" {word} ", i)
            self.letters += len(word) + 2
        self.automaton.make_automaton()
        self.crc, self.size = np.append(self.crc, crc), np.append(self.size, size)
        return stand_ins

    def _scan(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        if self.letters > REMEMBERED:
            self._forget()
        new = set(text.split(" ")) - self.known
        if new:
            stand_ins = self._learn(sorted(new))
            if stand_ins:
                text = _LONG_WORD.sub(lambda m: stand_ins[m[0]], text)
        found = np.fromiter(map(itemgetter(1), self.automaton.iter(text)), dtype=np.int64)
        return self.crc[found], self.size[found]

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """CRC and length of all words in a row, and where each text's words begin.

        A long text is scanned in stretches that are cut between words.
        """
        data, offsets = text_buffer(texts)
        folded, at = data.tobytes().translate(_FOLD), offsets.tolist()
        folded = b" " + f" {_BETWEEN_TEXTS} ".encode().join(folded[a:b] for a, b in zip(at, at[1:])) + b" "
        found, start = [], 0
        while start < len(folded) - 1:
            end = folded.find(b" ", min(start + STRETCH_BYTES, len(folded) - 1))
            found.append(self._scan(folded[start : end + 1].decode()))
            start = end
        crc, size = (np.concatenate(x) for x in zip(*found, strict=True))
        breaks = np.flatnonzero(size < 0)
        first = np.concatenate([[0], breaks - np.arange(len(breaks)), [len(crc) - len(breaks)]])
        return crc[size >= 0], size[size >= 0], first


def buckets_of(scanner: WordScanner, texts: pa.Array, longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, bucket) of every run of 1 to `longest_run` words, and the number of words of each text."""
    crc, size, first = scanner.words(texts)
    counts = np.diff(first)
    text, bucket, run = [], [], crc
    blank = np.int64(zlib.crc32(b" "))
    for words in range(1, longest_run + 1):
        if words > 1:
            run = joined_crc(run[:-1], blank, np.ones(1, dtype=np.int64))
            run = joined_crc(run, crc[words - 1 :], size[words - 1 :])
        runs = np.maximum(counts - words + 1, 0)
        text.append(np.repeat(np.arange(len(counts)), runs))
        bucket.append(run[expand(first[:-1], runs)] % buckets)
    return np.concatenate(text), np.concatenate(bucket), counts


def bucket_counts(texts: DataFrame, longest_run: int = 1, buckets: int = DEFAULT_BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; the driver gets one number for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, total = WordScanner(), np.zeros(buckets, dtype=np.int64)
        for part in chunks(batches, limit=STRETCH_BYTES):
            total += np.bincount(buckets_of(scanner, part.column("text"), longest_run, buckets)[1], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(total[met])], names=["bucket", "features"])

    total = np.zeros(buckets, dtype=np.int64)
    for r in texts.select("text").mapInArrow(run, "bucket int, features long").groupBy("bucket").agg(F.sum("features").alias("n")).collect():
        total[r.bucket] = r.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, rounded down; one is added to all counts."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratio = ((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([floor(1000 * log(x)) for x in ratio], dtype=np.int64)


def _weights(gains: np.ndarray, longest_run: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for part in chunks(batches, limit=STRETCH_BYTES):
            text, bucket, words = buckets_of(scanner, part.column("text"), longest_run, len(gains))
            weight = np.zeros(part.num_rows, dtype=np.int64)
            np.add.at(weight, text, gains[bucket])
            features = np.bincount(text, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words), pa.array(features), pa.array(weight)], names=["doc_id", "n_words", "n_features", "weight"]
            )

    return run


def target_weights(docs: DataFrame, target: DataFrame, longest_run: int = 1, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, n_features and weight, which is higher the more the text is like `target`.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z
    lower-cased. A null text has none, and the weight 0.
    """
    gains = bucket_gains(bucket_counts(docs, longest_run, buckets), bucket_counts(target, longest_run, buckets))
    return docs.select("doc_id", "text").mapInArrow(_weights(gains, longest_run), "doc_id long, n_words long, n_features long, weight long")


def draw_weighted(weighted: DataFrame, percent: int, least_words: int, seed: int) -> DataFrame:
    """The columns of `target_weights` with `score`, the weight plus noise, and `rank`: 1, 2, 3 ... of the drawn rows, null for the others.

    Of the rows with at least `least_words` words, `percent` in a hundred are drawn, those with
    the highest scores (ties: the smaller doc_id). The noise depends on the seed and the id alone
    and follows a Gumbel distribution, so that this draws without replacement in proportion to
    exp(weight / 1000). A null id has the noise of an empty one.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    place = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(place)))
    scored = saved(weighted.select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + noise).alias("score")), "scored")
    fits = F.col("n_words") >= least_words
    ordered = saved(numbered(scored, [F.desc(fits), F.desc("score"), "doc_id", "n_features"], "place"), "drawn")
    drawn = ordered.where(fits).count() * percent // 100
    return ordered.withColumn("rank", F.when(fits & (F.col("place") < drawn), F.col("place") + 1)).drop("place")
