"""Removal of passages that occur more than once in a corpus.

A window is a run of `window` words of one text. Every word inside a window whose word
sequence also starts anywhere else, in the same text or another, is removed, at all of
its places. Repeated windows are found by difference-cover anchors:

1. Short runs of words are hashed only where their word position, modulo a period, lies
   in a difference cover. Two equal windows then always hold an equal anchor at the same
   distance from their starts, so only anchors need to be compared across the corpus.
2. Around each repeated anchor, every window that holds it is hashed in full, and the
   windows that repeat are the result.

Rows with the same text are compared once and removed whole. Texts are keyed by 64-bit
hashes, as words and windows are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtvault.llm.repeats import SCHEMA, Settler, repeated, unseen
from stmtvault.llm.scratch import saved
from stmtvault.llm.words import Words, chunks, expand, span_hashes, text_buffer

# Perfect difference sets: the differences of their members are all residues of the period.
COVERS = {1: (0,), 3: (0, 1), 7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14)}
LEAST_ANCHOR = 12
DEFAULT_WINDOW = 35


def cover_for(window: int) -> tuple[int, np.ndarray]:
    """The longest period that leaves anchors of LEAST_ANCHOR words (else period 1), and which residues it uses."""
    period = max((p for p in COVERS if window - p + 1 >= LEAST_ANCHOR), default=1)
    used = np.zeros(period, dtype=bool)
    used[list(COVERS[period])] = True
    return period, used


def _anchors(window: int) -> Callable:
    period, used = cover_for(window)
    length = window - period + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settler, seen = Settler(), set()
        for part in chunks(batches):
            new = unseen(part.column("owner").to_numpy(), seen)
            part = part.take(pa.array(new))
            words = Words(part.column("text"))
            places = np.where(words.counts >= window, words.counts - length + 1, 0)
            text = np.repeat(np.arange(len(words)), places)
            at = expand(np.zeros(len(words), dtype=np.int64), places)
            at_cover = used[at % period]
            text, at = text[at_cover], at[at_cover]
            start = words.first[text] + at
            hashes = span_hashes(words.hashes(), start, start + length)
            yield from settler.add(hashes, part.column("owner").to_numpy()[text], at)
        yield from settler.release()

    return run


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of every element of a list column; a null list has none."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = np.array(column.value_lengths().fill_null(0))
    return np.repeat(np.arange(len(column)), sizes), values.astype(np.int64)


def _covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n positions lie in any range [start, end)."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def _windows_at_anchors(window: int) -> Callable:
    period, _ = cover_for(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settler = Settler()
        for part in chunks(batches):
            words = Words(part.column("text"))
            row, anchor = _lists(part.column("anchors"))
            first, last = words.first[row], words.first[row + 1] - window
            low = np.maximum(first + anchor - (period - 1), first)
            high = np.minimum(first + anchor, last)
            start = np.flatnonzero(_covered(len(words.starts), low, high + 1))
            text = np.searchsorted(words.first, start, side="right") - 1
            hashes = span_hashes(words.hashes(), start, start + window)
            yield from settler.add(hashes, part.column("owner").to_numpy()[text], start - words.first[text])
        yield from settler.release()

    return run


def _cleaned(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = Words(part.column("text"))
            row, start = _lists(part.column("windows"))
            start += words.first[row]
            whole = np.flatnonzero(part.column("copied").to_numpy(zero_copy_only=False) & (words.counts >= window))
            gone = _covered(
                len(words.starts),
                np.concatenate([start, words.first[whole]]),
                np.concatenate([start + window, words.first[whole + 1]]),
            )
            data = words.data.tobytes()
            texts, sums, removed = [], [], []
            for i in range(len(words)):
                a, b = words.first[i], words.first[i + 1]
                lost = gone[a:b]
                text = data[words.offsets[i] : words.offsets[i + 1]]
                removed.append(int(lost.sum()))
                sums.append(hashlib.sha256(b" ".join(compress(text.split(), ~lost))).hexdigest())
                texts.append(_without(text, lost, words.starts[a:b] - words.offsets[i], words.ends[a:b] - words.offsets[i]))
            yield pa.RecordBatch.from_arrays(
                [part.column("owner"), pa.array(removed, pa.int64()), pa.array(sums, pa.string()), pa.array(texts, pa.string())],
                names=["owner", "n_removed", "kept_sha256", "kept_text"],
            )

    return run


def _without(text: bytes, lost: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    """The text without its lost words; each run goes with the white space that follows it."""
    if not lost.any():
        return text.decode()
    edges = np.flatnonzero(np.diff(np.concatenate([[False], lost, [False]]).astype(np.int8)))
    kept, done = [], 0
    for first, after in zip(edges[::2], edges[1::2], strict=True):
        kept.append(text[done : starts[first]])
        done = starts[after] if after < len(starts) else ends[-1]
    kept.append(text[done:])
    return b"".join(kept).decode()


def _word_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        data, offsets = text_buffer(part.column("text"))
        raw = data.tobytes()
        words = [raw[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                part.column("owner"),
                pa.array([len(w) for w in words], pa.int64()),
                pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words], pa.string()),
            ],
            names=["doc_id", "owner", "n_words", "all_sha256"],
        )


def _owned(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("owner"))


def texts_without_repeats(docs: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """(owner, n_removed, kept_sha256, kept_text) of every distinct text that may lose words.

    `owner` is `xxhash64(text)`. Texts that are not listed lose nothing.
    """
    owned = _owned(docs)
    anchors = repeated(owned.select("owner", "text").mapInArrow(_anchors(window), SCHEMA))
    anchors = anchors.groupBy("owner").agg(F.collect_list("at").alias("anchors"))
    rows = owned.groupBy("owner").agg(F.min("doc_id").alias("doc_id"), (F.count(F.lit(1)) > 1).alias("copied"))
    marked = saved(rows.join(anchors, "owner", "left").where("copied or anchors is not null"), "anchors")
    one_each = (owned.owner == marked.owner) & owned.doc_id.eqNullSafe(marked.doc_id)
    texts = owned.join(marked, one_each).select(owned.owner, owned.text, "anchors", "copied")
    texts = saved(texts.dropDuplicates(["owner"]), "marked-texts")
    windows = repeated(texts.select("owner", "text", "anchors").mapInArrow(_windows_at_anchors(window), SCHEMA))
    windows = windows.groupBy("owner").agg(F.collect_list("at").alias("windows"))
    found = texts.drop("anchors").join(windows, "owner", "left").where("copied or windows is not null")
    return found.mapInArrow(_cleaned(window), "owner long, n_removed long, kept_sha256 string, kept_text string")


def repeated_passage_report(docs: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Per row of `docs`: its words, how many are removed, and a digest of the kept words joined by one space.

    A null or empty text has no words. Identical rows count as places of their own.
    """
    lost = texts_without_repeats(docs, window).drop("kept_text")
    plain = _owned(docs).mapInArrow(_word_digests, "doc_id long, owner long, n_words long, all_sha256 string")
    return plain.join(lost, "owner", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256"),
    )


def remove_repeated_passages(docs: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """`docs` with repeated passages cut from `text`; all rows and columns stay, whatever their names, and a null text stays null."""
    lost = saved(
        texts_without_repeats(docs, window).where("n_removed > 0").select(F.col("owner").alias("_owner"), F.col("kept_text").alias("_kept")),
        "kept-texts",
    )
    joined = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("owner")).join(lost, F.col("owner") == F.col("_owner"), "left")
    row = F.col("row")
    return joined.select(*[F.coalesce("_kept", row.text).alias(c) if c == "text" else row.getField(c).alias(c) for c in docs.columns])
