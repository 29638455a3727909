"""Benchmark passages inside documents, found by Wu-Manber search over words.

A window is a run of `window` words of a benchmark item; a shorter item is one window. All
windows are searched for at once. A table tells, for every block of up to three words, how
far the search may jump when it sees that block at the end of its view: blocks that no
window holds allow the longest jump. Where the jump is zero, the block picks the windows
that end in it, and these are compared with the text word by word.

Words are lower-cased runs of ASCII letters, digits and non-ASCII characters, held as 64-bit
hashes. Benchmark text goes to the executors in parts of at most PART_BYTES, one search after
the other, so its size is not limited by their memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from stmtvault.llm.scratch import saved
from stmtvault.llm.words import ALPHANUMERIC, Words, chunks, expand, mix

DEFAULT_WINDOW = 10
BLOCK_WORDS = 3
TABLE_BITS = 18
STRETCH = 256
PART_BYTES = 16 << 20
FOUND = StructType().add("_n_words", LongType()).add("_hits", ArrayType(IntegerType())).add("_items", ArrayType(StringType()))


class WindowSearch:
    """Jump table and windows of one length."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        """`windows`: word hashes, one row per window; `items`: which item each row comes from."""
        self.length = windows.shape[1]
        self.block = min(BLOCK_WORDS, self.length)
        blocks = np.stack([self._blocks(windows.T[i : i + self.block]) for i in range(self.length - self.block + 1)])
        self.jump = np.full(1 << TABLE_BITS, len(blocks), dtype=np.int64)
        for i, block in enumerate(blocks):
            np.minimum.at(self.jump, self._cell(block), len(blocks) - 1 - i)
        order = np.argsort(blocks[-1], kind="stable")
        self.suffix, self.windows, self.items = blocks[-1][order], windows[order], items[order]

    @staticmethod
    def _blocks(words) -> np.ndarray:
        total = np.zeros_like(words[0])
        for word in words:
            total = mix(total + word)
        return total

    @staticmethod
    def _cell(block: np.ndarray) -> np.ndarray:
        return (block >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(last word of the occurrence, item) of every occurrence inside one text; text i has the words first[i] to first[i+1]."""
        low, high = first[:-1] + self.length - 1, first[1:]
        stretches = np.maximum(-(-(high - low) // STRETCH), 0)
        text = np.repeat(np.arange(len(low)), stretches)
        at = low[text] + STRETCH * expand(np.zeros(len(low), dtype=np.int64), stretches)
        end = np.minimum(at + STRETCH, high[text])
        stops = []
        while len(at):
            seen = self._blocks([words[at - i] for i in range(self.block - 1, -1, -1)])
            jump = self.jump[self._cell(seen)]
            stop = jump == 0
            stops.append((at[stop], seen[stop]))
            at = at + np.maximum(jump, 1)
            live = at < end
            at, end = at[live], end[live]
        if not stops:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        at, seen = (np.concatenate(x) for x in zip(*stops, strict=True))
        bucket = np.searchsorted(self.suffix, seen)
        sizes = np.searchsorted(self.suffix, seen, side="right") - bucket
        at, row = np.repeat(at, sizes), expand(bucket, sizes)
        for i in range(self.length):
            same = words[at - i] == self.windows[row, self.length - 1 - i]
            at, row = at[same], row[same]
        return at, self.items[row]


def build_searches(texts: list, window: int) -> list[WindowSearch]:
    """One search for each window length that the items have."""
    words = Words(pa.array(texts, pa.string()), ALPHANUMERIC, fold_case=True)
    hashes, by_length = words.hashes(), {}
    for item, (start, count) in enumerate(zip(words.first[:-1].tolist(), words.counts.tolist(), strict=True)):
        length = min(window, count)
        if length:
            places = np.arange(start, start + count - length + 1)
            by_length.setdefault(length, []).append((hashes[places[:, None] + np.arange(length)], np.full(len(places), item)))
    return [WindowSearch(*(np.concatenate(x) for x in zip(*rows, strict=True))) for rows in by_length.values()]


def _searched(searches: list[WindowSearch], names: list[str]) -> Callable:
    """Adds to `_items` the items found in a text, and to `_hits` its words inside their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = Words(part.column("text"), ALPHANUMERIC, fold_case=True)
            hashes = words.hashes()
            hits, found = [], []
            for search in searches:
                at, item = search.find(hashes, words.first)
                hits.append(np.unique(at)[:, None] - np.arange(search.length))
                found.append(np.stack([np.searchsorted(words.first, at, side="right") - 1, item], axis=1))
            hit = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *(h.ravel() for h in hits)]))
            text = np.searchsorted(words.first, hit, side="right") - 1
            items: list[list[str]] = [[] for _ in range(part.num_rows)]
            for i, item in np.unique(np.concatenate([np.zeros((0, 2), dtype=np.int64), *found]), axis=0).tolist():
                items[i].append(names[item])
            ends = np.searchsorted(text, np.arange(part.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hit - words.first[text], pa.int32()))
            columns = {n: part.column(n) for n in part.schema.names}
            columns |= {"_n_words": pa.array(words.counts, pa.int64())}
            if "_hits" in columns:
                earlier = zip(part.column("_hits").to_pylist(), lists.to_pylist(), strict=True)
                columns["_hits"] = pa.array([sorted({*a, *b}) for a, b in earlier], pa.list_(pa.int32()))
                items = [a + b for a, b in zip(part.column("_items").to_pylist(), items, strict=True)]
            else:
                columns["_hits"] = lists
            columns["_items"] = pa.array(items, pa.list_(pa.string()))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """`docs` with `_n_words`, `_hits` (positions of words inside an occurring window) and `_items` (ids of items with one).

    Columns that have these names already are replaced. `benchmark` has `item_id` and `text`. Items without words match nothing; one without an id counts as the empty id.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + int(size) // PART_BYTES
    docs = docs.drop(*FOUND.names)
    schema = StructType([*docs.schema, *FOUND])
    if parts > 1:
        items = saved(items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))), "benchmark")
    for i in range(parts):
        rows = (items.where(F.col("part") == i) if parts > 1 else items).collect()
        search = _searched(build_searches([r.text for r in rows], window), [r.item_id for r in rows])
        docs = docs.mapInArrow(search, schema)
        if parts > 1:
            docs = saved(docs, "searched")
    return docs


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Per row: its words, how many lie inside a benchmark window, and which items have windows there.

    `items_sha256` is a digest of the item ids, sorted as strings and joined by commas. A null text has no words.
    """
    found = find_benchmark_text(docs.select("doc_id", "text"), benchmark, window)
    items, hits = F.array_sort(F.array_distinct("_items")), F.size("_hits").cast("long")
    return found.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        hits.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """`docs` without the rows whose text holds a benchmark window; all columns stay, whatever their names.

    Null and empty texts hold none, so they stay.
    """
    # The search adds columns of its own; the caller's are out of their way in a struct.
    rows = docs.select("text", F.struct("*").dropFields("text").alias("row"))
    clean = find_benchmark_text(rows, benchmark, window).where(F.size("_hits") == 0)
    return clean.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
