"""Finding keys that occur more than once across a corpus, without gathering a frequent key in one task.

Each task first settles the keys that it has itself seen at several places. It sends
one row of such a key to the shuffle under the key, already marked as repeated, and
the others under a scattered key of their own. A key that fills a third of the corpus
then meets as one row per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtvault.llm.words import mix

BLOCK_ROWS = 4_000_000
SCHEMA = "key long, owner long, at int, settled boolean"


def unseen(owner: np.ndarray, seen: set[int]) -> np.ndarray:
    """Positions of the owners that this task meets for the first time; copies of a text share their owner."""
    new = []
    for i, x in enumerate(owner.tolist()):
        if x not in seen:
            seen.add(x)
            new.append(i)
    return np.array(new, dtype=np.int64)


class Settler:
    """Collects (key, owner, at) rows of one task and releases them in blocks with repeated keys settled."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.rows = 0

    def add(self, key: np.ndarray, owner: np.ndarray, at: np.ndarray):
        self.parts.append((key, owner, at.astype(np.int32)))
        self.rows += len(key)
        if self.rows >= BLOCK_ROWS:
            yield from self.release()

    def release(self):
        if not self.rows:
            return
        key, owner, at = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        self.parts, self.rows = [], 0
        order = np.argsort(key, kind="stable")
        key, owner, at = key[order], owner[order], at[order]
        again = np.zeros(len(key), dtype=bool)
        again[1:] = key[1:] == key[:-1]
        settled = again.copy()
        settled[:-1] |= again[1:]
        place = owner.view(np.uint64) + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        key = np.where(again, mix(place), key)
        # Rows of an owner in a row again: the compressed shuffle then stores much of the owner once.
        back = np.empty(len(order), dtype=np.int64)
        back[order] = np.arange(len(order))
        key, owner, at, settled = key[back], owner[back], at[back], settled[back]
        for i in range(0, len(key), 100_000):
            part = slice(i, i + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[part].view(np.int64)), pa.array(owner[part]), pa.array(at[part]), pa.array(settled[part])],
                names=["key", "owner", "at", "settled"],
            )


def repeated(rows: DataFrame) -> DataFrame:
    """(owner, at) of the rows whose key occurs at two different places."""
    same = Window.partitionBy("key")
    places = (F.min("owner").over(same) != F.max("owner").over(same)) | (F.min("at").over(same) != F.max("at").over(same))
    return rows.withColumn("_again", F.max("settled").over(same) | places).where("_again").select("owner", "at")
