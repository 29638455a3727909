"""Packing token ids of whole documents into training sequences of one length, with next to no padding.

A document longer than a sequence fills as many sequences as it can; what remains of it is shorter.
These rests are combined block by block, a block being about a million ids in a row,
so that no table has to be sorted, shuffled or stored. Each window takes the longest rest, and a subset-sum search over the
others, by their lengths, finds those that fill it closest to its capacity. The same combination serves
for as many windows as there are rests of its lengths. If a gap stays, the beginning of another
rest is cut off to fill it. So all sequences of a block are full but the last one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stmtvault.llm.token_files import batch_encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>"
BLOCK_IDS = 1_000_000
# A task's sequences are numbered from its partition's number times this.
SEQUENCES_PER_TASK = 1 << 33


def closest_fill(counts: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length fill `room` best, with `counts[length]` of them at hand.

    The bits of an integer tell which sums can be reached. They are kept for each added
    length, to find the way back from the best sum.
    """
    sums, steps, wanted, within = 1, [], 1 << room, (2 << room) - 1
    for length in range(min(room, len(counts) - 1), 0, -1):
        left, times = min(counts[length], room // length), 1
        while left and not sums & wanted:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= sums << length * times & within
            left, times = left - times, times * 2
        if sums & wanted:
            break
    best, taken = sums.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> best & 1:
            best -= length * times
            taken[length] = taken.get(length, 0) + times
    return taken


def fill_windows(rests: list[int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Cut and combine rests, given by their lengths below `capacity`, into as few windows as possible.

    Returns (rest, start in it, length, window, offset in it) of every piece, and the number of
    windows. All windows are full but the last one. A rest of length 0 has no piece.
    """
    shelves: list[list[tuple[int, int]]] = [[] for _ in range(capacity)]
    for i, length in enumerate(rests):
        shelves[length].append((i, 0))
    counts = [0, *map(len, shelves[1:])]
    pieces, window, longest = [], 0, capacity - 1

    def place(length: int, offset: int, used: int) -> None:
        rest, start = shelves[length].pop()
        pieces.append((rest, start, used, window, offset))
        if used < length:
            shelves[length - used].append((rest, start + used))

    while longest:
        if not counts[longest]:
            longest -= 1
            continue
        counts[longest] -= 1
        taken = closest_fill(counts, capacity - longest)
        counts[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        gap = capacity - sum(length * n for length, n in taken.items())
        # Whatever is left is longer than the gap.
        cut = next((n for n in range(longest, gap, -1) if counts[n] > taken.get(n, 0)), 0) if gap else 0
        needed = taken | {cut: taken.get(cut, 0) + 1} if cut else taken
        windows = min(counts[length] // n for length, n in needed.items())
        for _ in range(windows):
            offset = 0
            for length, n in taken.items():
                for _ in range(n):
                    place(length, offset, length)
                    offset += length
            if cut:
                place(cut, offset, gap)
            window += 1
        for length, n in needed.items():
            counts[length] -= n * windows
        if cut:
            counts[cut - gap] += windows
    return pieces, window


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole rows with about BLOCK_IDS ids together."""
    parts, size = [], 0
    for batch in batches:
        parts.append(batch)
        size += len(batch.column("ids").flatten())
        if size >= BLOCK_IDS:
            yield pa.concat_batches(parts)
            parts, size = [], 0
    if size:
        yield pa.concat_batches(parts)


def _packed(capacity: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        for block in _blocks(batches):
            tokens = block.column("n_tokens").to_numpy()
            full, rests = tokens // capacity, tokens % capacity
            rows, windows = fill_windows(rests.tolist(), capacity)
            doc, start, length, window, offset = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            whole = np.repeat(np.arange(len(tokens)), full)
            turn = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
            doc, start = np.concatenate([whole, doc]), np.concatenate([turn * capacity, full[doc] * capacity + start])
            length, offset = np.concatenate([np.full(len(whole), capacity), length]), np.concatenate([np.zeros(len(whole), dtype=np.int64), offset])
            window = np.concatenate([windows + np.arange(len(whole)), window]) + sequence
            sequence += windows + len(whole)
            # In the order of the documents and their pieces, the ids are in a row already.
            order = np.lexsort((start, doc))
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length[order])), pa.int32()), block.column("ids").flatten())
            numbers = [pa.array(x[order]) for x in (doc, start, length, tokens[doc], window, offset)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(numbers[0]), *numbers[1:], ids],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """The pieces into which the token ids of all documents are cut, each with its place in a sequence.

    Every text is encoded whole, with `end_id` after it; a null or empty text has that id alone.
    `start` counts the document's ids before the piece, `offset` those before it in its sequence.
    All sequences hold `capacity` ids, but for one in a block of about a million. Their numbers are
    unique, with gaps between tasks. Repeated rows are documents of their own.
    """
    encode, pack = batch_encoder(docs.sparkSession, tokenizer_path, end_id), _packed(capacity)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: pack(encode(batches)), PIECES)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        ids, at = part.column("ids").flatten().to_numpy().astype("<u4").tobytes(), np.cumsum(part.column("length").to_numpy()).tolist()
        sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip([0, *at], at)]
        yield part.drop_columns(["ids"]).append_column("ids_crc32", pa.array(sums, pa.int64()))


def packing_report(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """`pack_documents` with the CRC-32 of each piece's ids, as little-endian 32-bit integers, in their place."""
    encode, pack = batch_encoder(docs.sparkSession, tokenizer_path, end_id), _packed(capacity)
    schema = PIECES.replace("ids array<int>", "ids_crc32 long")
    # All in one Python process, so that the ids themselves never leave it.
    pieces = docs.select("doc_id", "text").mapInArrow(lambda batches: _digests(pack(encode(batches))), schema)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
