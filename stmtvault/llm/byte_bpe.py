"""Byte-level BPE by rank: merges found with a segment tree over the byte positions of a piece.

Leaf i of the tree holds the rank of the pair that starts at position i, and every inner
node the smallest rank below it, the leftmost one on ties. The root thus names the next
merge. A merge changes three leaves (the merged pair and those of its live neighbours), each
in as many steps as the tree is deep. Trees of equal depth are worked on together as rows of
one array; a long piece has a tree of its own.

Ranks come from a file with one base64 token and its rank per line.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from stmtvault.llm.pieces import PieceIds, Pieces
from stmtvault.llm.words import chunks, expand

NONE = np.int64(1) << np.int64(60)
LONG_PIECE = 1024
TREE_CELLS = 1 << 21


class RankedBpe:
    """Encoder and decoder for one table of token ranks; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        tokens = dict(sorted((r, t) for t, r in ranks.items()))
        top = max(tokens) + 1
        self.sizes = np.array([len(tokens.get(i, b"")) for i in range(top)], dtype=np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(tokens.values()), dtype=np.uint8)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, NONE where the pair is no token or a side is missing (-1)."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NONE)

    def encode(self, pieces: list[bytes]) -> list:
        """Ids of each piece."""
        result: list = [None] * len(pieces)
        by_depth: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                result[i] = [rank]
            elif len(piece) > LONG_PIECE:
                result[i] = self._merge_long(piece)
            else:
                by_depth.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for depth, members in by_depth.items():
            step = max(TREE_CELLS >> depth, 1)
            for k in range(0, len(members), step):
                some = members[k : k + step]
                for i, ids in zip(some, self._merge_rows([pieces[i] for i in some], depth), strict=True):
                    result[i] = ids
        return result

    def _merge_rows(self, pieces: list[bytes], depth: int) -> list[np.ndarray]:
        n, size = len(pieces), 1 << depth
        length = np.fromiter(map(len, pieces), dtype=np.int64, count=n)
        token = np.full((n, size + 1), -1, dtype=np.int64)
        token[:, :size][np.arange(size) < length[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.minimum(np.tile(np.arange(1, size + 2), (n, 1)), size)
        before = np.tile(np.concatenate([[size], np.arange(size)]), (n, 1))
        tree = np.full((n, 2 * size), NONE, dtype=np.int64)
        tree[:, size:] = self._leaf(token[:, :-1], token[:, 1:], np.arange(size), depth)
        for level in range(depth - 1, -1, -1):
            low = 1 << level
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        row = np.arange(n)
        while True:
            best = tree[row, 1]
            row, best = row[best < NONE], best[best < NONE]
            if not len(row):
                break
            at = best & (size - 1)
            right = after[row, at]
            beyond, left = after[row, right], before[row, at]
            token[row, at] = merged = best >> depth
            token[row, right] = -1
            after[row, at] = beyond
            before[row, beyond] = at
            self._set(tree, row, right, np.full(len(row), NONE), size)
            self._set(tree, row, at, self._leaf(merged, token[row, beyond], at, depth), size)
            self._set(tree, row, left, self._leaf(token[row, left], merged, left, depth), size)
        token = token[:, :size]
        live = token >= 0
        return np.split(token[live], np.cumsum(live.sum(axis=1))[:-1])

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
        rank = self.pair_rank(left, right)
        return np.where(rank < NONE, (rank << depth) | at, NONE)

    @staticmethod
    def _set(tree: np.ndarray, row: np.ndarray, at: np.ndarray, value: np.ndarray, size: int) -> None:
        """Set a leaf per row and renew the nodes above it; position `size` means no leaf, and goes to the unused cell 0."""
        node = np.where(at < size, at + size, 0)
        tree[row, node] = value
        for _ in range(size.bit_length() - 1):
            node >>= 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def _merge_long(self, piece: bytes) -> list[int]:
        depth = (len(piece) - 1).bit_length()
        size, none, pairs = 1 << depth, int(NONE), self.pairs
        token = [*self.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist(), *[-1] * (size + 1 - len(piece))]
        after, before = [*range(1, size + 1), size], [size, *range(size)]

        def leaf(left: int, right: int, at: int) -> int:
            rank = pairs.get(left << 32 | right) if left >= 0 and right >= 0 else None
            return none if rank is None else rank << depth | at

        tree = [none] * size + [leaf(token[i], token[i + 1], i) for i in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            at = tree[1] & (size - 1)
            merged, right = tree[1] >> depth, after[at]
            beyond, left = after[right], before[at]
            token[at], token[right], after[at], before[beyond] = merged, -1, beyond, at
            changes = [(right, none), (at, leaf(merged, token[beyond], at))]
            if left < size:
                changes.append((left, leaf(token[left], merged, left)))
            for leaf_at, value in changes:
                node = leaf_at + size
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [t for t in token if t >= 0]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of the tokens, in a row."""
        return self.letters[expand(self.offsets[ids], self.sizes[ids])]


@lru_cache(maxsize=2)
def _loaded(name: str) -> tuple[RankedBpe, PieceIds]:
    with open(SparkFiles.get(name), "rb") as lines:
        bpe = RankedBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})
    return bpe, PieceIds(bpe.encode)


def _decimals(top: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id's digits and a comma, padded to equal width, and which cells are in use."""
    texts = [f"{i}," for i in range(top)]
    width = max(map(len, texts))
    cells = np.frombuffer("".join(t.ljust(width) for t in texts).encode(), dtype=np.uint8).reshape(top, width)
    return cells, cells != ord(" ")


def _round_trip(name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, known = _loaded(name)
        digits, used = _decimals(len(bpe.sizes))
        width = used.sum(axis=1)
        for part in chunks(batches):
            ids, first = known.of(Pieces(part.column("text")))
            written = digits[ids][used[ids]].tobytes()
            text_end = np.concatenate([[0], np.cumsum(width[ids])])[first]
            decoded = bpe.decode(ids).tobytes()
            byte_end = np.concatenate([[0], np.cumsum(bpe.sizes[ids])])[first]
            spans = range(part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(first), pa.int64()),
                    pa.array([hashlib.sha256(written[text_end[i] : max(text_end[i + 1] - 1, text_end[i])]).hexdigest() for i in spans], pa.string()),
                    pa.array([hashlib.sha256(decoded[byte_end[i] : byte_end[i + 1]]).hexdigest() for i in spans], pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def _encoded(name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, known = _loaded(name)
        for part in chunks(batches):
            ids, first = known.of(Pieces(part.column("text")))
            yield part.append_column("token_ids", pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32())))

    return run


def _decoded(name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, _ = _loaded(name)
        for batch in batches:
            texts = [None if x is None else bpe.decode(np.array(x, dtype=np.int64)).tobytes() for x in batch.column("token_ids").to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return run


def _shared(docs: DataFrame, ranks_path: str) -> str:
    """Hand the rank file to every executor and return the name it has there."""
    docs.sparkSession.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """`docs` with `token_ids`, the ids of the whole text; a null or empty text has none.

    A column that has this name already is replaced.
    """
    docs = docs.drop("token_ids")
    schema = StructType([*docs.schema, StructField("token_ids", ArrayType(IntegerType()))])
    return docs.mapInArrow(_encoded(_shared(docs, ranks_path)), schema)


def decode_texts(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """`tokens` with `decoded`, the bytes that `token_ids` stand for; null for null. A column that has this name already is replaced."""
    tokens = tokens.drop("decoded")
    schema = StructType([*tokens.schema, StructField("decoded", BinaryType())])
    return tokens.mapInArrow(_decoded(_shared(tokens, ranks_path)), schema)


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per row: number of tokens, a digest of the comma-joined decimal ids, and one of the bytes they decode to."""
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(_round_trip(_shared(docs, ranks_path)), schema)
