"""Splitting texts into the pieces that byte-level BPE encodes one by one, and remembering each piece's ids.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

computed for a whole chunk of texts at once from the kind of each character. Most pieces
are words that come again and again, so a task encodes each distinct piece once.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa

from stmtvault.llm.words import byte_hashes, expand, text_buffer

SPACE, LETTER, NUMBER, OTHER = range(4)
# Unicode's White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")
# Distinct pieces that a task remembers; beyond it, it starts anew.
REMEMBERED = 2_000_000


@cache
def _kinds() -> np.ndarray:
    by_category = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((by_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    kinds[[ord(c) for c in WHITE_SPACE]] = SPACE
    return kinds


class Pieces:
    """Byte positions of the pieces of several texts, and the range of pieces of each text."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = text_buffer(texts)
        chars = np.frombuffer(self.data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        at_byte = np.flatnonzero((self.data & 0xC0) != 0x80)
        starts = _piece_starts(chars, np.searchsorted(at_byte, offsets))
        self.starts = at_byte[starts]
        self.ends = np.append(self.starts[1:], len(self.data))[: len(self.starts)]
        self.first = np.searchsorted(self.starts, offsets)

    def bytes_at(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def _piece_starts(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    n = len(chars)
    if not n:
        return np.zeros(0, dtype=np.int64)
    edge = np.zeros(n + 1, dtype=bool)
    edge[text_starts] = True
    edge[n] = True
    kind = _kinds()[chars]
    space, plain = kind == SPACE, chars == 0x20
    start = edge[:-1].copy()
    # After white space, a word begins unless one blank belongs to it; else it begins where the kind changes.
    start[1:] |= ~space[1:] & (kind[1:] != kind[:-1]) & ~plain[:-1]
    # White space begins after a word; its last character stands alone or belongs to the next word.
    start[1:] |= space[1:] & ~space[:-1]
    start[:-1] |= space[:-1] & ~space[1:] & ~edge[1:-1]
    quotes = np.flatnonzero(start & (chars == ord("'")))
    if len(quotes):
        text_end = np.append(np.flatnonzero(edge[1:]) + 1, n)
        end = text_end[np.searchsorted(text_end, quotes, side="right")]
        after = np.concatenate([chars, np.zeros(2, dtype=np.uint32)])
        one, two = after[quotes + 1], after[quotes + 2]
        short = np.isin(one, [ord(c) for c in SHORT_ENDINGS]) & (quotes + 2 <= end)
        long = np.zeros(len(quotes), dtype=bool)
        for a, b in LONG_ENDINGS:
            long |= (one == ord(a)) & (two == ord(b)) & (quotes + 3 <= end)
        start[quotes[short | long] + 1] = False
        after_ending = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        start[after_ending[after_ending < n]] = True
    return np.flatnonzero(start)


class PieceIds:
    """Token ids of pieces; `encode` gets the bytes of pieces not met yet and returns each one's ids."""

    def __init__(self, encode: Callable[[list[bytes]], list]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.row = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.offset, self.size, self.ids, self.used = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(1024, dtype=np.int32), 0

    def of(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin."""
        hashes = byte_hashes(pieces.data, pieces.starts, pieces.ends)
        distinct, place, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == distinct[inside]
        if not known.all():
            self._learn(distinct[~known], at[~known], [pieces.bytes_at(i) for i in place[~known]])
            at = np.searchsorted(self.hashes, distinct)
        row = self.row[at][which] if len(distinct) else at
        size = self.size[row]
        ids = self.ids[expand(self.offset[row], size)]
        return ids, np.concatenate([[0], np.cumsum(size)])[pieces.first]

    def _learn(self, hashes: np.ndarray, at: np.ndarray, pieces: list[bytes]) -> None:
        found = self.encode(pieces)
        size = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        total = self.used + int(size.sum())
        if total > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(total, dtype=np.int32)])
        self.ids[self.used : total] = np.concatenate([np.asarray(x, dtype=np.int32) for x in found])
        self.row = np.insert(self.row, at, np.arange(len(self.size), len(self.size) + len(found)))
        self.hashes = np.insert(self.hashes, at, hashes)
        self.offset = np.concatenate([self.offset, self.used + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.used = total
