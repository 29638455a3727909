import os
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from stmtvault.llm import packing
from tests.llm.corpus import documents, made_up_texts


def test_fill_is_the_closest_one():
    rng = random.Random(2)
    for _ in range(300):
        room = rng.randrange(1, 30)
        counts = [0] + [rng.choice([0, 0, 0, 1, 2, 9]) for _ in range(12)]
        taken = packing.closest_fill(counts, room)
        lengths = [n for n in range(1, 13) if counts[n]]
        sums = {sum(n * k for n, k in zip(lengths, ks)) for ks in product(*[range(min(counts[n], room // n) + 1) for n in lengths])}
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in taken.items())


@pytest.mark.parametrize("rests", [[], [0, 0], [700] * 10_001, [1] * 5, [600, 600, 424, 0, 500] * 9, [*range(1, 1024)] * 20])
def test_windows_are_full_and_hold_every_token_once(rests):
    pieces, windows = packing.fill_windows(rests, 1024)
    assert windows == -(-sum(rests) // 1024)
    own, used = defaultdict(list), defaultdict(list)
    for rest, start, length, window, offset in pieces:
        own[rest].append((start, length))
        used[window].append((offset, length))
    gapless = lambda spans: all(at == sum(n for a, n in spans if a < at) for at, _ in spans)
    assert all(gapless(spans) for spans in [*own.values(), *used.values()])
    assert [sum(n for _, n in own[i]) for i in range(len(rests))] == rests and all(sum(n for _, n in used[w]) == 1024 for w in range(windows - 1))


@pytest.mark.parametrize("capacity", [16, 1024])
def test_packed_ids_equal_the_library(spark, capacity):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = documents(spark, made_up_texts())
    wanted = {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    pieces = packing.pack_documents(docs, path, end_id=0, capacity=capacity).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(pieces, key=lambda r: r.start):
        assert r.start == len(own[r.doc_id]) and r.length == len(r.ids) and r.doc_tokens == len(wanted[r.doc_id])
        own[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert own == wanted
    fills = [sum(length for _, length in s) for s in sequences.values()]
    assert max(fills) == capacity and sum(f < capacity for f in fills) <= docs.rdd.getNumPartitions()
    assert all(sorted(s) == [(sum(n for o, n in s if o < offset), length) for offset, length in sorted(s)] for s in sequences.values())
    digests = {(r.doc_id, r.start): r.ids_crc32 for r in packing.packing_report(docs, path, 0, capacity).collect()}
    assert digests == {(r.doc_id, r.start): zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) for r in pieces}


def test_blocks_are_packed_one_by_one(spark, monkeypatch):
    import pyarrow as pa

    sizes = [5, 0, 9, 30, 1, 1, 7]
    schema = pa.schema({"n_tokens": pa.int64(), "ids": pa.list_(pa.int32())})
    batches = [pa.RecordBatch.from_pydict({"n_tokens": [n], "ids": [[1] * n]}, schema) for n in sizes]
    monkeypatch.setattr(packing, "BLOCK_IDS", 10)
    assert [b.column("n_tokens").to_pylist() for b in packing._blocks(iter(batches))] == [[5, 0, 9], [30], [1, 1, 7]]


def test_repeated_rows_and_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, ["a b c", None])
    assert packing.pack_documents(docs.union(docs), path, 0).count() == 4
    assert packing.packing_report(docs.limit(0), path, 0).count() == 0
