import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from stmtvault.llm import importance
from tests.llm.corpus import documents, made_up_texts


def features(text, longest_run):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]


def expected(texts, target, longest_run, buckets, percent, least_words, seed):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    own = {i: features(t, longest_run) for i, t in texts.items()}
    s = Counter(bucket(f) for _, fs in own.values() for f in fs)
    t = Counter(bucket(f) for x in target for f in features(x, longest_run)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = {}
    for i, (words, fs) in own.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in fs)
        rows[i] = (words, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    fit = sorted((i for i in rows if rows[i][0] >= least_words), key=lambda i: (-rows[i][3], i))
    ranks = {i: n + 1 for n, i in enumerate(fit[: percent * len(fit) // 100])}
    return {i: (i, *row, ranks.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize(("longest_run", "buckets"), [(1, 10_000), (3, 97)])
def test_draw_equals_brute_force(spark, longest_run, buckets):
    docs = documents(spark, made_up_texts() + ["Σ ß\xa0x " + "é" * 300 + " " + "y" * 65, "a" * 64, "long " + "q" * 100_000])
    target = [t for t in made_up_texts(8, seed=9)]
    weighted = importance.target_weights(docs, documents(spark, target), longest_run, buckets)
    found = importance.draw_weighted(weighted, percent=40, least_words=20, seed=7)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: tuple(r) for r in found.collect()} == expected(texts, target, longest_run, buckets, 40, 20, 7)


def test_long_texts_are_scanned_in_stretches(monkeypatch):
    texts = pa.array([" ".join(filter(None, made_up_texts(12)[k::3])) for k in range(3)] + [None, "end"])
    whole = importance.WordScanner().words(texts)
    monkeypatch.setattr(importance, "STRETCH_BYTES", 50)
    monkeypatch.setattr(importance, "REMEMBERED", 500)
    for a, b in zip(whole, importance.WordScanner().words(texts), strict=True):
        assert a.tolist() == b.tolist()


def test_empty_tables(spark):
    docs = documents(spark, made_up_texts(5))
    assert importance.draw_weighted(importance.target_weights(docs.limit(0), docs), 10, 1, 0).count() == 0
    assert importance.draw_weighted(importance.target_weights(docs, docs.limit(0)), 100, 1, 0).where("rank is null and n_words > 0").count() == 0
