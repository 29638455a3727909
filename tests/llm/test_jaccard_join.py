import itertools

import numpy as np
import pytest

from stmtvault.llm import jaccard_join as jj
from tests.llm.corpus import documents, made_up_texts


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def expected(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        union = len(sets[a] | sets[b])
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * union:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_groups_equal_brute_force(spark, size, percent):
    docs = documents(spark, made_up_texts(90, seed=size))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jj.similar_document_groups(docs, size, percent).collect()}
    assert found == expected([(r.doc_id, r.text) for r in docs.collect()], size, percent)


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_linked_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 5, 6, 7, 8, 9, 11, 14, 20, 33, 60, 150, 700] * 30:
        union = rng.integers(1 << 63, size=size, dtype=np.uint64) * np.uint64(2)
        differing = rng.permutation(size)[: size * (100 - percent) // 100]
        side = rng.integers(2, size=len(differing))
        sets = [np.sort(np.delete(union, differing[side == s])) for s in (0, 1)]
        signed = [set(jj.signatures(np.zeros(len(x), dtype=np.int64), x, 1, percent)[1].tolist()) for x in sets if len(x)]
        assert len(signed) < 2 or signed[0] & signed[1]


def test_profiles_never_overstate_the_difference():
    rng = np.random.default_rng(5)
    for size, other, shared in [(1, 1, 0), (40, 50, 30), (900, 700, 650), (9000, 200, 10), (90_000, 90_000, 100)]:
        both = rng.integers(1 << 63, size=size + other - shared, dtype=np.uint64)
        sets = both[:size], both[size - shared :]
        one, two = (jj.profiles(np.zeros(len(x), dtype=np.int64), x, 1) for x in sets)
        assert jj.least_different(one, one)[0] == 0 and jj.least_different(one, two)[0] <= size + other - 2 * shared


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, made_up_texts())
    wanted = expected([(r.doc_id, r.text) for r in docs.collect()], 5, 80)
    kept = jj.one_per_group(docs.union(docs.where("text is not null and text like '%w1 %'")))
    assert kept.schema == docs.schema
    full = [r.doc_id for r in kept.collect() if wanted[r.doc_id][0]]
    assert sorted(full) == sorted({root for size, root in wanted.values() if size})
    assert {r.doc_id for r in kept.collect()} >= {i for i, (size, _) in wanted.items() if not size}


def test_empty_table(spark):
    docs = documents(spark, ["a b c"]).limit(0)
    assert jj.similar_document_groups(docs).count() == 0 and jj.one_per_group(docs).count() == 0
