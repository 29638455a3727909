import hashlib
from collections import Counter

import pytest

from stmtvault.llm import repeated_passages as rp
from tests.llm.corpus import ODD, documents, made_up_texts


def expected(rows, window):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[s : s + window]) for _, w in words for s in range(len(w) - window + 1))
    result = {}
    for i, w in words:
        lost = set()
        for s in range(len(w) - window + 1):
            if seen[tuple(w[s : s + window])] > 1:
                lost.update(range(s, s + window))
        kept = b" ".join(x for k, x in enumerate(w) if k not in lost)
        result[i] = (len(w), len(lost), hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("window", [5, 20, 35])
def test_report_equals_brute_force(spark, window):
    docs = documents(spark, made_up_texts())
    found = {r.doc_id: tuple(r)[1:] for r in rp.repeated_passage_report(docs, window).collect()}
    assert found == expected([(r.doc_id, r.text) for r in docs.collect()], window)


def test_anchor_cover_holds_every_distance():
    for period, cover in rp.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_cleaned_documents_keep_rows_and_columns(spark):
    docs = documents(spark, made_up_texts())
    cleaned = rp.remove_repeated_passages(docs)
    assert cleaned.schema == docs.schema
    before, after = {r.doc_id: r for r in docs.collect()}, {r.doc_id: r for r in cleaned.collect()}
    wanted = expected([(i, r.text) for i, r in before.items()], rp.DEFAULT_WINDOW)
    for i, row in after.items():
        assert hashlib.sha256(b" ".join((row.text or "").encode().split())).hexdigest() == wanted[i][2]
        assert wanted[i][1] or row == before[i]


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, [" ".join(f"word{i}" for i in range(50)), *ODD[:3]])
    twice = rp.repeated_passage_report(docs.union(docs)).where("n_words > 0").collect()
    assert [(r.n_words, r.n_removed) for r in twice] == [(50, 50)] * 2
    assert rp.repeated_passage_report(docs.limit(0)).count() == 0
