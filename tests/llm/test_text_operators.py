"""Tokenising, searching, scoring and sharding against plain Python or the reference libraries."""

import base64
import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from stmtvault.llm import byte_bpe, decontamination, licenses, quality, sharding, simhash, token_files, toxicity
from tests.llm.corpus import documents, made_up_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts for the splitting rules: contractions, white space of all kinds, marks and digits.
SPLITS = ["it's we'll 'tis x'', 's", "a  b \n\n c\x85d　e  ", "½²x١ é!_-- 'sé", "<|endoftext|> don't", "ab" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, made_up_texts() + SPLITS).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_library_and_decodes(docs, texts):
    import tiktoken

    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    wanted = {i: library.encode_ordinary(t) for i, t in texts.items()}
    for r in byte_bpe.round_trip_digests(docs, path).collect():
        ids = wanted[r.doc_id]
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    back = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, path), path).collect()
    assert all(bytes(r.decoded).decode() == texts[r.doc_id] and r.token_ids == wanted[r.doc_id] for r in back)


def test_token_files_equal_library(spark, docs, texts, tmp_dir):
    import numpy as np
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    token_files.write_token_files(docs, path, f"{tmp_dir}/ids", end_id=2)
    found, start = {r.doc_id: r for r in token_files.token_file_index(spark, f"{tmp_dir}/ids").collect()}, 0
    for i in sorted(texts):
        ids = [*library.encode(texts[i], add_special_tokens=False).ids, 2]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)


def test_benchmark_windows_equal_brute_force(spark, docs, texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    longest = sorted(texts.values(), key=len)[-20:]
    items = {f"i{n}": " ".join(split(t)[n : n + 3 * n + 1]) for n, t in enumerate(longest)} | {"none": None, "blank": " - ", "one": "one"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for r in decontamination.contamination_report(docs, benchmark).collect():
        words, hit, ids = split(texts[r.doc_id]), set(), set()
        for name, item in items.items():
            own = split(item)
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if windows and tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids.add(name)
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert tuple(r)[1:] == (len(words), len(hit), len(ids), digest, bool(hit))
    clean = decontamination.without_contaminated(docs, benchmark)
    assert clean.schema == docs.schema and 0 < clean.count() < docs.count()


def test_shards_are_even_and_gapless(docs):
    dealt = sharding.assign_shards(docs.select("doc_id"), "doc_id", 7).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    sizes = [len(r.slots) for r in dealt]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1 and all(r.slots == list(range(len(r.slots))) for r in dealt)
    assert sharding.assign_shards(docs.select("doc_id").limit(0), "doc_id", 7).count() == 0


def test_near_fingerprints_equal_brute_force(spark):
    base = [0x0123456789ABCDEF, -1, 0, 1 << 62]
    values = sorted({b ^ (1 << i) ^ (1 << j) for b in base for i, j in [(0, 0), (3, 17), (5, 40), (40, 61), (9, 10)]})
    found = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values * 2], "fingerprint long"), 3)
    distance = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert sorted(map(tuple, found.collect())) == [(a, b, distance(a, b)) for a in values for b in values if a < b and distance(a, b) <= 3]


def test_licences_with_changed_words_are_found(spark):
    grant = licenses.TEMPLATES["MIT grant"]
    texts = ["some words first. " + grant.replace("charge", "cost").upper() + " and more", "free of charge to any person", None, licenses.TEMPLATES["MIT notice"]]
    found = {r.doc_id: r for r in licenses.find_licences(documents(spark, texts)).collect()}
    assert set(found) == {0, 111} and found[0].license == "MIT grant" and 0.9 < found[0].coverage < 1
    assert (found[0].first_word, found[111].coverage) == (3, 1.0)


def test_many_headers_are_reported_once_each(spark):
    texts = [(licenses.TEMPLATES["Apache-2.0 header"] + " some code. ") * 60]
    found = licenses.find_licences(documents(spark, texts)).collect()
    assert [r.license for r in found] == ["Apache-2.0 header"] * 60


def test_changed_and_repeated_short_notices_are_found(spark):
    notice = "Released under the MIT License. "
    texts = [notice.replace("under", "by"), notice.replace("MIT", "same"), notice * 3, notice.replace("License", "terms") + notice]
    found = licenses.find_licences(documents(spark, texts)).groupBy("doc_id").agg(F.sort_array(F.collect_list("first_word")).alias("at"))
    assert {r.doc_id: r.at for r in found.collect()} == {0: [0], 37: [0], 74: [0, 5, 10], 111: [0, 5]}


def test_every_licence_is_told_from_its_relatives(spark):
    names = list(licenses.TEMPLATES)
    found = licenses.find_licences(documents(spark, [f"Some words. {t} More words." for t in licenses.TEMPLATES.values()])).collect()
    assert {r.doc_id: (r.license, r.coverage) for r in found} == {i * 37 % 1009: (name, 1.0) for i, name in enumerate(names)} and len(found) == len(names)
    assert "All rights reserved" in names


@pytest.mark.parametrize(("score", "label"), [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_scores_without_labels(spark, docs, score, label):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert score(docs, labels).where("score between 0 and 1").count() == docs.count()


def test_held_out_quality(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.score_quality(docs, labels).join(labels, "doc_id").where("held_out")
    assert rows.where("predicted = quality").count() > 0.95 * rows.count()


def test_common_insults_are_learnt_from_few_toxic_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.score_toxicity(docs, labels).join(docs, "doc_id").join(labels, "doc_id").where("held_out")
    insulting = rows.where("toxic = 1 and lower(text) rlike '\\\\b(trash|clown|idiot|scum)\\\\b'")
    assert insulting.count() > 0 and insulting.where("predicted = 0").count() == 0
    assert rows.where("toxic = 0 and predicted = 1").count() == 0


def test_suspicious_words_add_up(spark):
    # Made-up texts: one word of a kind is harmless, four of them are toxic.
    rng = random.Random(5)
    word = lambda first: first + "".join(rng.choices("aeioulmnrst", k=4))
    rows = []
    for i in range(600):
        toxic = int(i % 6 == 0)
        kind = [word("zorbaqx") for _ in range(4 if toxic else i % 6 == 1)]
        rows.append((i, " ".join(kind + [word(rng.choice(["gar", "win", "tab"])) for _ in range(30)]), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs.drop("toxic"), docs.drop("text")).join(docs, "doc_id").where("held_out")
    assert scored.where("predicted = toxic").count() > 0.95 * scored.count()
    assert scored.where("toxic = 1 and predicted = 1").count() > 0.9 * scored.where("toxic = 1").count()


def test_a_quoted_or_short_insult_is_still_learnt(spark):
    # Made-up texts and insults; one clean document quotes both.
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choice(["gar", "win", "tab"]) + "".join(rng.choices("aeioulmnrst", k=4)) for _ in range(20))
    rows = [(i, plain() + (["", " zyq", " vorkblax"][i % 3] if i % 2 else ""), int(i % 2 and i % 3 > 0)) for i in range(600)]
    quoting = next(i for i in range(0, 600, 2) if zlib.crc32(str(i).encode()) % 5)
    rows[quoting] = (quoting, plain() + " zyq vorkblax", 0)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs.drop("toxic"), docs.drop("text")).join(docs, "doc_id").where("held_out")
    assert scored.where("toxic = 1").count() > 0 and scored.where("predicted != toxic").count() == 0


def test_gapped_insults_are_recognised():
    # Made-up training words.
    import pyarrow as pa

    clean = [(w.encode(), 50) for w in "table window garden letter number winter summer people yellow simple".split()]
    judge = toxicity.Judge(toxicity.ToxicWords(*toxicity.fit_words([(b"numskull", 60), (b"blockhead", 60)], clean)))
    bad, gapped, good, empty = judge.worst(pa.array(["you numskull", "you num.sku.ll", "the yellow garden", None]))
    assert bad > gapped > good and empty <= good
