"""Every operator that returns the caller's rows keeps all their columns, whatever these are called."""

import os

import pytest
from pyspark.sql import functions as F

from stmtvault.llm import byte_bpe, decontamination, jaccard_join, quality, repeated_passages, sharding

NAMES = (
    "_id _key _owner _kept _items _hits _n_words token_ids decoded shard slot row key node group hub root a b owner anchors text_key label features "
    "part score count copied first size profile _place _cell _arc _at _from _to _slot _before _points n_removed windows"
).split()


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: a pair of near copies, a passage in two documents, text of a benchmark, a repeated row, and none."""
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:100]), " ".join(words[:99]), " ".join(words[100:160] + words[200:260]), " ".join(words[100:160] + words[300:360]), "", None]
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    return rows.select("doc_id", *[F.concat(F.lit(name), "doc_id").alias(name) for name in NAMES], "text")


def kept(found, replaced=()):
    """The ids of the rows, whose other columns must be unchanged."""
    assert set(NAMES) <= set(found.columns)
    rows = found.collect()
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in NAMES if name not in replaced)
    return sorted(r.doc_id for r in rows)


def test_columns_stay(spark, docs):
    benchmark = docs.where("doc_id = 2").select(F.lit("q1").alias("item_id"), F.substring("text", 300, 200).alias("text"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    assert kept(jaccard_join.one_per_group(docs)) == [0, 2, 3, 4, 5]
    cut = repeated_passages.remove_repeated_passages(docs)
    assert kept(cut) == [0, 0, 1, 2, 3, 4, 5] and cut.columns == docs.columns
    assert cut.where("doc_id = 2").first().text == " ".join(f"w{i}" for i in range(200, 260))
    clean = decontamination.without_contaminated(docs, benchmark)
    assert kept(clean) == [0, 0, 1, 3, 4, 5] and clean.columns == docs.columns
    assert set(kept(quality.keep_good_texts(docs, labels))) <= set(range(6))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = byte_bpe.encode_texts(docs, ranks)
    assert kept(byte_bpe.decode_texts(ids, ranks), ["token_ids", "decoded"]) == [0, 0, 1, 2, 3, 4, 5]
    assert kept(sharding.assign_shards(docs, "doc_id", 3), ["shard", "slot"]) == [0, 0, 1, 2, 3, 4, 5]
