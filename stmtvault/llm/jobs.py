"""Runnable jobs: each reads `documents` (and `labels` or `benchmark`) from a folder and returns one result.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names,
unless a job is given their path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtvault.llm import (
    byte_bpe,
    centroids,
    decontamination,
    importance,
    jaccard_join,
    licenses,
    packing,
    quality,
    repeated_passages,
    sharding,
    token_files,
    toxicity,
)
from stmtvault.session import scratch_path
from stmtvault.sources.tables import read_input

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 16


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, to honour or exclude their licences."""
    return licenses.find_licences(read_input(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return byte_bpe.round_trip_digests(read_input(spark, folder, "documents"), ranks_path or tokenizer_file(RANKS_FILE))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_join.similar_document_groups(read_input(spark, folder, "documents"), words_each=4, percent=85)


def token_file_export(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the corpus as token-id files in the shared folder, and index them from what was written."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_input(spark, folder, "documents"), tokenizer_path or tokenizer_file(TOKENIZER_FILE), path, END_ID)
    return token_files.token_file_index(spark, path)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labelled ones."""
    return quality.score_quality(read_input(spark, folder, "documents"), read_input(spark, folder, "labels"))


def repeated_passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 35 words and more that occur elsewhere too."""
    return repeated_passages.repeated_passage_report(read_input(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    return toxicity.score_toxicity(read_input(spark, folder, "documents"), read_input(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold text of benchmark items, and how much."""
    return decontamination.contamination_report(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shards whose numbers of rows differ by at most one."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_input(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents with 20 words and more, preferring those that read like the benchmark."""
    docs, target = read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark")
    drawn = importance.draw_weighted(importance.target_weights(docs, target), percent=10, least_words=20, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings around 40 centroids, to sample or weight a corpus by topic."""
    vectors = centroids.integer_vectors(read_input(spark, folder, "embeddings"), size=64, scale=256)
    return centroids.cluster_report(vectors, clusters=40, rounds=5, seed=2)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Cut and combine the token ids of all documents into training sequences of 1,024."""
    return packing.packing_report(read_input(spark, folder, "documents"), tokenizer_path or tokenizer_file(TOKENIZER_FILE), end_id=0)
