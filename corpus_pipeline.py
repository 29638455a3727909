"""From raw documents to token ids, in stages that each read what the one before has kept.

Texts of poor quality go first, as the cheapest step; then near copies, passages that repeat
across documents, and documents that hold benchmark text. What is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stmtvault.llm.byte_bpe import encode_texts
from stmtvault.llm.decontamination import without_contaminated
from stmtvault.llm.jaccard_join import one_per_group
from stmtvault.llm.jobs import RANKS_FILE, tokenizer_file
from stmtvault.llm.quality import keep_good_texts
from stmtvault.llm.repeated_passages import remove_repeated_passages
from stmtvault.llm.scratch import saved
from stmtvault.sources.tables import read_input


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_texts(docs, read_input(spark, folder, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return one_per_group(docs, words_each=5, percent=80)


def unrepeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that occur more than once."""
    return remove_repeated_passages(docs)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without text of benchmark items."""
    return without_contaminated(docs, read_input(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the ids of their whole text."""
    return encode_texts(docs, tokenizer_file(RANKS_FILE))


STAGES = [
    ("quality", good_texts),
    ("near copies", distinct_texts),
    ("repeated passages", unrepeated_text),
    ("benchmark text", unseen_by_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
