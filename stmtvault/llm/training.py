"""Choosing which labelled documents a classifier learns from, and which test it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in FOLDS, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict[int, float]]:
    """(text, label) of at most `per_class` documents of each class, none held out, and how many documents each stands for.

    Which documents are taken depends on a hash of their ids alone.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("label") == c).orderBy(order, "doc_id").limit(per_class) for c in (0, 1)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # At most 2 * per_class rows of two numbers each.
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "label")
    return sample, {c: counts.get(c, 0) / max(min(counts.get(c, 0), per_class), 1) for c in (0, 1)}
