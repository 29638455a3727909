"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius, in built-in functions only.

Every word votes on each bit of the fingerprint with its weight, for or against, as its own hash
has the bit set or not. Long words are rarer and say more about a text, so a word weighs the
square of its length, up to a limit. Two votes share one 64-bit sum, in halves of 32 bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
LONGEST = 8
LANES = (1 << 32) | 1


def fingerprints(texts: DataFrame, keep: str | None = None) -> DataFrame:
    """(doc_id, part, fingerprint) for rows (doc_id, part, text); repeated rows count once.

    `part` tells several texts of a document apart. A text without words, or null, has the
    fingerprint 0. Votes are exact up to 2^25 words in a text. `keep` names one more column to
    return, which must depend on the text alone.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = ["doc_id", "part", "_text", *([keep] if keep else [])]
    words = texts.withColumn("_text", F.xxhash64(text)).select(*key, F.explode(F.split(text, r"\s+")).alias("_word"))
    size = F.least(F.octet_length("_word"), F.lit(LONGEST)).cast("long")
    words = words.select(*key, (size * size).alias("_weight"), F.xxhash64("_word").alias("_hash"))
    votes = [
        F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(LANES)) * F.col("_weight")).alias(f"_v{i}") for i in range(BITS // 2)
    ]
    summed = words.groupBy(*key).agg(F.sum("_weight").alias("_all"), *votes)
    bits = F.lit(0).cast("long")
    for i in range(BITS // 2):
        low, high = F.col(f"_v{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"_v{i}", 32)
        bits = bits.bitwiseOR(F.when(2 * low > F.col("_all"), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
        top = (1 << (i + 32)) - (1 << 64 if i == 31 else 0)
        bits = bits.bitwiseOR(F.when(2 * high > F.col("_all"), F.lit(top)).otherwise(F.lit(0)).cast("long"))
    return summed.select("doc_id", "part", *([keep] if keep else []), bits.alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / F.lit(float(BITS))


def near_fingerprints(rows: DataFrame, radius: int = 3) -> DataFrame:
    """(a, b, distance) for all different fingerprints a < b that differ in at most `radius` bits.

    The bits are cut into twice as many blocks as the radius. Fingerprints that near agree on
    half of the blocks at least, whichever those are; there is a table for each choice, keyed by
    the bits of the chosen blocks. Rows that share a fingerprint are compared once.
    """
    blocks = 2 * max(radius, 1)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in kept) for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("a").bitwiseAND(F.lit(m).cast("long")).alias("key")) for i, m in enumerate(signed)])
    distinct = rows.select(F.col("fingerprint").alias("a")).distinct()
    keyed = distinct.select("a", F.inline(tables))
    other = keyed.select("table", "key", F.col("a").alias("b"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return keyed.join(other, ["table", "key"]).where((F.col("a") < F.col("b")) & (distance <= radius)).select("a", "b", distance.alias("distance")).distinct()
