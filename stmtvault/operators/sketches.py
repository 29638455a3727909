"""Approximate summaries: percentiles, distinct counts and heavy hitters.

All are mergeable sketches that Spark aggregates partially on each task and
combines after the shuffle, so their memory does not grow with a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtvault.schema import DURATION_TYPE

# Relative error of the quantile sketch: its rank error is 1/accuracy of the group.
PERCENTILE_ACCURACY = 10_000
# Base-2 logarithm of the distinct-count sketch's size; its error stays far below 5 % for small groups too.
DISTINCT_SKETCH_SIZE = 14


def duration_percentiles(log: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 95th and 99th percentile duration per instance and fingerprint.

    Each value is a duration of the group whose rank is within 1/accuracy of
    the group's size from the exact rank.
    """
    timed = log.where(F.col("duration").isNotNull() & F.col("query_id").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy)
    return (
        timed.groupBy("tenant", "instance_name", "query_id")
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
        .select(
            "tenant", "instance_name", "query_id", "calls",
            *[F.col("_q")[i].cast(DURATION_TYPE).alias(name) for i, name in enumerate(["p50", "p95", "p99"])],
        )
    )


def distinct_sessions_approx(log: DataFrame, size: int = DISTINCT_SKETCH_SIZE) -> DataFrame:
    """Estimated distinct sessions and processes per instance and day (HyperLogLog sketches)."""
    return log.groupBy("tenant", "instance_name", "log_sample_time").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("sessionid", size)), F.lit(0)).cast("double").alias("sessions_est"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("pid", size)), F.lit(0)).cast("double").alias("pids_est"),
    )


def heavy_hitter_fingerprints(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Fingerprints that make up more than `share` of all records, with their counts.

    Counting per fingerprint is a grouped count that Spark combines on each
    task before the shuffle, so even a fingerprint holding a third of all
    records costs one partial count per task; the number of groups is the
    number of distinct fingerprints, not of records. The counts are therefore
    exact, which is within any error bound. The total is one scalar.
    """
    total = log.count()
    counts = log.where(F.col("query_id").isNotNull()).groupBy("query_id").agg(F.count(F.lit(1)).alias("count_est"))
    return counts.where(F.col("count_est") > F.lit(share * total)).select(
        "query_id", "count_est", (F.col("count_est") / F.lit(float(total) if total else None)).alias("share_est")
    )
