"""Which statements slow each other down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtvault.operators.intervals import INSTANCE, bounded, covering_buckets, looked_up, range_columns, with_reach
from stmtvault.operators.sequences import first_copies
from stmtvault.schema import TOTAL_DURATION_TYPE
from stmtvault.session import shared_dir

# Most statements take milliseconds, so narrow buckets keep the candidates few.
BUCKET_US = 1_000_000
STATEMENT = [*INSTANCE, "query_id"]


def statement_interference(log: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """Per pair of statements of an instance: how long calls of `query_id` take that start while `other_query_id` runs, and all others.

    The calls of one statement are first cut so that no two of them cover the same moment. A call that
    starts while hundreds of equal ones run then meets one row, not hundreds, and is counted once.
    """
    shared_dir(log.sparkSession)
    calls = bounded(range_columns(first_copies(log), ["query_id", "duration"])).where("query_id <> 0").drop("log_sample_time", "pid")
    # What is kept of a call is small, and each of the two tables is read several times.
    calls = with_reach(calls.checkpoint(), STATEMENT, ["log_id"]).checkpoint()

    uncovered = calls.where("_reach is null or _reach < _hi").select(
        *INSTANCE, F.col("query_id").alias("other_query_id"), F.greatest("_lo", "_reach").alias("_start"), F.col("_hi").alias("_end")
    )
    covering = covering_buckets(uncovered, "_start", "_end", bucket_us)
    starting = looked_up(calls.select(*STATEMENT, "_lo", "duration"), "_lo", covering, bucket_us)
    beside_others = starting.join(covering, [*INSTANCE, "_level", "_bucket"]).where(
        "query_id <> other_query_id and _start <= _lo and _lo < _end"
    )
    # A call covers its own start, so calls of the same statement need another one there: an earlier one that still runs, or one that starts with it.
    next_start = F.lead("_lo").over(Window.partitionBy(*STATEMENT, "_chunk").orderBy("_lo", "_hi", "log_id"))
    beside_own = calls.withColumn("_next", next_start).where("_reach > _lo or _next = _lo").withColumn("other_query_id", F.col("query_id"))

    columns = [*STATEMENT, "other_query_id", "duration"]
    total = F.sum(F.col("duration").cast(TOTAL_DURATION_TYPE))
    beside = beside_others.select(*columns).union(beside_own.select(*columns)).groupBy(*STATEMENT, "other_query_id").agg(
        F.count(F.lit(1)).alias("calls_with"), total.alias("_with")
    )
    every = calls.groupBy(*STATEMENT).agg(F.count(F.lit(1)).alias("_calls"), total.alias("_total"))
    without = F.col("_calls") - F.col("calls_with")
    average = lambda duration, n: F.when(n > 0, duration.cast("double") / n)
    return beside.join(every, STATEMENT).select(
        *STATEMENT, "other_query_id", "calls_with", average(F.col("_with"), F.col("calls_with")).alias("avg_with"),
        without.alias("calls_without"), average(F.col("_total") - F.col("_with"), without).alias("avg_without"),
    ).withColumn("slowdown", F.col("avg_with") / F.col("avg_without"))
