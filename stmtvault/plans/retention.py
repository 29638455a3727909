"""Which stored rows an instance log no longer needs: outdated copies of reloaded files, and days moved to the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtvault.plans.loading import REQUEST_ORDER, winning_loads
from stmtvault.schema import FILE_KEY, LOG_COLUMNS, TARGET_KEY


def outdated_copies(attempts: DataFrame, stored: DataFrame) -> DataFrame:
    """Partitions whose file was later loaded again under another day, with that day.

    `stored` has the row count `rows` of each partition that holds any. Two files that
    merely have the same epoch in their names are not copies of each other.
    """
    held = winning_loads(attempts).join(stored, TARGET_KEY)
    newest = Window.partitionBy(*FILE_KEY).orderBy(*[F.col(c).desc() for c in REQUEST_ORDER])
    ranked = held.withColumn("_rank", F.row_number().over(newest)).withColumn("kept_day", F.first("log_sample_time").over(newest))
    return ranked.where("_rank > 1").select(
        *FILE_KEY, "log_timestamp", F.col("log_sample_time").alias("removed_day"), "kept_day", F.col("rows").alias("rows_removed")
    )


def partition_digests(log: DataFrame) -> DataFrame:
    """Rows, first and last id, and a digest of all values of each partition; equal for equal partitions."""
    # A null adds nothing to a hash, so the places of the nulls are hashed as well.
    nulls = F.array(*[F.col(c).isNull() for c in LOG_COLUMNS])
    return log.groupBy(*TARGET_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("log_id").alias("first_log_id"),
        F.max("log_id").alias("last_log_id"),
        F.bit_xor(F.xxhash64(*LOG_COLUMNS, nulls)).alias("digest"),
    )


def complete_days(moving: DataFrame, archived: DataFrame) -> DataFrame:
    """The partitions of days of which every partition has an equal one in the archive."""
    day = TARGET_KEY[:3]
    missing = moving.join(archived, moving.columns, "left_anti").select(*day).distinct()
    return moving.join(missing, day, "left_anti")


def archived_days(partitions: DataFrame) -> DataFrame:
    """Files, rows and range of ids of each day."""
    return partitions.groupBy(*TARGET_KEY[:3]).agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.min("first_log_id").alias("first_log_id"), F.max("last_log_id").alias("last_log_id")
    )
