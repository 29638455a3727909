"""Searches over the loaded log: trace one process or session, statistics by statement prefix.

The prefix search matches the stored lower-cased key (`query_prefix`) with
SQL LIKE semantics. When the log is read from stored tables, the day and
instance filters prune partitions and the literal head of the pattern is also
given as a `startswith` predicate, which Parquet can push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtvault.functions.text import fold_case_of, literal_head, query_prefix
from stmtvault.schema import AVG_DURATION_TYPE, TRACE_COLUMNS


def _prefix_key(log: DataFrame):
    return F.col("query_prefix") if "query_prefix" in log.columns else query_prefix(F.col("query"))


def prefix_matches(log: DataFrame, text: str | None) -> DataFrame:
    """Rows whose statement starts with `text`, ignoring case, with `%` and `_` live."""
    if text is None:
        return log.where(F.lit(False))
    key = _prefix_key(log)
    cond = key.like(_pattern(text))
    head = literal_head(text)
    if head:
        cond = key.startswith(head) & cond
    return log.where(cond)


def _pattern(text: str) -> str:
    """The LIKE pattern for a search text, built the same way as `like_pattern` but in Python."""
    out = []
    chars = iter(fold_case_of(text) + "%")
    for ch in chars:
        if ch == "\\":
            nxt = next(chars, None)
            if nxt is None:
                out.append("\\\\")
            elif nxt in "%_\\":
                out.append("\\" + nxt)
            else:
                out.append(nxt)
        else:
            out.append(ch)
    return "".join(out)


def query_prefix_filter(log: DataFrame, tenant: str, instance: str, text: str | None, day) -> DataFrame:
    """One day's statements of one instance that start with `text`."""
    rows = log.where(
        (F.col("tenant") == tenant) & (F.col("instance_name") == instance) & (F.col("log_sample_time") == F.lit(day))
    )
    return prefix_matches(rows, text).select("log_id", "pid", "query")


def _duration_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sql_count"),
        F.avg("duration").cast(AVG_DURATION_TYPE).alias("avg_duration"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    )


def query_pid_stats(log: DataFrame, tenant: str, instance: str, text: str | None, day) -> DataFrame:
    """Per process: how many of one day's statements start with `text`, and how long they took.

    Busiest process first, then by pid with NULL last.
    """
    rows = log.where(
        (F.col("tenant") == tenant) & (F.col("instance_name") == instance) & (F.col("log_sample_time") == F.lit(day))
    )
    stats = _duration_stats(prefix_matches(rows, text), ["pid"])
    return stats.orderBy(F.col("sql_count").desc(), F.col("pid").asc_nulls_last())


def query_prefix_daily_stats(log: DataFrame, tenant: str, text: str | None) -> DataFrame:
    """Prefix statistics across every instance and day of one tenant, per instance, day and process."""
    rows = prefix_matches(log.where(F.col("tenant") == tenant), text)
    return _duration_stats(rows, ["instance_name", "log_sample_time", "pid"])


def pid_trace(log: DataFrame, tenant: str, instance: str, pid: int, day) -> DataFrame:
    """Every record one process wrote on one day, in write (log_id) order."""
    rows = log.where(
        (F.col("tenant") == tenant)
        & (F.col("instance_name") == instance)
        & (F.col("pid") == F.lit(pid))
        & (F.col("log_sample_time") == F.lit(day))
    )
    return rows.select(*TRACE_COLUMNS).orderBy("log_id")


def session_trace(log: DataFrame, tenant: str, instance: str, sessionid: str) -> DataFrame:
    """Every record of one client session, across days, in write order."""
    rows = log.where(
        (F.col("tenant") == tenant) & (F.col("instance_name") == instance) & (F.col("sessionid") == F.lit(sessionid))
    )
    return rows.select("log_id", "log_sample_time", "log_time", "pid", "loglevel", "duration", "query").orderBy(
        "log_id", "log_sample_time"
    )
