"""Reports over the loaded log: counts, durations and activity per instance, day, user or session.

Each takes the log as a DataFrame (stored tables or a derived plan, with the
columns of `schema.LOG_COLUMNS`) and is one grouped aggregation, so Spark
aggregates partially before it shuffles and a hot key costs no more than its
partial counts. Duration sums are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtvault.functions.parsing import utc_date, utc_hour
from stmtvault.functions.text import statement_kind
from stmtvault.schema import TOTAL_DURATION_TYPE

ERROR_LEVELS = ("ERROR", "FATAL")


def _count() -> F.Column:
    return F.count(F.lit(1))


def _statements() -> F.Column:
    return F.count("duration")


def _errors() -> F.Column:
    return F.count_if(F.coalesce(F.col("loglevel").isin(*ERROR_LEVELS), F.lit(False)))


def _total_duration() -> F.Column:
    return F.sum(F.col("duration").cast(TOTAL_DURATION_TYPE)).cast(TOTAL_DURATION_TYPE)


def _distinct(col: str) -> F.Column:
    return F.countDistinct(col)


def error_summary(log: DataFrame) -> DataFrame:
    """Records that are not plain `LOG` lines, per instance, day, severity and status code."""
    errors = log.where(~F.coalesce(F.col("loglevel") == "LOG", F.lit(False)))
    return errors.groupBy("tenant", "instance_name", "log_sample_time", "loglevel", "sqlstate").agg(
        _count().alias("records"),
        _distinct("pid").alias("pids"),
        F.min("log_time").alias("first_at"),
        F.max("log_time").alias("last_at"),
    )


def session_summary(log: DataFrame) -> DataFrame:
    """Span, volume, errors, processes and statement time of each client session."""
    return (
        log.where(F.col("sessionid").isNotNull())
        .groupBy("tenant", "instance_name", "sessionid")
        .agg(
            F.min("log_time").alias("first_at"),
            F.max("log_time").alias("last_at"),
            _count().alias("records"),
            _statements().alias("statements"),
            _errors().alias("errors"),
            _distinct("pid").alias("pids"),
            _total_duration().alias("total_duration"),
        )
    )


def top_slow_statements(log: DataFrame, k: int = 10) -> DataFrame:
    """The `k` slowest statements of each instance and day; ties go to the smaller id.

    A top-k is a per-group limit, so the rank filter sits right after the
    window and Spark keeps only `k` rows per group in each task's sort.
    """
    w = Window.partitionBy("tenant", "instance_name", "log_sample_time").orderBy(
        F.col("duration").desc(), F.col("log_id").asc()
    )
    return (
        log.where(F.col("duration").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "tenant", "instance_name", "log_sample_time", F.col("rank").cast("int").alias("rank"),
            "log_id", "pid", "duration", "query_id", "query",
        )
    )


def fingerprint_stats(log: DataFrame) -> DataFrame:
    """Per tenant and statement fingerprint: calls and duration totals across instances and days."""
    known = log.where(F.col("query_id").isNotNull() & (F.col("query_id") != 0))
    total = _total_duration()
    calls = _statements()
    return known.groupBy("tenant", "query_id").agg(
        _count().alias("records"),
        calls.alias("calls"),
        total.alias("total_duration"),
        (total.cast("double") / F.nullif(calls, F.lit(0)).cast("double")).alias("avg_duration"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        _distinct("instance_name").alias("instances"),
        F.min_by("query", F.struct("instance_name", "log_sample_time", "log_id")).alias("sample_query"),
    )


def statement_type_mix(log: DataFrame) -> DataFrame:
    """Timed statements per instance and day by their leading keyword."""
    return (
        log.where(F.col("duration").isNotNull())
        .withColumn("kind", statement_kind(F.col("query")))
        .groupBy("tenant", "instance_name", "log_sample_time", "kind")
        .agg(_count().alias("statements"), _total_duration().alias("total_duration"), F.max("duration").alias("max_duration"))
    )


def user_activity(log: DataFrame) -> DataFrame:
    """Statements, errors and statement time per instance, day, role and database."""
    return log.groupBy("tenant", "instance_name", "log_sample_time", "user_name", "database_name").agg(
        _count().alias("records"),
        _statements().alias("statements"),
        _errors().alias("errors"),
        _total_duration().alias("total_duration"),
    )


def client_activity(log: DataFrame) -> DataFrame:
    """Per tenant and client host: sessions, instances reached, statements and time."""
    return (
        log.where(F.col("client").isNotNull())
        .groupBy("tenant", "client")
        .agg(
            _distinct("sessionid").alias("sessions"),
            _distinct("instance_name").alias("instances"),
            _statements().alias("statements"),
            _total_duration().alias("total_duration"),
            F.min("log_time").alias("first_at"),
            F.max("log_time").alias("last_at"),
        )
    )


def app_duration_rollup(log: DataFrame) -> DataFrame:
    """Statement time per tenant, rolled up over database, role and application.

    `level` counts the grouping columns in play; NULLs of a rolled-up column are
    told apart from real NULL values by `grouping()`.
    """
    timed = log.where(F.col("duration").isNotNull())
    rolled = timed.rollup("tenant", "database_name", "user_name", "appname").agg(
        _count().alias("statements"),
        _total_duration().alias("total_duration"),
        F.grouping("tenant").alias("_g0"),
        F.grouping("database_name").alias("_g1"),
        F.grouping("user_name").alias("_g2"),
        F.grouping("appname").alias("_g3"),
    )
    level = (F.lit(3) - F.col("_g1") - F.col("_g2") - F.col("_g3")).cast("int")
    return rolled.where(F.col("_g0") == 0).select(
        "tenant", level.alias("level"), "database_name", "user_name", "appname", "statements", "total_duration"
    )


def hourly_load_profile(log: DataFrame) -> DataFrame:
    """Workload per instance and UTC hour in which the records were written."""
    return (
        log.where(F.col("log_time").isNotNull())
        .withColumn("hour", utc_hour(F.col("log_time")))
        .groupBy("tenant", "instance_name", "hour")
        .agg(
            _count().alias("records"),
            _statements().alias("statements"),
            _total_duration().alias("total_duration"),
            F.max("duration").alias("max_duration"),
            _errors().alias("errors"),
        )
    )


def instance_daily_summary(log: DataFrame) -> DataFrame:
    """Daily overview per instance: files, records, statements, errors, processes, sessions and time."""
    return log.groupBy("tenant", "instance_name", "log_sample_time").agg(
        _distinct("log_timestamp").alias("files"),
        _count().alias("records"),
        _statements().alias("statements"),
        _errors().alias("errors"),
        _distinct("pid").alias("pids"),
        _distinct("sessionid").alias("sessions"),
        _total_duration().alias("total_duration"),
        F.max("duration").alias("max_duration"),
        F.min("log_time").alias("first_at"),
        F.max("log_time").alias("last_at"),
    )


def duration_histogram(log: DataFrame) -> DataFrame:
    """Statements per instance and day in power-of-two millisecond buckets.

    Bucket b holds 2^b <= duration < 2^(b+1). The exponent is taken from the
    double's logarithm and then corrected against exact powers of two, so
    values right at a boundary land in the right bucket.
    """
    timed = log.where(F.col("duration").isNotNull())
    d = F.col("duration").cast("double")
    guess = F.floor(F.log2(d)).cast("int")
    low = F.pow(F.lit(2.0), guess)
    high = F.pow(F.lit(2.0), guess + 1)
    bucket = (
        F.when(d <= 0, F.lit(None).cast("int"))
        .when(d < low, guess - 1)
        .when(d >= high, guess + 1)
        .otherwise(guess)
    )
    return (
        timed.withColumn("bucket", bucket)
        .groupBy("tenant", "instance_name", "log_sample_time", "bucket")
        .agg(_count().alias("statements"), _total_duration().alias("total_duration"))
    )


def out_of_order_records(log: DataFrame) -> DataFrame:
    """Records written after a later-stamped record of the same file, with how far back they go.

    The running maximum is a window per file partition; files are bounded by
    their ten-minute capture, so no window is larger than one file.
    """
    timed = log.where(F.col("log_time").isNotNull())
    w = Window.partitionBy("tenant", "instance_name", "log_sample_time", "log_timestamp").orderBy("log_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_max = F.max("log_time").over(w)
    lag = F.unix_micros(F.col("_prev_max")) - F.unix_micros(F.col("log_time"))
    return (
        timed.withColumn("_prev_max", prev_max)
        .where(F.col("_prev_max") > F.col("log_time"))
        .select("tenant", "instance_name", "log_sample_time", "log_id", "log_time", lag.alias("lag_us"))
    )


def cross_midnight_files(log: DataFrame) -> DataFrame:
    """Loaded files with records on a UTC calendar day other than the day they were filed under."""
    other = F.col("log_time").isNotNull() & (utc_date(F.col("log_time")) != F.col("log_sample_time"))
    other_day = F.when(other, utc_date(F.col("log_time")))
    return (
        log.groupBy("tenant", "instance_name", "log_sample_time", "log_timestamp")
        .agg(
            _count().alias("rows"),
            F.count(other_day).alias("other_day_rows"),
            F.min(other_day).alias("first_other_day"),
            F.max(other_day).alias("last_other_day"),
        )
        .where(F.col("other_day_rows") > 0)
    )


def cross_day_duplicate_copies(log: DataFrame) -> DataFrame:
    """Files stored under two or more day labels, because they were reloaded under another day."""
    per_day = log.groupBy("tenant", "instance_name", "log_timestamp", "log_sample_time").agg(_count().alias("_rows"))
    return (
        per_day.groupBy("tenant", "instance_name", "log_timestamp")
        .agg(F.sort_array(F.collect_list("log_sample_time")).alias("days"), F.sum("_rows").alias("rows"))
        .where(F.size("days") >= 2)
    )
