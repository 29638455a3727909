"""The load: assess every request, then derive the instance logs and the ledger.

Requests apply one at a time in (requested_at, request_id) order, but each is
assessed alone, so the whole sequence reduces to set operations:

* a request's error depends only on its file, its names and the days open at
  its time;
* a target partition (tenant, instance, day, epoch) ends up holding the records
  of the last successful request for it;
* the ledger keeps, per file, the first request's day and epoch, the last
  request's time and error, and the last success's count.

So a batch of any size is one Spark job, whose shuffles are by file and by
target, instead of one job per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtvault.functions.parsing import day_label, epoch_date, file_epoch
from stmtvault.operators.records import DEFAULT_CHUNK_BYTES, exec_range, file_summaries, numbered_records, unnumbered_records
from stmtvault.plans.provisioning import open_days
from stmtvault.session import scratch_path
from stmtvault.schema import (
    BAD_FILE_NAME,
    FILE_KEY,
    FILE_NOT_FOUND,
    LOG_COLUMNS,
    NO_DAY_PARTITION,
    TARGET_KEY,
)
from stmtvault.sources.tables import LogInputs

REQUEST_ORDER = ["requested_at", "request_id"]


def request_keys(requests: DataFrame) -> DataFrame:
    """Each request's file epoch (from the name's last ten characters) and day label (from the caller)."""
    return requests.select(
        "request_id",
        file_epoch(F.col("logfile_name")).alias("log_timestamp"),
        day_label(F.col("partition_name")).alias("log_sample_time"),
    )


def assess_requests(
    requests: DataFrame, files: DataFrame, days: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Every request with its error code and the number of records it would write.

    The first applicable error wins: BAD_FILE_NAME, FILE_NOT_FOUND,
    NO_DAY_PARTITION, then the error of the file's first bad record. A file with
    no records is accepted and writes 0 rows. All inputs but the requests are
    per-file or per-day tables, so these joins are small.
    """
    req = requests.select(
        "request_id",
        *FILE_KEY,
        "partition_name",
        "requested_at",
        F.lower("tenant").alias("_tenant"),
        F.lower("instance_name").alias("_instance"),
        file_epoch(F.col("logfile_name")).alias("log_timestamp"),
        day_label(F.col("partition_name")).alias("log_sample_time"),
    )
    listed = files.select(*FILE_KEY).distinct().withColumn("_listed", F.lit(True))
    opened = days.select(
        F.col("tenant").alias("_tenant"),
        F.col("instance_name").alias("_instance"),
        F.col("day").alias("log_sample_time"),
        "opened_at",
    )
    day_ok = (
        req.select("request_id", "_tenant", "_instance", "log_sample_time", "requested_at")
        .join(opened, ["_tenant", "_instance", "log_sample_time"])
        .where(F.col("opened_at") <= F.col("requested_at"))
        .select("request_id")
        .withColumn("_day_open", F.lit(True))
    )
    assessed = (
        req.join(listed, FILE_KEY, "left")
        .join(day_ok, "request_id", "left")
        .join(summaries, FILE_KEY, "left")
    )
    error = (
        F.when(F.col("log_timestamp").isNull(), F.lit(BAD_FILE_NAME))
        .when(F.col("_listed").isNull(), F.lit(FILE_NOT_FOUND))
        .when(F.col("_day_open").isNull(), F.lit(NO_DAY_PARTITION))
        .otherwise(F.col("first_error"))
    )
    return assessed.select(
        "request_id",
        F.col("_tenant").alias("tenant"),
        F.col("_instance").alias("instance_name"),
        "logfile_name",
        F.col("tenant").alias("_source_tenant"),
        F.col("instance_name").alias("_source_instance"),
        "partition_name",
        "log_timestamp",
        "log_sample_time",
        "requested_at",
        error.alias("error"),
        F.when(error.isNull(), F.coalesce(F.col("records"), F.lit(0)).cast("long")).alias("accepted_rows"),
        "chunks",
        "copied",
    )


def winning_loads(assessed: DataFrame) -> DataFrame:
    """Per target partition, the last successful request: its file is what the partition holds."""
    last_first = Window.partitionBy(*TARGET_KEY).orderBy(*[F.col(c).desc() for c in REQUEST_ORDER])
    return (
        assessed.where(F.col("error").isNull())
        .withColumn("_rank", F.row_number().over(last_first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def log_rows(records: DataFrame, winners: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES, numbered: bool = True) -> DataFrame:
    """The instance-log rows of the winning files, in the layout of the stored log.

    Without `numbered` there is no `log_id`, which saves shuffling and sorting the records.
    """
    chosen = winners.select(
        F.col("_source_tenant").alias("tenant"),
        F.col("_source_instance").alias("instance_name"),
        "logfile_name",
        F.col("tenant").alias("_tenant"),
        F.col("instance_name").alias("_instance"),
        F.col("log_sample_time").alias("_day"),
        "chunks",
        "copied",
    )
    rows = numbered_records(records, chosen, ["_day"], chunk_bytes) if numbered else unnumbered_records(records, chosen, ["_day"])
    return rows.select(
        F.col("_tenant").alias("tenant"),
        F.col("_instance").alias("instance_name"),
        *(["log_id"] if numbered else []),
        "log_time",
        exec_range().alias("exec_range"),
        "user_name", "database_name", "pid", "client", "sessionid", "loglevel", "sqlstate",
        "duration", "query", "parameters", "appname", "backend_type", "query_id",
        F.col("_day").alias("log_sample_time"),
        "log_timestamp",
    ).select(*[c for c in LOG_COLUMNS if numbered or c != "log_id"])


def load_ledger(assessed: DataFrame) -> DataFrame:
    """Latest state per (tenant, instance, file) after all attempts, as the load ledger holds it."""
    order = F.struct(*REQUEST_ORDER)
    success_order = F.when(F.col("error").isNull(), order)
    return assessed.groupBy(*FILE_KEY).agg(
        F.min_by("log_timestamp", order).alias("log_timestamp"),
        F.min_by("log_sample_time", order).alias("log_sample_time"),
        F.max("requested_at").alias("log_load_time"),
        F.max_by("error", order).alias("errors"),
        F.max_by("accepted_rows", success_order).alias("load_count"),
    )


def reloads(assessed: DataFrame) -> DataFrame:
    """Requests whose target already held rows from an earlier success, with rows before and after."""
    order = Window.partitionBy(*TARGET_KEY).orderBy(*REQUEST_ORDER)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    with_before = assessed.where(F.col("log_timestamp").isNotNull() & F.col("log_sample_time").isNotNull()).withColumn(
        "rows_before", F.last(F.when(F.col("error").isNull(), F.col("accepted_rows")), ignorenulls=True).over(earlier)
    )
    return with_before.where(F.col("rows_before") > 0).select(
        "request_id",
        F.col("error").alias("errors"),
        "rows_before",
        F.when(F.col("error").isNull(), F.col("accepted_rows")).otherwise(F.col("rows_before")).alias("rows_after"),
    )


class LoadPlan:
    """The derived state of a load over one set of inputs.

    Holds the shared intermediate DataFrames so that every report over the
    same inputs reuses one definition of the typed records and the assessed
    requests; Spark still plans each report as a whole.
    """

    def __init__(self, inputs: LogInputs, chunk_bytes: int = DEFAULT_CHUNK_BYTES):
        self.inputs = inputs
        self.chunk_bytes = chunk_bytes
        self.summaries = file_summaries(inputs.records, chunk_bytes)
        self.days = open_days(inputs.day_requests, inputs.registrations)
        self.assessed = assess_requests(inputs.requests, inputs.files, self.days, self.summaries)
        self.winners = winning_loads(self.assessed)

    def log(self) -> DataFrame:
        """The final rows of all instance logs."""
        return log_rows(self.inputs.records, self.winners, self.chunk_bytes)

    def unnumbered_log(self) -> DataFrame:
        """`log` without `log_id`, for reports that don't need it; much cheaper."""
        return log_rows(self.inputs.records, self.winners, self.chunk_bytes, numbered=False)

    def ledger(self) -> DataFrame:
        return load_ledger(self.assessed)


# Backfill ids start here and stay negative.
FIRST_BACKFILL_ID = -(1 << 62)


def backfill_requests(files: DataFrame, ledger: DataFrame, requested_at) -> DataFrame:
    """Load requests for listed files that never loaded successfully.

    Each is filed under the UTC date of its epoch; a file whose name gives no
    epoch gets no day and is rejected as a bad name when assessed. Ids rise in
    order of the file names, so of two files with one target the later name wins.
    The requests are written once, as ids could differ if they were worked out again.
    """
    succeeded = ledger.where(F.col("errors").isNull()).select(*FILE_KEY)
    candidates = files.select(*FILE_KEY, "file_path").join(succeeded, FILE_KEY, "left_anti")
    epoch = file_epoch(F.col("logfile_name"))
    # A global sort is range-partitioned, and ids taken right after it rise in its order.
    ordered = candidates.orderBy("logfile_name", *[c for c in FILE_KEY if c != "logfile_name"])
    # Negative ids never collide with the callers' own request ids.
    requests = ordered.select(
        (F.lit(FIRST_BACKFILL_ID) + F.monotonically_increasing_id()).alias("request_id"),
        *FILE_KEY,
        F.date_format(epoch_date(epoch), "yyyy-MM-dd").alias("partition_name"),
        F.regexp_extract("file_path", r"^(.*)/[^/]+/[^/]+/csv_files/[^/]+$", 1).alias("log_base"),
        F.lit(requested_at).cast("timestamp").alias("requested_at"),
    )
    path = scratch_path(files.sparkSession, "backfill-requests")
    requests.write.parquet(path)
    return files.sparkSession.read.schema(requests.schema).parquet(path)
