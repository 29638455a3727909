"""Runnable jobs: each reads the raw inputs from a folder and returns one result.

Every job takes `(spark, folder)`, where the folder holds the five input tables
as `<name>.parquet`. Reports run over the log that the load derives from those
inputs; jobs that create or change tables build a fresh warehouse under the
session's shared checkpoint folder and return what they read back from it.
Parameters a job needs (a process, a day, a search text) are picked from the
data itself, so that every job runs over whole tables.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stmtvault.operators import (
    exports, interference, intervals, latency, reports, retries, search, sequences, server_activity, sketches, table_access,
)
from stmtvault.operators.records import distinct_records, exec_range, file_summaries, numbered_records, type_records
from stmtvault.plans import loading
from stmtvault.plans.checks import duplicate_record_report as _duplicate_record_report
from stmtvault.plans.checks import key_violations
from stmtvault.plans.loading import LoadPlan
from stmtvault.plans.provisioning import open_days
from stmtvault.schema import FILE_KEY, RECORD_KEY, TARGET_KEY
from stmtvault.session import scratch_path, staged
from stmtvault.sources.tables import LogInputs, read_inputs
from stmtvault.warehouse import Warehouse

# Search text used by the prefix-statistics jobs.
DEFAULT_SEARCH_TEXT = "select"
# Time at which a backfill files its requests.
BACKFILL_REQUESTED_AT = datetime(2024, 4, 1, tzinfo=timezone.utc)
# Days before this one are archived.
ARCHIVE_BEFORE = date(2024, 3, 18)
# Asked for when the log is empty; matches nothing.
_NOBODY = Row(
    tenant="", instance_name="", log_sample_time=BACKFILL_REQUESTED_AT.date(), pid=0, sessionid="", log_id=0,
    exec_range=Row(lower=BACKFILL_REQUESTED_AT, upper=BACKFILL_REQUESTED_AT),
)
# Minimum number of statements running at once that raises an alert.
DEFAULT_ALERT_THRESHOLD = 20


def _plan(spark: SparkSession, folder: str) -> LoadPlan:
    return LoadPlan(read_inputs(spark, folder))


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).log()


def _log_of(spark: SparkSession, folder: str, at: Row) -> DataFrame:
    """The loaded log of what `at` names: a tenant, one of its instances, or one day of it. Only records of these are read.

    The names' spellings come from the load requests, so that the scan can skip by them.
    """
    names = [c for c in ("tenant", "instance_name") if c in at]
    mine = reduce(and_, [F.lower(c) == str(at[c]).lower() for c in names])
    inputs = read_inputs(spark, folder)
    requests = inputs.requests.where(mine)
    if "log_sample_time" in at:
        requests = requests.where(F.col("partition_name") == str(at.log_sample_time))
    spelled = requests.agg(*[F.collect_set(c).alias(c) for c in names], F.min("logfile_name").alias("low"), F.max("logfile_name").alias("high")).first()
    records = inputs.records.where(reduce(and_, [F.col(c).isin(spelled[c]) for c in names]))
    records = records.where(F.col("logfile_name").between(F.lit(spelled.low), F.lit(spelled.high)))
    records = records.join(requests.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi")
    return LoadPlan(replace(inputs, records=records, requests=requests, files=inputs.files.where(mine))).log()


def _largest(spark: SparkSession, folder: str, keys: list[str]) -> Row:
    """The key values with the most bytes of log files to load; no record is read. Matches nothing when there are none."""
    inputs = read_inputs(spark, folder)
    unread = spark.createDataFrame([], "tenant string, instance_name string, logfile_name string, records long, first_error string, "
                                       "chunks array<struct<chunk: long, rows: long>>, copied boolean")
    days = open_days(inputs.day_requests, inputs.registrations)
    accepted = loading.assess_requests(inputs.requests, inputs.files, days, unread).where("error is null").select("request_id", *keys)
    sizes = inputs.requests.select("request_id", *FILE_KEY).join(inputs.files.select(*FILE_KEY, "size_bytes"), FILE_KEY)
    totals = accepted.join(sizes.select("request_id", "size_bytes"), "request_id").groupBy(*keys).agg(F.sum("size_bytes").alias("_n"))
    return totals.orderBy(F.col("_n").desc(), *keys).first() or _NOBODY


def new_warehouse(spark: SparkSession) -> Warehouse:
    """A fresh, empty warehouse under the shared folder, with its own database names."""
    return Warehouse(spark, scratch_path(spark, "warehouse"), prefix=f"w{uuid.uuid4().hex[:10]}_")


def loaded_warehouse(spark: SparkSession, inputs: LogInputs) -> Warehouse:
    """Set up tenants, instances and days, then apply every load request."""
    wh = new_warehouse(spark)
    wh.setup_instances(inputs.registrations)
    wh.open_requested_days(inputs.day_requests, audited=True)
    wh.apply_requests(inputs.requests, inputs.records, inputs.files)
    return wh


def _busiest(frame: DataFrame, keys: list[str]):
    """The key values with the most rows (ties by the keys), as one Row; None when empty."""
    counted = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counted.orderBy(F.col("_n").desc(), *[F.col(k).asc_nulls_last() for k in keys]).first()


# -- provisioning ---------------------------------------------------------------


def tenant_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create each usable tenant's namespace and ledgers; running it twice changes nothing."""
    inputs = read_inputs(spark, folder)
    wh = new_warehouse(spark)
    wh.setup_tenants(inputs.registrations)
    report = wh.setup_tenants(inputs.registrations)
    existing = spark.createDataFrame([(t,) for t in wh.tenants()], "tenant string")
    return report.join(existing.withColumn("_made", F.lit(True)), "tenant", "left").select(
        "tenant", (F.col("valid") & F.col("_made").isNotNull()).alias("valid"), "first_requested_at", "calls"
    )


def instance_table_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty partitioned log table per usable registered instance; idempotent."""
    inputs = read_inputs(spark, folder)
    wh = new_warehouse(spark)
    wh.setup_instances(inputs.registrations)
    report = wh.setup_instances(inputs.registrations)
    made = wh.created_instances().withColumn("_made", F.lit(True))
    return report.join(made, ["tenant", "instance_name"], "left").select(
        "tenant",
        "instance_name",
        (F.col("created") & F.col("_made").isNotNull()).alias("created"),
        "calls",
        "first_requested_at",
    )


def instance_onboarding(spark: SparkSession, folder: str) -> DataFrame:
    """Set up each registered instance so that its tenant can search it at once; one row per registration."""
    return new_warehouse(spark).onboard_instances(read_inputs(spark, folder).registrations)


def day_partition_create(spark: SparkSession, folder: str) -> DataFrame:
    """Open days for loading from the day requests; bad dates and unknown instances open nothing."""
    inputs = read_inputs(spark, folder)
    wh = new_warehouse(spark)
    wh.setup_instances(inputs.registrations)
    wh.open_requested_days(inputs.day_requests)
    return wh.open_days().select("tenant", "instance_name", "day", "opened_at", "requests")


def day_partition_create_audited(spark: SparkSession, folder: str) -> DataFrame:
    """Open days and record every request's outcome in the tenant's partition ledger."""
    inputs = read_inputs(spark, folder)
    wh = new_warehouse(spark)
    wh.setup_instances(inputs.registrations)
    wh.open_requested_days(inputs.day_requests, audited=True)
    return wh.partition_ledger()


# -- scanning and deriving --------------------------------------------------------


def csv_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Type every distinct raw record and mark its validation error."""
    raw = read_inputs(spark, folder).records
    return type_records(distinct_records(raw)).select(
        "tenant", "instance_name", "logfile_name", "byte_offset",
        "log_time", "user_name", "database_name", "pid", "client", "sessionid", "loglevel", "sqlstate",
        "duration", "query", "parameters", "appname", "backend_type", "query_id", "error",
    )


def file_partition_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each load request's file epoch and day label."""
    return loading.request_keys(read_inputs(spark, folder).requests)


def ordered_log_id(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that keep file order within a file and epoch order across files."""
    records = read_inputs(spark, folder).records
    numbered = numbered_records(records, file_summaries(records).select(*FILE_KEY, "chunks"))
    return numbered.where(F.col("log_id").isNotNull()).select(*RECORD_KEY, "log_id")


def exec_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """The execution interval of every valid record."""
    typed = type_records(distinct_records(read_inputs(spark, folder).records))
    return typed.where(F.col("error").isNull()).select(*RECORD_KEY, exec_range().alias("exec_range"))


def query_prefix_key(spark: SparkSession, folder: str) -> DataFrame:
    """The stored search key of every loaded statement."""
    wh = loaded_warehouse(spark, read_inputs(spark, folder))
    return spark.table(wh.log_table).select("tenant", "instance_name", "log_sample_time", "log_id", "query_prefix")


# -- loading -----------------------------------------------------------------------


def load_error_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Every load request in order, with its recorded error code or the number of records it wrote."""
    wh = loaded_warehouse(spark, read_inputs(spark, folder))
    return wh.attempts().orderBy(*loading.REQUEST_ORDER).select(
        "request_id", "tenant", "instance_name", "logfile_name", "error", "accepted_rows"
    )


def load_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records each load request wrote; 0 for a header-only file, NULL when rejected."""
    return _plan(spark, folder).assessed.select("request_id", F.col("accepted_rows").alias("load_count"))


def load_ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The load ledger after every request has been applied and recorded."""
    wh = loaded_warehouse(spark, read_inputs(spark, folder))
    return wh.load_ledger()


def multi_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every requested file into the instance logs and read all of them back."""
    wh = loaded_warehouse(spark, read_inputs(spark, folder))
    return wh.log()


def partitioned_log_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the instance logs and report each written (day, file) partition."""
    wh = loaded_warehouse(spark, read_inputs(spark, folder))
    return wh.log().groupBy(*TARGET_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.min("log_id").alias("min_log_id"), F.max("log_id").alias("max_log_id")
    )


def load_log_file(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Load one file end to end: that of the given request, or the latest, applied after all earlier ones."""
    inputs = read_inputs(spark, folder)
    order = F.struct(*loading.REQUEST_ORDER)
    chosen = inputs.requests if request_id is None else inputs.requests.where(F.col("request_id") == F.lit(request_id))
    last = chosen.agg(F.max(order).alias("at")).first()["at"]
    wh = new_warehouse(spark)
    wh.setup_instances(inputs.registrations)
    wh.open_requested_days(inputs.day_requests)
    if last is None:
        return spark.createDataFrame([], "request_id bigint, tenant string, instance_name string, "
                                     "logfile_name string, errors string, load_count bigint")
    at = F.struct(F.lit(last.requested_at).alias("requested_at"), F.lit(last.request_id).alias("request_id"))
    wh.apply_requests(inputs.requests.where(order < at), inputs.records, inputs.files)
    assessed = wh.apply_requests(inputs.requests.where(F.col("request_id") == F.lit(last.request_id)), inputs.records, inputs.files)
    return assessed.select(
        "request_id", "tenant", "instance_name", "logfile_name", F.col("error").alias("errors"),
        F.col("accepted_rows").alias("load_count"),
    )


def file_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every load request and report the reloads among them, with their target's rows before and after."""
    wh = loaded_warehouse(spark, read_inputs(spark, folder))
    return loading.reloads(wh.attempts())


def file_partition_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the largest loaded file partition, twice, and report rows removed and remaining."""
    inputs = read_inputs(spark, folder)
    wh = loaded_warehouse(spark, inputs)
    log = wh.log()
    target = _busiest(log, TARGET_KEY)
    schema = ("tenant string, instance_name string, day date, log_timestamp bigint, "
              "rows_removed bigint, rows_remaining bigint")
    if target is None:
        return spark.createDataFrame([], schema)
    before = log.where(
        (F.col("tenant") == target.tenant)
        & (F.col("instance_name") == target.instance_name)
        & (F.col("log_sample_time") == F.lit(target.log_sample_time))
        & (F.col("log_timestamp") == F.lit(target.log_timestamp))
    ).count()
    wh.drop_file_partition(target.tenant, target.instance_name, target.log_sample_time, target.log_timestamp)
    wh.drop_file_partition(target.tenant, target.instance_name, target.log_sample_time, target.log_timestamp)
    remaining = wh.log().where((F.col("tenant") == target.tenant) & (F.col("instance_name") == target.instance_name)).count()
    return spark.createDataFrame(
        [(target.tenant, target.instance_name, target.log_sample_time, target.log_timestamp, before, remaining)], schema
    )


def missed_file_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """After the load, load every listed file that never loaded successfully."""
    inputs = read_inputs(spark, folder)
    wh = loaded_warehouse(spark, inputs)
    todo = loading.backfill_requests(inputs.files, wh.load_ledger(), BACKFILL_REQUESTED_AT)
    assessed = wh.apply_requests(todo, inputs.records, inputs.files)
    return assessed.select(
        "tenant", "instance_name", "logfile_name", "log_sample_time",
        F.col("error").alias("errors"), F.col("accepted_rows").alias("load_count"),
    )


def stored_copy_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the outdated copies of files that were loaded again under another day, so that reports count their records once."""
    return loaded_warehouse(spark, read_inputs(spark, folder)).remove_outdated_copies()


def log_archive(spark: SparkSession, folder: str, before: date = ARCHIVE_BEFORE) -> DataFrame:
    """Move log days past their retention from the instance logs to an archive for each tenant."""
    return loaded_warehouse(spark, read_inputs(spark, folder)).archive_days(before)


# -- searches ------------------------------------------------------------------------


INSTANCE_DAY = ["tenant", "instance_name", "log_sample_time"]


def query_prefix_filter(spark: SparkSession, folder: str, at: Row | None = None, text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """Statements starting with the search text, on the given instance and day, or the one with the largest log files."""
    at = at or _largest(spark, folder, INSTANCE_DAY)
    return search.query_prefix_filter(_log_of(spark, folder, at), at.tenant, at.instance_name, text, at.log_sample_time)


def query_pid_stats(spark: SparkSession, folder: str, at: Row | None = None, text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """Per-process statistics of statements starting with the search text, on the given or largest instance and day."""
    at = at or _largest(spark, folder, INSTANCE_DAY)
    return search.query_pid_stats(_log_of(spark, folder, at), at.tenant, at.instance_name, text, at.log_sample_time)


def query_prefix_daily_stats(spark: SparkSession, folder: str, at: Row | None = None, text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """Prefix statistics per instance, day and process, for the given or largest tenant."""
    at = at or _largest(spark, folder, ["tenant"])
    return search.query_prefix_daily_stats(_log_of(spark, folder, Row(tenant=at.tenant)), at.tenant, text)


def pid_trace(spark: SparkSession, folder: str, at: Row | None = None, pid: int | None = None) -> DataFrame:
    """The ordered trace of a process on one day of an instance: the given one, or the busiest of the largest."""
    at = at or _largest(spark, folder, INSTANCE_DAY)
    log = _log_of(spark, folder, at)
    if pid is None:
        pid = (_busiest(log.where("pid is not null"), ["pid"]) or _NOBODY).pid
    return search.pid_trace(log, at.tenant, at.instance_name, pid, at.log_sample_time)


def session_trace(spark: SparkSession, folder: str, at: Row | None = None, sessionid: str | None = None) -> DataFrame:
    """The ordered trace of a client session of an instance: the given one, or the busiest of the largest."""
    at = at or _largest(spark, folder, INSTANCE_DAY[:2])
    log = _log_of(spark, folder, at)
    if sessionid is None:
        sessionid = (_busiest(log.where("sessionid is not null"), ["sessionid"]) or _NOBODY).sessionid
    return search.session_trace(log, at.tenant, at.instance_name, sessionid)


def search_table_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Register each tenant's two SQL table functions over a loaded warehouse."""
    from stmtvault.plans.sql_functions import register_search_functions

    wh = loaded_warehouse(spark, read_inputs(spark, folder))
    return register_search_functions(wh)


# -- reports ---------------------------------------------------------------------------


def _report(fn, numbered: bool = False):
    """A job that runs a report over the whole loaded log, with record ids only where it needs them."""

    def job(spark: SparkSession, folder: str) -> DataFrame:
        plan = _plan(spark, folder)
        return fn(plan.log() if numbered else plan.unnumbered_log())

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


error_summary = _report(reports.error_summary)
session_summary = _report(reports.session_summary)
top_slow_statements = _report(reports.top_slow_statements, numbered=True)
fingerprint_stats = _report(reports.fingerprint_stats, numbered=True)
statement_type_mix = _report(reports.statement_type_mix)
user_activity = _report(reports.user_activity)
client_activity = _report(reports.client_activity)
app_duration_rollup = _report(reports.app_duration_rollup)
hourly_load_profile = _report(reports.hourly_load_profile)
instance_daily_summary = _report(reports.instance_daily_summary)
duration_histogram = _report(reports.duration_histogram)
out_of_order_records = _report(reports.out_of_order_records, numbered=True)
cross_midnight_files = _report(reports.cross_midnight_files)
cross_day_duplicate_copies = _report(reports.cross_day_duplicate_copies)
duration_percentiles = _report(sketches.duration_percentiles)
distinct_sessions_approx = _report(sketches.distinct_sessions_approx)
heavy_hitter_fingerprints = _report(sketches.heavy_hitter_fingerprints)
concurrent_statements = _report(intervals.concurrent_statements, numbered=True)
concurrent_statements_unbounded = _report(intervals.concurrent_statements_unbounded, numbered=True)
deadlock_partners = _report(intervals.deadlock_partners, numbered=True)
concurrency_peak_per_minute = _report(intervals.concurrency_per_minute)
overlap_components = _report(intervals.overlap_components, numbered=True)
connection_activity = _report(server_activity.connection_activity)
maintenance_activity = _report(server_activity.maintenance_activity)


def _longest_statement(log: DataFrame):
    """The bounded statement that ran longest, with its range; ties by id."""
    ranged = log.where(
        F.col("exec_range.lower").isNotNull() & F.col("exec_range.upper").isNotNull() & ~F.col("exec_range.is_empty")
    ).withColumn("_len", F.unix_micros("exec_range.upper") - F.unix_micros("exec_range.lower"))
    return ranged.orderBy(F.col("_len").desc(), "tenant", "instance_name", "log_id", "log_sample_time").select(
        "tenant", "instance_name", "log_id", "log_sample_time", "exec_range"
    ).first()


def _longest(spark: SparkSession, folder: str) -> tuple[DataFrame, Row]:
    """The log of the instance with the largest log files, and its longest statement."""
    log = _log_of(spark, folder, _largest(spark, folder, INSTANCE_DAY[:2]))
    return log, _longest_statement(log) or _NOBODY


def statements_active(spark: SparkSession, folder: str, at: Row | None = None, moment: datetime | None = None) -> DataFrame:
    """Statements of an instance running at a moment; by default halfway through the longest one of the largest instance."""
    if at is not None:
        return intervals.statements_active(_log_of(spark, folder, at), at.tenant, at.instance_name, moment)
    log, at = _longest(spark, folder)
    mid = at.exec_range.lower + (at.exec_range.upper - at.exec_range.lower) / 2
    return intervals.statements_active(log, at.tenant, at.instance_name, mid)


def statements_active_window(spark: SparkSession, folder: str) -> DataFrame:
    """Statements running at any moment while the longest statement of the largest instance ran."""
    log, at = _longest(spark, folder)
    return intervals.statements_active_window(log, at.tenant, at.instance_name, at.exec_range.lower, at.exec_range.upper)


def concurrent_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Statements that overlapped the longest statement of the largest instance."""
    log, at = _longest(spark, folder)
    return intervals.concurrent_partners(log, at.tenant, at.instance_name, at.log_id, at.log_sample_time)


# -- checks on files, ledgers and keys ---------------------------------------------------


def duplicate_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shipped files whose records arrived more than once."""
    return _duplicate_record_report(read_inputs(spark, folder).records)


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Successful ledger entries whose count differs from the rows stored for their file."""
    from stmtvault.plans.checks import ledger_reconciliation as reconcile

    plan = _plan(spark, folder)
    return reconcile(plan.ledger(), plan.log())


def unloaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files never loaded successfully, with the reason: the backfill worklist."""
    from stmtvault.plans.checks import unloaded_files as worklist

    plan = _plan(spark, folder)
    return worklist(plan.inputs.files, plan.inputs.requests, plan.ledger())


def capture_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each stretch of full logging of an instance, with its present, loaded and missing files."""
    from stmtvault.plans.checks import capture_coverage as coverage

    plan = _plan(spark, folder)
    return coverage(plan.inputs.files, plan.ledger())


def late_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per instance, files first requested long after they were written."""
    from stmtvault.plans.checks import late_load_report as late

    inputs = read_inputs(spark, folder)
    return late(inputs.files, inputs.requests)


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every opened day of every instance with the files and rows it holds."""
    from stmtvault.plans.checks import partition_inventory as inventory

    plan = _plan(spark, folder)
    return inventory(plan.days, plan.log())


def tenant_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: instances, files loaded and failed, rows and bytes stored."""
    from stmtvault.plans.checks import tenant_usage_report as usage

    plan = _plan(spark, folder)
    return usage(plan.inputs.registrations, plan.inputs.files, plan.ledger(), plan.log())


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that repeat or have a NULL part, in the inputs, the log and both ledgers."""
    inputs = read_inputs(spark, folder)
    wh = loaded_warehouse(spark, inputs)
    return key_violations(
        {
            "log_records": (inputs.records, RECORD_KEY),
            "log_files": (inputs.files, ["file_path"]),
            "load_requests": (inputs.requests, ["request_id"]),
            "instance_registrations": (inputs.registrations, ["reg_id"]),
            "day_requests": (inputs.day_requests, ["tenant", "instance_name", "partition_name"]),
            "L": (wh.log(), ["tenant", "instance_name", "log_sample_time", "log_id"]),
            "load_ledger": (wh.load_ledger(), FILE_KEY),
            "partition_ledger": (wh.partition_ledger(), ["tenant", "instance_name", "partition_name"]),
        }
    )



def lock_wait_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Which backend blocked which, from lock-wait messages, with each chain's head."""
    from stmtvault.operators.diagnostics import lock_wait_chains as chains
    from stmtvault.session import shared_dir

    shared_dir(spark)
    return chains(_log(spark, folder))


def duration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Statements far slower than normal for their fingerprint, instance and hour of day."""
    from stmtvault.operators.diagnostics import duration_anomalies as anomalies

    return anomalies(_log(spark, folder))


# -- statement sequences and exports ------------------------------------------------------


def repeated_statement_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Where a process ran the same statement several times in a row."""
    return sequences.repeated_statement_runs(_log(spark, folder), read_inputs(spark, folder).records.count())


def _transaction_log(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded log as far as the reports on transactions read it."""
    inputs = read_inputs(spark, folder)
    log = LoadPlan(replace(inputs, records=sequences.with_transaction_words(inputs.records))).log()
    return log.select(*sequences.TRANSACTION_COLUMNS)


def transaction_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Explicit transactions of each process and day: start and end rows, statements between, elapsed time."""
    return sequences.transaction_spans(_transaction_log(spark, folder))


def transaction_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of transactions by the statements they run, with the time they took and held their locks."""
    # The log is read twice.
    return sequences.transaction_shapes(staged(spark, _transaction_log(spark, folder), "transactions"))


def error_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """How often applications get a failed statement through on a later try."""
    inputs = read_inputs(spark, folder)
    log = LoadPlan(replace(inputs, records=retries.with_text_digests(inputs.records))).log()
    # The log is read several times.
    return retries.error_recovery(staged(spark, log.select(*retries.COLUMNS), "retries"))


def statement_interference(spark: SparkSession, folder: str) -> DataFrame:
    """How much longer each statement takes when another one is already running."""
    return interference.statement_interference(_log(spark, folder))


def table_access_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which tables each role and application reads and writes."""
    return table_access.table_access_report(_log(spark, folder))


def statement_latency_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily median and 95th percentile duration of each statement, against its previous logged day."""
    return latency.statement_latency_trend(_log(spark, folder))


def redacted_log_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the logs without literal values, apart for each tenant."""
    return exports.written_by_tenant(exports.redacted_log(_log(spark, folder)), scratch_path(spark, "redacted-log"))


def workload_replay_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the logged statements in a form that can be run again, apart for each tenant."""
    return exports.written_by_tenant(exports.replayable_workload(_log(spark, folder)), scratch_path(spark, "replay"))
