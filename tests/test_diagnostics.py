"""Anomalies and lock waits on small made-up logs, and searches that read only their instance."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from stmtvault import jobs
from stmtvault.functions.text import like_pattern, query_prefix
from stmtvault.operators import diagnostics, search, sketches

NOON = datetime(2024, 3, 5, 12, tzinfo=timezone.utc)


def timed_log(spark, durations):
    rows = [("t", "i", date(2024, 3, 5), n, q, NOON, float(d)) for n, (q, d) in enumerate(durations)]
    return spark.createDataFrame(rows, "tenant string, instance_name string, log_sample_time date, log_id long, query_id long, log_time timestamp, duration double")


def test_small_groups_and_equal_durations_are_judged(spark):
    durations = [(1, 10.0)] * 30 + [(1, 10.001), (1, 500.0)] + [(2, 9.0), (2, 90_000.0), (None, 80_000.0)]
    flagged = diagnostics.duration_anomalies(timed_log(spark, durations)).collect()
    assert sorted(r.duration for r in flagged) == [500.0, 80_000.0, 90_000.0]


def test_every_lock_wait_is_kept(spark):
    def wait(n, pid, thing, ms, second):
        text = f"process {pid} still waiting for ShareLock on {thing} after {ms}.000 ms"
        return ("t", "i", date(2024, 3, 5), n, text, NOON.replace(second=second))

    log = spark.createDataFrame(
        [wait(1, 11, "transaction 5", 9000, 10), wait(2, 12, "transaction 5", 5000, 11), wait(3, 13, "transaction 5", 1000, 10), wait(4, 14, "relation 7", 1000, 12),
         (*wait(5, 15, "relation 7", 1000, 12)[:-1], None)],
        "tenant string, instance_name string, log_sample_time date, log_id long, query string, log_time timestamp",
    )
    found = {r.waiter_pid: (r.holder_pid, r.root_pid, r.depth) for r in diagnostics.lock_wait_chains(log).collect()}
    assert found == {11: (None, None, 0), 12: (11, 11, 1), 13: (12, 11, 2), 14: (None, None, 0), 15: (None, None, 0)}


def test_case_folds_letter_by_letter(spark):
    rows = spark.createDataFrame([("ΣΑΣΑ 1", "ΣΑΣ"), ("İx", "i")], "query string, text string")
    assert all(r[0] for r in rows.select(F.like(query_prefix("query"), like_pattern("text"))).collect())


def test_small_distinct_counts_are_exact(spark):
    log = spark.range(15 * 300).selectExpr("'t' tenant", "'i' instance_name", "id % 300 log_sample_time", "string(id) sessionid", "int(id) pid")
    assert {r.sessions_est for r in sketches.distinct_sessions_approx(log).collect()} == {15.0}


@pytest.mark.parametrize("name", ["pid_trace", "query_pid_stats"])
def test_search_reads_one_instance(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    log = jobs._log(spark, folder)
    if name == "pid_trace":
        at = jobs._busiest(log.where("pid is not null"), ["tenant", "instance_name", "log_sample_time", "pid"])
        whole = search.pid_trace(log, at.tenant, at.instance_name, at.pid, at.log_sample_time)
    else:
        at = jobs._busiest(log, ["tenant", "instance_name", "log_sample_time"])
        whole = search.query_pid_stats(log, at.tenant, at.instance_name, jobs.DEFAULT_SEARCH_TEXT, at.log_sample_time)
    # Long lists of filters are cut from the plan's text otherwise.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    found = getattr(jobs, name)(spark, folder)
    assert found.collect() == whole.collect()
    scans = [line for line in found._jdf.queryExecution().toString().splitlines() if "PushedFilters" in line and "log_records.parquet" in line]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert scans and all("In(instance_name" in scan or "EqualTo(instance_name" in scan for scan in scans)
