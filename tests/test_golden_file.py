"""A six-record log file, small enough to check by hand.

All names, hosts and statements in it are made up for the test.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stmtvault.operators import intervals, search
from stmtvault.plans.loading import LoadPlan
from stmtvault.sources.csv_logs import log_file_path, read_csv_logs
from stmtvault.sources.tables import LogInputs

GOLDEN = (
    "log_time#user_name#database_name#pid#client#sessionid#loglevel#sqlstate#duration#query#parameters#appname#backend_type#query_id\n"
    "2024-04-08 10:00:01.000#ann#shop#101#10.0.0.1#s1#LOG#00000#0.000#BEGIN##web#client backend#1\n"
    "2024-04-08 10:00:03.000#ann#shop#101#10.0.0.1#s1#LOG#00000#2000.000#DELETE FROM cart_line WHERE id = $1#$1 = 7#web#client backend#2\n"
    '2024-04-08 10:00:02.500#bob#shop#102#10.0.0.2#s2#LOG#00000#1000.250#"delete from cartXline\n'
    'where ""a#b"" = 1"##""#client backend#-3\n'
    "2024-04-08 10:00:04.000#ann#shop#101#10.0.0.1#s1#LOG#00000#1000.000#Delete From cart_line##web#client backend#4\n"
    "2024-04-08 10:00:04.000#ann#shop#101#10.0.0.1#s1#ERROR#40P01##DELETE FROM cart_line##web#client backend#\n"
    "2024-04-08 10:00:05.000###103###LOG#00000#####checkpointer#\n"
)
EPOCH = 1712570400
DAY = dt.date(2024, 4, 8)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _inputs(spark, base, name="server-main-1712570400", text=GOLDEN):
    path = log_file_path(base, "acme", "main", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    records = read_csv_logs(spark, [path])
    files = spark.createDataFrame(
        [(path, "acme", "main", name, len(text), T0)],
        "file_path string, tenant string, instance_name string, logfile_name string, size_bytes bigint, modified_at timestamp",
    )
    requests = spark.createDataFrame(
        [(1, "acme", "main", DAY.isoformat(), name, base, T0 + dt.timedelta(days=1))],
        "request_id bigint, tenant string, instance_name string, partition_name string, logfile_name string, "
        "log_base string, requested_at timestamp",
    )
    days = spark.createDataFrame(
        [("acme", "main", DAY.isoformat(), T0)],
        "tenant string, instance_name string, partition_name string, requested_at timestamp",
    )
    regs = spark.createDataFrame(
        [(1, "acme", "main", T0)], "reg_id bigint, tenant string, instance_name string, requested_at timestamp"
    )
    return LogInputs(records, files, requests, days, regs)


@pytest.fixture(scope="module")
def golden(spark):
    import tempfile

    inputs = _inputs(spark, tempfile.mkdtemp(prefix="run-"))
    plan = LoadPlan(inputs)
    return plan, plan.log().cache()


def test_records_keep_text_and_order(golden):
    plan, log = golden
    rows = log.orderBy("log_id").collect()
    assert [r.log_id for r in rows] == [EPOCH * 10**9 + n for n in range(1, 7)]
    third = rows[2]
    assert third.query == 'delete from cartXline\nwhere "a#b" = 1'
    assert third.appname == "" and rows[0].appname == "web"
    assert rows[5].query is None and rows[5].user_name is None
    assert rows[4].duration is None and rows[0].duration == Decimal("0.000")
    assert all(r.log_sample_time == DAY and r.log_timestamp == EPOCH for r in rows)
    assert plan.assessed.first().accepted_rows == 6


def test_exec_ranges(golden):
    _, log = golden
    r = {row.log_id - EPOCH * 10**9: row.exec_range for row in log.collect()}
    utc = dt.timezone.utc
    assert r[1].is_empty and r[1].lower is None and r[1].upper is None
    assert r[2].lower.astimezone(utc) == dt.datetime(2024, 4, 8, 10, 0, 1, tzinfo=utc)
    assert r[3].lower.astimezone(utc) == dt.datetime(2024, 4, 8, 10, 0, 1, 499750, tzinfo=utc)
    assert r[5].lower is None and r[5].upper is not None and not r[5].is_empty


def test_trace_and_stats(golden):
    _, log = golden
    trace = search.pid_trace(log, "acme", "main", 101, DAY).collect()
    assert [t.log_id - EPOCH * 10**9 for t in trace] == [1, 2, 4, 5]
    assert search.pid_trace(log, "acme", "main", 101, DAY + dt.timedelta(days=1)).count() == 0
    stats = [tuple(r) for r in search.query_pid_stats(log, "acme", "main", "DELETE FROM cart_line", DAY).collect()]
    assert stats == [
        (101, 3, Decimal("1500.0000000"), Decimal("1000.000"), Decimal("2000.000")),
        (102, 1, Decimal("1000.2500000"), Decimal("1000.250"), Decimal("1000.250")),
    ]
    only = search.query_pid_stats(log, "acme", "main", "DELETE FROM cart\\_line", DAY).collect()
    assert [r.pid for r in only] == [101]
    begin = [tuple(r) for r in search.query_pid_stats(log, "acme", "main", "begin", DAY).collect()]
    assert begin == [(101, 1, Decimal("0E-7"), Decimal("0.000"), Decimal("0.000"))]


def test_active_and_pairs(golden):
    _, log = golden
    utc = dt.timezone.utc

    def active(h, m, s):
        rows = intervals.statements_active(log, "acme", "main", dt.datetime(2024, 4, 8, h, m, s, tzinfo=utc)).collect()
        return sorted(r.log_id - EPOCH * 10**9 for r in rows)

    assert active(10, 0, 2) == [2, 3]
    assert active(10, 0, 3) == [4]
    pairs = intervals.concurrent_statements(log).collect()
    assert [(p.log_id_a % 10, p.log_id_b % 10, p.overlap_us) for p in pairs] == [(2, 3, 1000250)]
    unbounded = intervals.concurrent_statements_unbounded(log).collect()
    got = sorted((p.log_id_a % 10, p.log_id_b % 10) for p in unbounded)
    assert got == [(2, 3), (2, 5), (2, 6), (3, 5), (3, 6), (4, 5), (4, 6), (5, 6)]


def test_rejections(spark, tmp_dir):
    bad_pid = GOLDEN.replace("#101#10.0.0.1#s1#LOG#00000#0.000#BEGIN", "#abc#10.0.0.1#s1#LOG#00000#0.000#BEGIN")
    plan = LoadPlan(_inputs(spark, tmp_dir, text=bad_pid))
    assert plan.assessed.first().error == "BAD_VALUE" and plan.log().count() == 0
    header_only = GOLDEN.splitlines(keepends=True)[0]
    plan = LoadPlan(_inputs(spark, tmp_dir + "/h", text=header_only))
    assert plan.assessed.first().error is None and plan.assessed.first().accepted_rows == 0
    negative = GOLDEN.replace("#2000.000#", "#-1#")
    assert LoadPlan(_inputs(spark, tmp_dir + "/n", text=negative)).assessed.first().error == "NEGATIVE_DURATION"
    bad_name = LoadPlan(_inputs(spark, tmp_dir + "/b", name="server-main-99999x9999"))
    assert bad_name.assessed.first().error == "BAD_FILE_NAME"
