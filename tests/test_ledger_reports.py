"""Reports that compare files, requests, ledger and log, and those over sessions and files; all rows are made up."""

import datetime as dt
from decimal import Decimal

from stmtvault.operators import reports, sketches

DAY, NEXT = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
NOON = dt.datetime(2024, 3, 4, 12)
FILES = "tenant string, instance_name string, logfile_name string, size_bytes long, modified_at timestamp"
REQUESTS = "tenant string, instance_name string, logfile_name string, requested_at timestamp"
LEDGER = "tenant string, instance_name string, logfile_name string, log_sample_time date, log_timestamp long, load_count long, errors string"


def name(epoch):
    return f"log-i-{epoch}"


E1, E2, E3, E4 = (1_709_550_000 + 600 * i for i in range(4))


def files(spark):
    return spark.createDataFrame([("t", "i", name(e), size, NOON) for e, size in ((E1, 10), (E2, 20), (E3, 30), (E4, 40))], FILES)


def ledger(spark):
    return spark.createDataFrame([
        ("t", "i", name(E1), DAY, E1, 2, None),
        ("t", "i", name(E2), DAY, E2, 5, None),
        ("t", "i", name(E3), DAY, E3, None, "BAD_PID"),
        ("t", "i", "lost", DAY, None, None, "FILE_MISSING"),
    ], LEDGER)


def log(spark, *rows):
    rows = rows or [(DAY, E1, 1), (DAY, E1, 2), (DAY, E2, 1), (NEXT, E2, 1)]
    return spark.createDataFrame([("t", "i", day, e, e * 10**9 + n) for day, e, n in rows],
                                 "tenant string, instance_name string, log_sample_time date, log_timestamp long, log_id long")


def rows_of(frame):
    return {tuple(r) for r in frame.collect()}


def timed_log(spark):
    at = [NOON + dt.timedelta(seconds=s) for s in (0, 10, 4, 10, 3)]
    rows = [
        ("s", 1, at[0], "LOG", "00000", Decimal("1.5"), 7), ("s", 2, at[1], "ERROR", "42P01", None, 7), ("s", None, at[2], "LOG", "00000", Decimal(2), None),
        (None, 1, at[3], "LOG", "00000", Decimal(9), 8), ("u", 1, at[4], "LOG", "00000", None, 7), ("u", 1, None, "LOG", "00000", Decimal(4), 7),
    ]
    return spark.createDataFrame(
        [("t", "i", DAY, E1, E1 * 10**9 + n, *r) for n, r in enumerate(rows, 1)],
        "tenant string, instance_name string, log_sample_time date, log_timestamp long, log_id long, sessionid string, pid int, log_time timestamp, "
        "loglevel string, sqlstate string, duration decimal(18,3), query_id long",
    ), at


def test_sessions(spark):
    rows, at = timed_log(spark)
    found = {r.sessionid: r for r in reports.session_summary(rows).collect()}
    assert found.keys() == {"s", "u"}
    one = found["s"]
    assert (one.first_at, one.last_at, one.records, one.statements, one.errors, one.pids, one.total_duration) == (at[0], at[1], 3, 2, 1, 2, Decimal("3.5"))


def test_records_behind_later_ones(spark):
    rows, at = timed_log(spark)
    base = E1 * 10**9
    assert rows_of(reports.out_of_order_records(rows)) == {("t", "i", DAY, base + 3, at[2], 6_000_000), ("t", "i", DAY, base + 5, at[4], 7_000_000)}


def test_percentiles_and_frequent_statements(spark):
    rows, _ = timed_log(spark)
    assert rows_of(sketches.duration_percentiles(rows)) == {
        ("t", "i", 7, 2, Decimal("1.5"), Decimal(4), Decimal(4)), ("t", "i", 8, 1, *[Decimal(9)] * 3),
    }
    assert rows_of(sketches.heavy_hitter_fingerprints(rows, 0.5)) == {(7, 4, 4 / 6)}
    assert not rows_of(sketches.heavy_hitter_fingerprints(rows.limit(0)))
