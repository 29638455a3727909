"""Reports checked against plain Python over small made-up logs."""

import datetime as dt
import random
import re
from decimal import Decimal

from stmtvault.operators import reports
from stmtvault.schema import EXEC_RANGE_TYPE

UTC = dt.timezone.utc
START = re.compile(r"^\s*(begin|start\s+transaction)(?![^\W\d_])", re.I)
END = re.compile(r"^\s*(commit|rollback|end|abort)(?![^\W\d_])", re.I)


def _log(spark, rows):
    schema = (
        "tenant string, instance_name string, log_id bigint, log_time timestamp, "
        f"exec_range {EXEC_RANGE_TYPE.simpleString()}, user_name string, database_name string, pid int, "
        "client string, sessionid string, loglevel string, sqlstate string, duration decimal(18,3), query string, "
        "parameters string, appname string, backend_type string, query_id bigint, log_sample_time date, log_timestamp bigint"
    )
    return spark.createDataFrame(rows, schema)


def _random_rows(seed, n=300):
    rnd = random.Random(seed)
    texts = ["BEGIN", " begin;", "START TRANSACTION", "startx", "COMMIT", "rollback", "END", "endless", "abort",
             "select 1", "UPDATE t SET a = 1", None, "beginning"]
    base = dt.datetime(2024, 3, 4, tzinfo=UTC)
    rows = []
    for i in range(n):
        pid = rnd.choice([1, 2, 3, None])
        t = base + dt.timedelta(seconds=i) if rnd.random() > 0.05 else None
        rows.append(
            ("t", "m", 1_000 + i, t, (None, t, False), "u", "d", pid, None, None, rnd.choice(["LOG", "ERROR"]), None,
             Decimal("1.000"), rnd.choice(texts), None, None, None, None, dt.date(2024, 3, 4), 1)
        )
    return rows


def _brute_spans(rows):
    out = set()
    by_pid = {}
    for r in rows:
        if r[7] is not None:
            by_pid.setdefault(r[7], []).append(r)
    for pid, items in by_pid.items():
        items.sort(key=lambda r: r[2])
        open_row, between = None, 0
        for r in items:
            q = r[13] or ""
            if open_row is None:
                if START.match(q):
                    open_row, between = r, 0
            elif END.match(q):
                span = None
                if open_row[3] is not None and r[3] is not None:
                    span = int((r[3] - open_row[3]).total_seconds() * 1_000_000)
                out.add((pid, open_row[2], r[2], between, span))
                open_row = None
            else:
                between += 1
        if open_row is not None:
            out.add((pid, open_row[2], None, between, None))
    return out


def test_rollup_levels_and_histogram(spark):
    base = dt.datetime(2024, 3, 4, tzinfo=UTC)
    rows = [
        ("t", "m", 1, base, (None, base, False), "u1", "d1", 1, None, None, "LOG", None, Decimal("1.000"), "x", None, "", None, 5, dt.date(2024, 3, 4), 1),
        ("t", "m", 2, base, (None, base, False), "u1", "d1", 1, None, None, "LOG", None, Decimal("2.000"), "x", None, None, None, 5, dt.date(2024, 3, 4), 1),
        ("t", "m", 3, base, (None, base, False), None, "d1", 1, None, None, "LOG", None, Decimal("0.500"), "x", None, None, None, 5, dt.date(2024, 3, 4), 1),
        ("t", "m", 4, base, (None, base, False), None, None, 1, None, None, "LOG", None, Decimal("0.000"), "x", None, None, None, 5, dt.date(2024, 3, 4), 1),
    ]
    log = _log(spark, rows)
    got = {(r.level, r.database_name, r.user_name, r.appname): (r.statements, r.total_duration)
           for r in reports.app_duration_rollup(log).collect()}
    assert got[(0, None, None, None)] == (4, Decimal("3.500"))
    assert got[(1, "d1", None, None)] == (3, Decimal("3.500"))
    assert got[(1, None, None, None)] == (1, Decimal("0.000"))
    assert got[(3, "d1", "u1", "")] == (1, Decimal("1.000"))
    assert got[(3, "d1", "u1", None)] == (1, Decimal("2.000"))
    hist = {r.bucket: r.statements for r in reports.duration_histogram(log).collect()}
    assert hist == {0: 1, 1: 1, -1: 1, None: 1}
