"""Transaction shapes, retries and interference against plain Python, on small made-up logs."""

import datetime as dt
import itertools
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from stmtvault.operators.interference import statement_interference
from stmtvault.operators.records import exec_range
from stmtvault.operators.retries import error_recovery

DAYS = [dt.date(2024, 3, d) for d in (4, 5)]
START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
NAMES = ["tenant", "instance_name", "day", "epoch", "log_id", "pid", "sessionid", "log_time", "duration", "query_id", "query", "parameters", "loglevel", "sqlstate", "appname"]
SCHEMA = (
    "tenant string, instance_name string, log_sample_time date, log_timestamp bigint, log_id bigint, pid int, sessionid string, log_time timestamp, "
    "duration decimal(18,3), query_id bigint, query string, parameters string, loglevel string, sqlstate string, appname string"
)
QUERIES = ["begin", "Start  Transaction", " COMMIT", "end;", "rollback", "ended", "select 1", "select 2", "select 2", None]


def made_up_rows():
    """Files of one instance; some are stored under both days, and clocks go back now and then."""
    rng, found = random.Random(11), []
    for epoch in range(100, 116):
        rows = []
        for n in range(1, rng.randrange(2, 45)):
            seconds = (epoch - 100) * 40 + n + rng.choice([0, 0, 0, 0, -5, -60])
            error = rng.random() < 0.3
            rows.append((
                epoch * 10**9 + n, rng.choice([None, 1, 1, 1, 2]), rng.choice([None, "s", "s", "u"]),
                None if rng.random() < 0.05 else START + dt.timedelta(seconds=seconds),
                None if error or rng.random() < 0.1 else Decimal(rng.choice([0, 1, 500, 4000, 4000, 90_000_000])) / 1000 * rng.choice([1, 1000]),
                rng.choice([None, 0, 5, 5, 6, 7]), rng.choice(QUERIES), rng.choice([None, None, ""]), "ERROR" if error else rng.choice(["LOG", None]),
                rng.choice(["42P01", None]) if error else None, rng.choice(["", None]),
            ))
        for day in rng.choice([DAYS, DAYS[:1], DAYS[1:]]):
            found += [("t", "a", day, epoch, *r) for r in rows]
    return found


@pytest.fixture(scope="module")
def rows():
    return [dict(zip(NAMES, r, strict=True)) for r in made_up_rows()]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).withColumn("exec_range", exec_range()).repartition(4).cache()


def once(rows):
    kept = {}
    for r in sorted(rows, key=lambda r: (r["log_id"], r["day"])):
        kept.setdefault(r["log_id"], r)
    return list(kept.values())


def micros(delta):
    return delta // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("within", [3, 30, 300])
def test_error_recovery(log, rows, within):
    kept, expected = once(rows), defaultdict(lambda: [0, 0, 0, None])
    same = ("sessionid", "query", "parameters")
    for f in kept:
        if f["loglevel"] != "ERROR" or None in (f["log_time"], f["sessionid"], f["query"]):
            continue
        later = [
            r for r in kept
            if all(r[c] == f[c] for c in same) and r["log_id"] > f["log_id"] and r["log_time"]
            and 0 <= (r["log_time"] - f["log_time"]).total_seconds() <= within and (r["loglevel"] == "ERROR" or r["duration"] is not None)
        ]
        times = [micros(r["log_time"] - f["log_time"]) for r in later if r["loglevel"] != "ERROR"]
        found = expected[f["appname"], f["sqlstate"]]
        found[0] += 1
        found[1] += bool(later)
        found[2] += bool(times)
        if times:
            found[3] = max(min(times), found[3] or 0)
    assert {tuple(r) for r in error_recovery(log, within).collect()} == {("t", "a", *k, *v) for k, v in expected.items()}


@pytest.mark.parametrize("bucket_us", [1_000_000, 60_000_000])
def test_statement_interference(log, rows, bucket_us):
    calls = [r for r in once(rows) if r["log_time"] and r["duration"] and r["query_id"]]
    for r in calls:
        r["start"] = r["log_time"] - dt.timedelta(microseconds=int(r["duration"] * 1000))
    expected = {}
    for query, other in itertools.product({r["query_id"] for r in calls}, repeat=2):
        sides = [], []
        for a in calls:
            if a["query_id"] == query:
                beside = any(b is not a and b["query_id"] == other and b["start"] <= a["start"] < b["log_time"] for b in calls)
                sides[beside].append(a["duration"])
        if sides[1]:
            mean = [float(sum(x)) / len(x) if x else None for x in sides]
            expected["t", "a", query, other] = len(sides[1]), mean[1], len(sides[0]), mean[0], mean[1] / mean[0] if sides[0] else None
    found = {tuple(r)[:4]: tuple(r)[4:] for r in statement_interference(log, bucket_us).collect()}
    assert found.keys() == expected.keys() and len(found) > 4
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)
