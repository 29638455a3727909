"""Activity reports against plain Python, over the sample log as it is loaded, with its nulls and repeated files."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stmtvault import jobs
from stmtvault.operators import reports

DAY = ("tenant", "instance_name", "log_sample_time")
KINDS = "select insert update delete with begin start commit rollback copy create vacuum set".split()


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return jobs._log(spark, f"{data_dir}/sf0.001").cache()


@pytest.fixture(scope="module")
def rows(log):
    return log.collect()


def by(rows, key, where=lambda r: True):
    groups = defaultdict(list)
    for r in filter(where, rows):
        groups[key(r) if callable(key) else tuple(r[c] for c in key)].append(r)
    return groups


def durations(own):
    return [r.duration for r in own if r.duration is not None]


def known(own, column):
    return {r[column] for r in own if r[column] is not None}


def errors(own):
    return sum(r.loglevel in ("ERROR", "FATAL") for r in own)


def span(own):
    times = known(own, "log_time")
    return min(times, default=None), max(times, default=None)


def check(found, expected):
    assert expected and sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, expected))


def test_daily_summary(log, rows):
    check(reports.instance_daily_summary(log), [
        (*k, len(known(g, "log_timestamp")), len(g), len(durations(g)), errors(g), len(known(g, "pid")), len(known(g, "sessionid")),
         sum(durations(g)) if durations(g) else None, max(durations(g), default=None), *span(g)) for k, g in by(rows, DAY).items()
    ])


def test_user_and_client_activity(log, rows):
    total = lambda g: sum(durations(g)) if durations(g) else None
    users = by(rows, (*DAY, "user_name", "database_name"))
    check(reports.user_activity(log), [(*k, len(g), len(durations(g)), errors(g), total(g)) for k, g in users.items()])
    clients = by(rows, ("tenant", "client"), lambda r: r.client is not None)
    check(reports.client_activity(log), [
        (*k, len(known(g, "sessionid")), len(known(g, "instance_name")), len(durations(g)), total(g), *span(g)) for k, g in clients.items()
    ])


def test_hours_and_kinds(log, rows):
    hour = lambda r: (r.tenant, r.instance_name, r.log_time.replace(minute=0, second=0, microsecond=0))
    hours = by(rows, hour, lambda r: r.log_time is not None)
    check(reports.hourly_load_profile(log), [
        (*k, len(g), len(durations(g)), sum(durations(g)) if durations(g) else None, max(durations(g), default=None), errors(g)) for k, g in hours.items()
    ])

    def kind(r):
        letters = ""
        for c in (r.query or "").lstrip(" \t\n\r\f\v"):
            if not (c.isascii() and c.isalpha()):
                break
            letters += c.lower()
        return *(r[c] for c in DAY), letters if letters in KINDS else "other"

    kinds = by(rows, kind, lambda r: r.duration is not None)
    check(reports.statement_type_mix(log), [(*k, len(g), sum(durations(g)), max(durations(g))) for k, g in kinds.items()])


def test_slowest_statements_and_fingerprints(log, rows):
    slowest = []
    for k, g in by(rows, DAY, lambda r: r.duration is not None).items():
        for i, r in enumerate(sorted(g, key=lambda r: (-r.duration, r.log_id))[:10], 1):
            slowest.append((*k, i, r.log_id, r.pid, r.duration, r.query_id, r.query))
    check(reports.top_slow_statements(log), slowest)
    found = {(r.tenant, r.query_id): tuple(r)[2:5] + tuple(r)[6:] for r in reports.fingerprint_stats(log).collect()}
    assert found == {
        k: (len(g), len(durations(g)), sum(durations(g)) if durations(g) else None, min(durations(g), default=None), max(durations(g), default=None),
            len(known(g, "instance_name")), min(g, key=lambda r: (r.instance_name, r.log_sample_time, r.log_id)).query)
        for k, g in by(rows, ("tenant", "query_id"), lambda r: r.query_id).items()
    }


def test_files_under_other_days(spark, log, rows):
    file = (*DAY, "log_timestamp")
    moved = log.union(log.where("log_timestamp % 3 = 0").withColumn("log_sample_time", F.date_add("log_sample_time", 1)).select(*log.columns))
    own = by(moved.collect(), file)
    dates = {k: [r.log_time.astimezone(dt.timezone.utc).date() for r in g if r.log_time] for k, g in own.items()}
    other = {k: [d for d in days if d != k[2]] for k, days in dates.items()}
    check(reports.cross_midnight_files(moved), [(*k, len(own[k]), len(d), min(d), max(d)) for k, d in other.items() if d])
    stored = defaultdict(dict)
    for (tenant, instance, day, epoch), g in own.items():
        stored[tenant, instance, epoch][day] = len(g)
    check(reports.cross_day_duplicate_copies(moved), [(*k, sorted(d), sum(d.values())) for k, d in stored.items() if len(d) > 1])
