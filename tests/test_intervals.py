"""Interval operators checked against brute force on small random ranges."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from stmtvault.operators import intervals
from stmtvault.schema import EXEC_RANGE_TYPE

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 4, 23, 50, tzinfo=UTC)


def _rows(seed, n=120):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        inst = rnd.choice(["a", "b"])
        start = rnd.randrange(0, 40 * 60 * 1_000_000)
        length = rnd.choice([0, 1, 500, 2_000_000, 90_000_000, rnd.randrange(1, 30 * 60 * 1_000_000)])
        kind = rnd.random()
        if kind < 0.1:
            lo, hi, empty = None, None, False  # no end time
        elif kind < 0.25:
            lo, hi, empty = None, start + length, False  # no duration
        elif length == 0:
            lo, hi, empty = None, None, True
        else:
            lo, hi, empty = start, start + length, False
        day = dt.date(2024, 3, 4) if rnd.random() < 0.8 else dt.date(2024, 3, 5)
        rows.append(("t", inst, 1000 + i, day, rnd.randrange(1, 9), lo, hi, empty))
    # Copies of one row under two days overlap each other.
    t, inst, lid, _, pid, lo, hi, empty = rows[0]
    rows.append((t, inst, lid, dt.date(2024, 3, 6), pid, lo, hi, empty))
    return rows


def _frame(spark, rows):
    def ts(us):
        return None if us is None else BASE + dt.timedelta(microseconds=us)

    data = [(t, i, lid, day, pid, (ts(lo), ts(hi), e), None) for t, i, lid, day, pid, lo, hi, e in rows]
    return spark.createDataFrame(
        data,
        f"tenant string, instance_name string, log_id bigint, log_sample_time date, pid int, "
        f"exec_range {EXEC_RANGE_TYPE.simpleString()}, query string",
    )


def _brute_pairs(rows, unbounded):
    inf = float("inf")
    out = set()
    for a, b in itertools.combinations(rows, 2):
        if a[1] != b[1] or a[7] or b[7]:
            continue
        if not unbounded and (a[5] is None or a[6] is None or b[5] is None or b[6] is None):
            continue
        alo, ahi = (-inf if a[5] is None else a[5]), (inf if a[6] is None else a[6])
        blo, bhi = (-inf if b[5] is None else b[5]), (inf if b[6] is None else b[6])
        if alo < bhi and blo < ahi:
            x, y = sorted([a, b], key=lambda r: (r[2], r[3]))
            lo, hi = max(alo, blo), min(ahi, bhi)
            ov = None if lo in (inf, -inf) or hi in (inf, -inf) else int(hi - lo)
            out.add((x[1], x[2], x[3], y[2], y[3], ov))
    return out


def _got(df):
    return {(r.instance_name, r.log_id_a, r.day_a, r.log_id_b, r.day_b, r.overlap_us) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_pairs_match_brute_force(spark, seed):
    rows = _rows(seed)
    log = _frame(spark, rows)
    expected = _brute_pairs(rows, unbounded=False)
    for width in [1_000_000, 60_000_000, 3_600_000_000]:
        got = intervals.concurrent_statements(log, bucket_us=width)
        assert got.count() == len(expected)
        assert _got(got) == expected
    assert _got(intervals.concurrent_statements_unbounded(log)) == _brute_pairs(rows, unbounded=True)


def test_components_match_brute_force(spark):
    rows = [r for r in _rows(3) if r[5] is not None and r[6] is not None and not r[7]]
    log = _frame(spark, rows)
    got = intervals.overlap_components(log, chunk_us=300_000_000).collect()
    expected = []
    for inst in {r[1] for r in rows}:
        spans = sorted((r[5], r[6], r[4]) for r in rows if r[1] == inst)
        cur = None
        for lo, hi, pid in spans:
            if cur is None or lo >= cur[1]:
                if cur:
                    expected.append((inst, cur[0], cur[1], cur[2], len(cur[3])))
                cur = [lo, hi, 0, set()]
            cur[1] = max(cur[1], hi)
            cur[2] += 1
            cur[3].add(pid)
        expected.append((inst, cur[0], cur[1], cur[2], len(cur[3])))

    def us(t):
        return int((t.astimezone(UTC) - BASE).total_seconds() * 1_000_000)

    assert sorted((r.instance_name, us(r.component_start), us(r.component_end), r.members, r.pids) for r in got) == sorted(
        expected
    )


def test_minute_peaks_match_brute_force(spark):
    rows = [r for r in _rows(4) if r[5] is not None and r[6] is not None and not r[7]]
    log = _frame(spark, rows)
    got = {(r.instance_name, r.minute, r.active, r.peak) for r in intervals.concurrency_per_minute(log).collect()}
    minute = 60_000_000
    base_us = int(BASE.timestamp() * 1_000_000)
    expected = set()
    for inst in {r[1] for r in rows}:
        mine = [(r[5] + base_us, r[6] + base_us) for r in rows if r[1] == inst]
        minutes = {m for lo, hi in mine for m in range(lo // minute, (hi - 1) // minute + 1)}
        for m in minutes:
            m0, m1 = m * minute, (m + 1) * minute
            live = [(lo, hi) for lo, hi in mine if lo < m1 and m0 < hi]
            points = {max(lo, m0) for lo, _ in live}
            peak = max(sum(1 for lo, hi in live if lo <= t < hi) for t in points)
            stamp = dt.datetime.fromtimestamp(m0 / 1_000_000, tz=UTC)
            expected.add((inst, stamp, len(live), peak))
    got = {(i, m.astimezone(UTC), a, p) for i, m, a, p in got}
    assert got == expected


def test_active_window_and_partners(spark):
    rows = _rows(5)
    log = _frame(spark, rows)
    t0, t1 = 10 * 60 * 1_000_000, 12 * 60 * 1_000_000
    start, end = BASE + dt.timedelta(microseconds=t0), BASE + dt.timedelta(microseconds=t1)
    got = intervals.statements_active_window(log, "t", "a", start, end).select("log_id", "log_sample_time").collect()
    expected = {
        (r[2], r[3]) for r in rows
        if r[1] == "a" and not r[7] and r[5] is not None and r[6] is not None and r[5] < t1 and t0 < r[6]
    }
    assert {(r.log_id, r.log_sample_time) for r in got} == expected
    target = next(r for r in rows if r[1] == "a" and r[5] is not None and r[6] is not None and not r[7])
    partners = intervals.concurrent_partners(log, "t", "a", target[2], target[3]).collect()
    expected = {
        (r[2], r[3], min(r[6], target[6]) - max(r[5], target[5])) for r in rows
        if r[1] == "a" and r[5] is not None and r[6] is not None and not r[7]
        and (r[2], r[3]) != (target[2], target[3]) and target[5] < r[6] and r[5] < target[6]
    }
    assert {(p.partner_log_id, p.partner_day, p.overlap_us) for p in partners} == expected
    assert log.where(F.col("exec_range.is_empty")).count() > 0


def test_a_very_long_statement_is_a_range_like_any_other(spark):
    # The longest duration that the log can hold ends up as a start about 31,700 years ago.
    rows = [*_rows(5, 40), ("t", "a", 1, dt.date(2024, 3, 4), 1, 0, 10**9, False)]
    longest = F.expr("timestamp_micros(unix_micros(exec_range.upper) - 999999999999999000)")
    log = _frame(spark, rows)
    stretched = log.withColumn("exec_range", F.when(F.col("log_id") == 1, F.col("exec_range").withField("lower", longest)).otherwise(F.col("exec_range")))
    before = [(*r[:5], -(10**18) if r[2] == 1 else r[5], *r[6:]) for r in rows]
    pairs = intervals.concurrent_statements(stretched)
    assert {(r.log_id_a, r.log_id_b) for r in pairs.collect()} == {(p[1], p[3]) for p in _brute_pairs(before, unbounded=False)}
    errors = log.where("log_id = 1").withColumn("log_id", F.lit(2).cast("long")).withColumn("log_time", F.expr("exec_range.lower"))
    both = stretched.withColumn("log_time", F.lit(None).cast("timestamp")).unionByName(errors)
    both = both.withColumn("sqlstate", F.when(F.col("log_id") == 2, "40P01")).withColumn("query_id", F.lit(7))
    found = {r.log_id for r in intervals.deadlock_partners(both).where("error_log_id = 2").collect()}
    assert found == {r[2] for r in before if r[1] == "a" and r[5] is not None and r[6] is not None and not r[7] and r[5] <= 0 < r[6]}


def test_ten_years_have_a_row_for_each_minute(spark):
    start = dt.datetime(2014, 1, 1, tzinfo=UTC)
    rows = [("t", "a", 1, start.date(), 1, (start, start.replace(year=2024), False), None)]
    log = spark.createDataFrame(rows, _frame(spark, []).schema)
    counted = intervals.concurrency_per_minute(log).agg(F.count("minute"), F.countDistinct("minute"), F.max("peak"), F.min("active")).first()
    minutes = (start.replace(year=2024) - start).days * 1440
    assert tuple(counted) == (minutes, minutes, 1, 1)
