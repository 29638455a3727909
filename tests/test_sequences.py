"""Runs, percentiles and exports against plain Python, on small made-up logs with repeated files and null fields."""

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from stmtvault.operators import latency

DAYS = [dt.date(2024, 3, d) for d in (4, 5, 9)]
SCHEMA = (
    "tenant string, instance_name string, log_sample_time date, log_timestamp bigint, log_id bigint, pid int, sessionid string, "
    "log_time timestamp, duration decimal(18,3), query_id bigint, query string, parameters string, user_name string, database_name string"
)


@pytest.fixture(scope="module")
def rows():
    rng, found = random.Random(4), []
    for epoch, day in itertools.product(range(100, 112), DAYS):
        if rng.random() < 0.6:
            for n in range(1, rng.randrange(2, 30)):
                duration = rng.choice([None, Decimal(0), Decimal("0.001"), Decimal(rng.randrange(10**7)) / 1000, Decimal("12.500"), Decimal("-3.250")])
                at = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=epoch * 600 + n)
                found.append((
                    "t", rng.choice("ab") if n == 0 else "a", day, epoch, epoch * 10**9 + n, rng.choice([None, 1, 1, 1, 2]), rng.choice([None, "s", "u"]),
                    None if rng.random() < 0.1 else at, duration, rng.choice([None, 0, 5, 5, 5, 5, 6]), rng.choice([None, "select $1"]), "$1 = '7'", "ann", None,
                ))
    return found


@pytest.fixture(scope="module")
def log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_latency_trend_equals_sorting(log, rows):
    groups, expected, previous = defaultdict(list), set(), None
    for r in rows:
        if r[8] is not None and r[9]:
            groups[r[0], r[9], r[2]].append(r[8])
    for key in sorted(groups):
        own, n = sorted(groups[key]), len(groups[key])
        now = own[-(-n // 2) - 1], own[-(-95 * n // 100) - 1]
        day, old = (previous[0][2], previous[1]) if previous and previous[0][:2] == key[:2] else (None, (0, 0))
        expected.add((*key, n, *now, day, *(float(a) / float(b) if b else None for a, b in zip(now, old))))
        previous = key, now
    assert set(map(tuple, latency.statement_latency_trend(log).collect())) == expected


def test_percentiles_of_many_close_values(spark):
    values = [Decimal(1_000_000 + i * i % 7919) / 1000 for i in range(3000)] + [Decimal(-5)] * 50
    rows = spark.createDataFrame([(1, v) for v in values], "g int, v decimal(18,3)")
    found, own = latency.exact_percentiles(rows, ["g"], "v", [1, 50, 95, 100]).first(), sorted(values)
    assert tuple(found)[1:] == (3050, *(own[-(-p * 3050 // 100) - 1] for p in (1, 50, 95, 100)))


# Made-up statements, one or more for each way in which text can be quoted.
REDACTED = {
    "select 'it''s' , 'x'": "select ? , ?",
    "a = 'open ''": "a = ?",
    r"'\' and 5": "? and ?",
    "$$ a ' 1 $$ + $tag$ $$ 2 $tag$3": "? + ??",
    "$x$ never closed 1": "?",
    'select "col 1", "5" from t2 where "open 7': 'select "col 1", "5" from t2 where "open 7',
    "$1 order_2 42 1.5 .5 ..7e é9 9é x.5 -3": "$1 order_2 ? ? ? ? é9 ? x.5 -?",
    "$1 = 'a', $2 = NULL": "$1 = ?, $2 = NULL",
    "a$$1$$ \n#' '": "a$$1$$ \n#?",
    "": "",
    "(" * 9000 + "''" * 9000 + ")": "(" * 9000 + "?)",
}
