"""Jobs whose result follows from the raw tables, compared with the DuckDB SQL that states it."""

import datetime as dt

import duckdb
import pytest

from stmtvault import jobs
from stmtvault.oracle import oracle_queries
from stmtvault.sources.tables import INPUT_TABLES


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone(dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(oracle_queries()[name]).fetchall()
    fn = getattr(jobs, name)
    got = [tuple(r) for r in fn(spark, folder).collect()]
    assert _rows(got) == _rows(expected)
