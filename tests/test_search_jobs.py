"""Searches that read only what they search, and reports on the log without record ids."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from stmtvault import jobs
from stmtvault.operators import reports, search


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def log(spark, folder):
    return jobs._log(spark, folder).cache()


def _rows(df):
    return sorted(map(str, df.collect()))


def test_narrow_logs_equal_parts_of_the_whole(spark, folder, log):
    day = log.select("tenant", "instance_name", "log_sample_time").orderBy("log_id").first()
    same = (F.col("tenant") == day.tenant) & (F.col("instance_name") == day.instance_name)
    assert _rows(jobs._log_of(spark, folder, day)) == _rows(log.where(same & (F.col("log_sample_time") == F.lit(day.log_sample_time))))
    assert _rows(jobs._log_of(spark, folder, Row(tenant=day.tenant, instance_name=day.instance_name))) == _rows(log.where(same))
    assert jobs._log_of(spark, folder, Row(tenant="nobody", instance_name="none")).count() == 0


def test_searches_with_and_without_parameters(spark, folder, log):
    at = log.where("pid is not null and sessionid is not null").orderBy(F.desc("log_id")).first()
    given = Row(tenant=at.tenant, instance_name=at.instance_name, log_sample_time=at.log_sample_time)
    assert _rows(jobs.pid_trace(spark, folder, given, at.pid)) == _rows(search.pid_trace(log, *given[:2], at.pid, at.log_sample_time))
    session = jobs.session_trace(spark, folder, Row(tenant=at.tenant, instance_name=at.instance_name), at.sessionid)
    assert _rows(session) == _rows(search.session_trace(log, at.tenant, at.instance_name, at.sessionid))
    for job in (jobs.pid_trace, jobs.session_trace, jobs.query_pid_stats, jobs.statements_active_window):
        assert job(spark, folder).count() > 0


def test_log_without_ids_has_the_same_rows(spark, folder, log):
    plain = jobs._plan(spark, folder).unnumbered_log()
    assert _rows(plain) == _rows(log.drop("log_id"))
    assert _rows(jobs.error_summary(spark, folder)) == _rows(reports.error_summary(log))
