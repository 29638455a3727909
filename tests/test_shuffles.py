"""Texts of records are shuffled only where they have to be."""

import re

import pytest
from pyspark.sql import functions as F

from stmtvault import jobs, session
from stmtvault.operators import retries
from stmtvault.operators.records import distinct_records, file_summaries, numbered_records, type_records
from stmtvault.schema import FILE_KEY, INSTANCE_LOG_SCHEMA, RAW_RECORD_SCHEMA


@pytest.fixture(autouse=True)
def unknown_sizes(spark):
    """Spark can't tell beforehand that a table is small, as with summaries of large ones."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture
def records(spark):
    """Made-up records of two files, of which the second was shipped twice."""
    row = {f.name: None for f in RAW_RECORD_SCHEMA.fields} | {"tenant": "acme", "instance_name": "main", "field_count": 14}
    once = [row | {"logfile_name": "s-1712570400", "byte_offset": 10 * i, "query": f"a{i}"} for i in range(1, 4)]
    twice = [row | {"logfile_name": "s-1712571000", "byte_offset": 10 * i, "query": f"b{i}"} for i in range(1, 3)] * 2
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_RECORD_SCHEMA.fields) for r in once + twice], RAW_RECORD_SCHEMA)


def shuffled_with(spark, frame, column):
    """How many shuffles carry a column, by the plan before it has run."""
    plan = spark._jvm.PythonSQLUtils.explainString(frame.select("*")._jdf.queryExecution(), "formatted")
    return len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\n]*\b{column}#", plan))


def test_only_files_shipped_twice_are_shuffled(spark, records):
    found = distinct_records(records)
    assert sorted(r.query for r in found.collect()) == ["a1", "a2", "a3", "b1", "b2"]
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")
    assert re.search(r"BroadcastHashJoin[^\n]*LeftAnti", plan)


def test_numbering_shuffles_texts_once(spark, records):
    files = file_summaries(records).select(*FILE_KEY, "chunks")
    found = numbered_records(records, files)
    assert sorted((r.log_id % 10**9, r.query) for r in found.collect()) == [(1, "a1"), (1, "b1"), (2, "a2"), (2, "b2"), (3, "a3")]
    assert shuffled_with(spark, found, "query") == 1


def test_more_records_are_numbered_by_more_tasks(spark, records, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    many = records.selectExpr("*", "explode(sequence(0, 49)) as n").withColumn("byte_offset", F.expr("byte_offset * 100 + n")).drop("n")
    found = numbered_records(many, file_summaries(many, 20).select(*FILE_KEY, "chunks"), chunk_bytes=20)
    assert found.rdd.getNumPartitions() == 350 // 10
    assert sorted(r.log_id % 10**9 for r in found.collect()) == sorted([*range(1, 151), *range(1, 101)])


def test_fields_are_converted_once(spark, records):
    typed = type_records(records).select("duration", "error")
    plan = spark._jvm.PythonSQLUtils.explainString(typed._jdf.queryExecution(), "simple")
    # The error is judged by the converted value, so the text of a number is matched once.
    assert plan.count("RLIKE(duration#") == 1


@pytest.fixture
def empty_log(spark):
    return spark.createDataFrame([], f"tenant string, instance_name string, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in INSTANCE_LOG_SCHEMA)}")


def test_retries_are_found_in_a_stored_log_of_digests(spark, data_dir, monkeypatch):
    monkeypatch.setattr(retries, "error_recovery", lambda log: log)
    log = jobs.error_recovery(spark, f"{data_dir}/sf0.001")
    assert shuffled_with(spark, log, "query") == 0
    assert log.count() > 0 and log.where("length(query) > 44 or parameters is not null").count() == 0


def test_overlapping_pairs_are_found_from_stored_ranges(spark, data_dir):
    found = jobs.concurrent_statements(spark, f"{data_dir}/sf0.001")
    assert shuffled_with(spark, found, "log_id") > 0 and shuffled_with(spark, found, "byte_offset") == 0


def test_only_equal_texts_have_equal_digests(spark):
    texts = [("a", None), ("a", None), ("a", ""), ("a", "b"), ("ab", None), ("", "a"), (None, "a")]
    found = [r.query for r in retries.with_text_digests(spark.createDataFrame(texts, "query string, parameters string").coalesce(1)).collect()]
    assert found[0] == found[1] and len(set(found)) == 6 and found[6] is None
