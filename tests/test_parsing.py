import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stmtvault.functions.parsing import day_label, file_epoch, parse_duration, parse_integer, parse_log_time
from stmtvault.functions.text import like_pattern, literal_head, query_prefix, statement_kind

UTC = dt.timezone.utc


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first().r


def test_log_time_zones(spark):
    def at(text):
        got = _one(spark, parse_log_time, text)
        return None if got is None else got.astimezone(UTC).replace(tzinfo=None)

    base = dt.datetime(2024, 3, 11, 14, 40, 47, 931000)
    assert at("2024-03-11 14:40:47.931") == base
    assert at("2024-03-11 14:40:47.931 UTC") == base
    assert at("2024-03-11 14:40:47.931 GMT") == base
    assert at("2024-03-11 14:40:47.931 CEST") == base - dt.timedelta(hours=2)
    assert at("2024-03-11 14:40:47.931 CDT") == base + dt.timedelta(hours=5)
    assert at("2024-03-11 14:40:47.931 +02") == base - dt.timedelta(hours=2)
    assert at("2024-03-11 14:40:47.931 -03") == base + dt.timedelta(hours=3)
    assert at("2024-03-11 14:40:47.931 +05:30") == base - dt.timedelta(hours=5, minutes=30)
    assert at("2024-03-11 14:40:47") == base.replace(microsecond=0)
    assert at("2024-03-11 14:40:47.931 XST") is None
    assert at("2024-02-30 10:00:00") is None
    assert at("2024-03-11T14:40:47") is None
    assert at(None) is None


def test_numbers(spark):
    assert _one(spark, parse_duration, "1000.250") == Decimal("1000.250")
    assert _one(spark, parse_duration, "1.2345") == Decimal("1.235")
    assert _one(spark, parse_duration, "1.2344") == Decimal("1.234")
    assert _one(spark, parse_duration, "-3.250") == Decimal("-3.250")
    assert _one(spark, parse_duration, "1,5") is None
    assert _one(spark, lambda c: parse_integer(c, "int"), "12a7") is None
    assert _one(spark, lambda c: parse_integer(c, "int"), "3000000000") is None
    assert _one(spark, lambda c: parse_integer(c, "bigint"), "-6873421955170133233") == -6873421955170133233


def test_file_names_and_days(spark):
    assert _one(spark, file_epoch, "pglog-main-1712570400") == 1712570400
    assert _one(spark, file_epoch, "pglog-main-1710750034111") == 750034111
    assert _one(spark, file_epoch, "pglog-main-1712570400-old") is None
    assert _one(spark, file_epoch, "123") is None
    assert _one(spark, file_epoch, "x-9999999999") is None
    assert _one(spark, file_epoch, "x-5641980012") == 5641980012
    assert _one(spark, day_label, "2024-03-07") == dt.date(2024, 3, 7)
    for bad in ["2024-3-7", "2024/03/07", "2024-02-30", " 2024-03-07", "2024-03-07T00:00:00", "soon"]:
        assert _one(spark, day_label, bad) is None


def test_search_key_and_patterns(spark):
    long_query = "SELECT " + "x" * 1200
    key = _one(spark, query_prefix, long_query)
    assert len(key) == 1000 and key.startswith("select x")
    rows = spark.createDataFrame(
        [("delete from cartXline",), ("DELETE FROM cart_line WHERE id = 1",), (" begin",), ("50% off",), (None,)], "q string"
    ).withColumn("k", query_prefix(F.col("q")))

    def matches(text):
        return sorted(r.q for r in rows.where(F.like(F.col("k"), like_pattern(F.lit(text)))).collect())

    assert matches("DELETE FROM cart_line") == ["DELETE FROM cart_line WHERE id = 1", "delete from cartXline"]
    assert matches("DELETE FROM cart\\_line") == ["DELETE FROM cart_line WHERE id = 1"]
    assert matches("begin") == []
    assert matches("50\\") == []
    assert matches("50\\%") == ["50% off"]
    assert matches("\\d") == ["DELETE FROM cart_line WHERE id = 1", "delete from cartXline"]
    assert len(matches("")) == 4
    assert literal_head("cart\\_li%ne") == "cart_li"


def test_statement_kind(spark):
    kinds = spark.createDataFrame(
        [("  SELECT 1",), ("with x as (select 1) select * from x",), ("refresh materialized view v",), ("(select 1)",), (None,)],
        "q string",
    ).select(statement_kind(F.col("q")).alias("k"))
    assert [r.k for r in kinds.collect()] == ["select", "with", "other", "other", "other"]
