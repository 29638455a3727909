"""How the durations of each statement change from day to day, with exact percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATEMENT = ["tenant", "query_id"]
STATEMENT_DAY = [*STATEMENT, "log_sample_time"]


def exact_percentiles(rows: DataFrame, group: list[str], value: str, percents: list[int]) -> DataFrame:
    """Per group: `calls`, and for each percentage p the value at position ceil(p * calls / 100) in ascending order, as `p<p>`.

    `value` is a decimal with three places. Equal values are counted before anything is shuffled.
    They are then put into steps of three leading digits. The counts by step tell in which one
    each position lies, and only the values of that step are sorted.
    """
    thousandths = (F.col(value) * 1000).cast("long")
    digits = F.length(F.abs(thousandths).cast("string"))
    counted = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    counted = counted.withColumn("_unit", F.pow(F.lit(10.0), F.greatest(digits - 3, F.lit(0))).cast("long")).withColumn("_value", thousandths)
    counted = counted.withColumn("_step", F.expr("(_value div _unit) * _unit")).drop("_unit", "_value")
    by_step, before = Window.partitionBy(*group).orderBy("_step"), (Window.unboundedPreceding, -1)
    steps = counted.groupBy(*group, "_step").agg(F.sum("_n").alias("_in_step")).select(
        "*", F.coalesce(F.sum("_in_step").over(by_step.rowsBetween(*before)), F.lit(0)).alias("_before"),
        F.sum("_in_step").over(Window.partitionBy(*group)).alias("calls"),
    )
    position = lambda p: F.expr(f"(calls * {p} + 99) div 100")
    wanted = F.array(*[F.struct(F.lit(p).alias("_p"), position(p).alias("_at")) for p in percents])
    steps = steps.select(*group, "_step", "_before", "_in_step", "calls", F.inline(wanted)).where("_at > _before and _at <= _before + _in_step")
    within = Window.partitionBy(*group, "_step", "_p").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    found = counted.join(steps, [*group, "_step"]).withColumn("_upto", F.col("_before") + F.sum("_n").over(within))
    return found.where("_at <= _upto and _at > _upto - _n").groupBy(*group).agg(
        F.max("calls").alias("calls"), *[F.max(F.when(F.col("_p") == p, F.col(value))).alias(f"p{p}") for p in percents]
    )


def statement_latency_trend(log: DataFrame) -> DataFrame:
    """Median and 95th percentile duration per tenant, statement and day, and their ratios to the last day before that has the statement."""
    timed = log.where("duration is not null and query_id <> 0").select(*STATEMENT_DAY, "duration")
    days = exact_percentiles(timed, STATEMENT_DAY, "duration", [50, 95])
    by_day = Window.partitionBy(*STATEMENT).orderBy("log_sample_time")
    ratio = lambda p: (F.col(p).cast("double") / F.nullif(F.lag(p).over(by_day).cast("double"), F.lit(0.0))).alias(f"{p}_ratio")
    return days.select(*STATEMENT_DAY, "calls", "p50", "p95", F.lag("log_sample_time").over(by_day).alias("prev_day"), ratio("p50"), ratio("p95"))
