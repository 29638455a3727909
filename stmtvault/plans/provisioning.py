"""Which tenants, instances and days exist, derived from the callers' requests.

Setting up a tenant or instance is idempotent, so its outcome depends only on the
set of requests, not their order: the plans below are plain aggregations.
Opening a day depends on order only through "was it already open", which the
first qualifying request decides.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtvault.functions.parsing import day_label, is_identifier, utc_date
from stmtvault.schema import BAD_DATE, DAY_EXISTS, NO_INSTANCE


def tenants(registrations: DataFrame) -> DataFrame:
    """One row per distinct lower-cased tenant text: whether it is usable, when first asked for, how often."""
    return (
        registrations.select(F.lower("tenant").alias("tenant"), "requested_at")
        .groupBy("tenant")
        .agg(F.min("requested_at").alias("first_requested_at"), F.count(F.lit(1)).alias("calls"))
        .select("tenant", is_identifier(F.col("tenant")).alias("valid"), "first_requested_at", "calls")
    )


def valid_tenants(registrations: DataFrame) -> DataFrame:
    return tenants(registrations).where("valid").select("tenant")


def instances(registrations: DataFrame) -> DataFrame:
    """One row per distinct lower-cased (tenant, instance) pair; `created` when both names are usable."""
    pairs = registrations.select(
        F.lower("tenant").alias("tenant"), F.lower("instance_name").alias("instance_name"), "requested_at"
    )
    return (
        pairs.groupBy("tenant", "instance_name")
        .agg(F.count(F.lit(1)).alias("calls"), F.min("requested_at").alias("first_requested_at"))
        .select(
            "tenant",
            "instance_name",
            (is_identifier(F.col("tenant")) & is_identifier(F.col("instance_name"))).alias("created"),
            "calls",
            "first_requested_at",
        )
    )


def created_instances(registrations: DataFrame) -> DataFrame:
    return instances(registrations).where("created").select("tenant", "instance_name")


def onboarding(registrations: DataFrame, known_tenants: DataFrame, known_instances: DataFrame) -> DataFrame:
    """What each registration creates, applied one at a time in (requested_at, reg_id) order, and how many logs its tenant then has.

    The first registration of a usable name that isn't known yet creates it. `_tenant` and `_instance` are the
    names in lower case. `searchable_instances` is NULL for an unusable tenant name. `reg_id` must be unique.
    """
    calls = registrations.select(
        "reg_id", "tenant", "instance_name", F.lower("tenant").alias("_tenant"), F.lower("instance_name").alias("_instance"),
        "requested_at", utc_date("requested_at").alias("_day"),
    )

    def creating(names: list[str], known: DataFrame, flag: str) -> DataFrame:
        usable = calls.where(reduce(and_, [is_identifier(name) for name in names]))
        first = usable.groupBy(*names).agg(F.min(F.struct("requested_at", "reg_id")).alias("_first"))
        return first.join(known.toDF(*names), names, "left_anti").select("_first.reg_id", F.lit(True).alias(flag))

    flagged = calls.join(creating(["_tenant"], known_tenants, "tenant_created"), "reg_id", "left").join(
        creating(["_tenant", "_instance"], known_instances, "table_created"), "reg_id", "left"
    ).fillna(False, ["tenant_created", "table_created"])
    # Logs are counted within each day and then over the days, so that one tenant's registrations needn't meet in one task.
    made = F.count_if("table_created")
    earlier = Window.partitionBy("_tenant").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    known = known_instances.groupBy(F.col("tenant").alias("_tenant")).agg(F.count(F.lit(1)).alias("_known"))
    days = flagged.groupBy("_tenant", "_day").agg(made.alias("_made")).join(known, "_tenant", "left").select(
        "_tenant", "_day", (F.coalesce(F.sum("_made").over(earlier), F.lit(0)) + F.coalesce("_known", F.lit(0))).alias("_before")
    )
    so_far = Window.partitionBy("_tenant", "_day").orderBy("requested_at", "reg_id").rowsBetween(Window.unboundedPreceding, 0)
    reach = F.when(is_identifier(F.col("_tenant")), F.col("_before") + F.col("_inside"))
    return flagged.withColumn("_inside", made.over(so_far)).join(days, ["_tenant", "_day"]).select(
        "reg_id", "tenant", "instance_name", "tenant_created", "table_created", reach.alias("searchable_instances"), "_tenant", "_instance"
    )


def _day_attempts(day_requests: DataFrame) -> DataFrame:
    return day_requests.select(
        F.lower("tenant").alias("tenant"),
        F.lower("instance_name").alias("instance_name"),
        "partition_name",
        day_label(F.col("partition_name")).alias("day"),
        "requested_at",
    )


def open_days(day_requests: DataFrame, registrations: DataFrame) -> DataFrame:
    """Days opened for loading: one row per (tenant, instance, day) with its first qualifying request.

    A request qualifies when its day is exactly a real `YYYY-MM-DD` date and its
    instance was created; later requests for an open day change nothing.
    """
    attempts = _day_attempts(day_requests).where(F.col("day").isNotNull())
    qualifying = attempts.join(created_instances(registrations), ["tenant", "instance_name"], "left_semi")
    return qualifying.groupBy("tenant", "instance_name", "day").agg(
        F.min("requested_at").alias("opened_at"), F.count(F.lit(1)).alias("requests")
    )


def judged_day_requests(day_requests: DataFrame, known_instances: DataFrame, opened: DataFrame) -> DataFrame:
    """Day requests with their outcome: lower-cased names, `day`, `requested_at` and `error`.

    Errors: BAD_DATE for a malformed or impossible date, NO_INSTANCE for an instance that
    does not exist, DAY_EXISTS when the day was open before this request, which it was when
    it is in `opened` or an earlier request of the same batch opened it. NULL when this
    request opens the day.
    """
    key = ["tenant", "instance_name", "day"]
    known = known_instances.select("tenant", "instance_name").withColumn("_known", F.lit(True))
    before = opened.select(*key).distinct().withColumn("_open", F.lit(True))
    flagged = _day_attempts(day_requests).join(known, key[:2], "left").join(before, key, "left")
    nth = F.row_number().over(Window.partitionBy(*key).orderBy("requested_at"))
    error = (
        F.when(F.col("day").isNull(), F.lit(BAD_DATE))
        .when(F.col("_known").isNull(), F.lit(NO_INSTANCE))
        .when(F.col("_open").isNotNull() | (F.col("_nth") > 1), F.lit(DAY_EXISTS))
    )
    return flagged.withColumn("_nth", nth).select("tenant", "instance_name", "partition_name", "day", "requested_at", error.alias("error"))


def partition_ledger(attempts: DataFrame) -> DataFrame:
    """Per (tenant, instance, partition name) the time and error of its last recorded request."""
    # Of requests made at the same moment, the one that opened the day came first.
    order = F.struct("requested_at", F.col("error").isNotNull())
    return attempts.groupBy("tenant", "instance_name", "partition_name").agg(
        F.max("requested_at").alias("partition_created_at"), F.max_by("error", order).alias("errors")
    )
