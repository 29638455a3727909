"""Diagnostics over the loaded log: lock-wait chains and unusual statement durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtvault.operators.intervals import DEFAULT_BUCKET_US, INSTANCE, covering_buckets, looked_up

# "process <pid> still waiting for <mode> on <object> after <ms> ms"
WAIT_PATTERN = r"^process (\d+) still waiting for (\S+) on (.+?) after ([0-9.]+) ms"


def lock_waits(log: DataFrame) -> DataFrame:
    """Lock-wait messages: who waited, for what, since when."""
    q = F.col("query")
    waits = log.where(q.rlike(WAIT_PATTERN)).select(
        *INSTANCE,
        "log_sample_time",
        F.col("log_id").alias("wait_log_id"),
        F.regexp_extract(q, WAIT_PATTERN, 1).try_cast("int").alias("waiter_pid"),
        F.regexp_extract(q, WAIT_PATTERN, 2).alias("lock_mode"),
        F.regexp_extract(q, WAIT_PATTERN, 3).alias("lock_object"),
        F.regexp_extract(q, WAIT_PATTERN, 4).try_cast("decimal(18,3)").alias("wait_ms"),
        F.unix_micros("log_time").alias("_seen_us"),
    )
    return waits.withColumn("_since_us", F.col("_seen_us") - (F.col("wait_ms") * F.lit(1000)).cast("long"))


def lock_wait_edges(log: DataFrame) -> DataFrame:
    """Every wait message with the process ahead of it in the queue for the same lock.

    A process that was already waiting for the same object when this wait began is ahead of it;
    of several, the last to join the queue is next in line. The messages don't name who holds a
    lock, so a wait with nobody ahead has a null holder; so has one without a time. Waits for a
    busy lock only meet those of the same stretch of time.
    """
    waits = lock_waits(log)
    ahead = waits.select(
        *INSTANCE, "lock_object", F.col("waiter_pid").alias("_pid"), F.col("wait_log_id").alias("_id"),
        F.col("_since_us").alias("_from"), F.col("_seen_us").alias("_to"), (F.col("_seen_us") + 1).alias("_past"),
    )
    ahead = covering_buckets(ahead, "_from", "_past", DEFAULT_BUCKET_US)
    joining = looked_up(waits, "_since_us", ahead, DEFAULT_BUCKET_US)
    behind = joining.join(ahead, [*INSTANCE, "lock_object", "_level", "_bucket"]).where(
        (F.col("_pid") != F.col("waiter_pid")) & (F.col("_from") < F.col("_since_us")) & (F.col("_since_us") <= F.col("_to"))
    )
    key = [*INSTANCE, "log_sample_time", "wait_log_id"]
    last = F.max(F.struct("_from", "_id", "_pid"))
    found = behind.groupBy(*key).agg(last.alias("_last")).select(
        *key, F.col("_last._pid").alias("holder_pid"), F.col("_last._id").alias("holder_log_id")
    )
    return waits.join(found, key, "left")


def lock_wait_chains(log: DataFrame) -> DataFrame:
    """Chains of waiting processes: each wait with the process at the head of its chain.

    A wait of W on H continues into H's own wait when H was waiting at the
    moment W's wait began. Chains are followed one link per join until none
    extends; each round is one join of the waits with themselves on
    (instance, holder = waiter), and a link back to a process already in the
    chain stops it. A wait whose holder is unknown is a chain of depth 0.
    """
    edges = lock_wait_edges(log).checkpoint(eager=True)
    nxt = edges.where(F.col("holder_pid").isNotNull()).select(
        *[F.col(c).alias(f"_n_{c}") for c in INSTANCE],
        F.col("waiter_pid").alias("_n_waiter"),
        F.col("holder_pid").alias("_n_holder"),
        F.col("_since_us").alias("_n_since"),
        F.col("_seen_us").alias("_n_seen"),
    )
    chains = edges.withColumn("root_pid", F.col("holder_pid")).withColumn("depth", F.col("holder_pid").isNotNull().cast("int")).withColumn(
        "_path", F.array("waiter_pid", "holder_pid")
    )
    while True:
        step = chains.join(
            nxt,
            [F.col(c) == F.col(f"_n_{c}") for c in INSTANCE] + [
                F.col("root_pid") == F.col("_n_waiter"),
                F.col("_n_since") <= F.col("_since_us"),
                F.col("_since_us") <= F.col("_n_seen"),
                ~F.array_contains(F.col("_path"), F.col("_n_holder")),
            ],
            "left",
        )
        grown = (
            step.groupBy(*[c for c in chains.columns])
            .agg(F.min("_n_holder").alias("_next"))
        )
        chains = grown.select(
            *[c for c in chains.columns if c not in ("root_pid", "depth", "_path")],
            F.coalesce("_next", "root_pid").alias("root_pid"),
            (F.col("depth") + F.when(F.col("_next").isNotNull(), 1).otherwise(0)).alias("depth"),
            F.when(F.col("_next").isNotNull(), F.concat("_path", F.array("_next"))).otherwise(F.col("_path")).alias("_path"),
            F.col("_next").isNotNull().alias("_grew"),
        )
        # Cut the lineage each round; the checkpoint goes to the shared checkpoint folder.
        chains = chains.checkpoint(eager=True)
        done = chains.where("_grew").isEmpty()
        chains = chains.drop("_grew")
        if done:
            break
    return chains.select(
        *INSTANCE, "log_sample_time", "wait_log_id", "waiter_pid", "lock_mode", "lock_object", "wait_ms",
        "holder_pid", "holder_log_id", "root_pid", "depth",
    )


# From the narrowest group of statements to all of them: what a duration is compared with.
COMPARED_WITH = ([*INSTANCE, "query_id", "hour_of_day"], [*INSTANCE, "query_id"], ["query_id"], [])
# Spread of log durations below which a difference means nothing: about 10 %.
LEAST_SPREAD = 0.1


def duration_anomalies(log: DataFrame, threshold: float = 3.5, min_calls: int = 20) -> DataFrame:
    """Statements far slower than is normal for their fingerprint, instance and hour of day.

    Normal is the median log duration, with the distance between its quartiles as the spread,
    both from mergeable quantile sketches. Every timed statement is judged: against its
    fingerprint, instance and UTC hour where these have at least `min_calls` calls, else against
    its fingerprint on the instance, then anywhere, and at last against all statements.
    `calls` is the size of the group used.
    """
    timed = log.where(F.col("duration") > 0).withColumn(
        "hour_of_day", (F.floor(F.unix_micros("log_time") / F.lit(3_600_000_000)) % 24).cast("int")
    ).withColumn("_ld", F.log(F.col("duration").cast("double")))
    usual = F.struct(F.count(F.lit(1)).alias("calls"), F.percentile_approx("_ld", [0.25, 0.5, 0.75], 10_000).alias("q"))
    scored = timed
    for i, group in enumerate(COMPARED_WITH):
        level = timed.groupBy(*group).agg(usual.alias(f"_g{i}"))
        if group:
            scored = scored.join(level.where(F.col(f"_g{i}.calls") >= min_calls), group, "left")
        else:
            scored = scored.join(F.broadcast(level), F.lit(True), "left")  # one row
    group = F.coalesce(*[F.col(f"_g{i}") for i in range(len(COMPARED_WITH))])
    spread = F.greatest((group["q"][2] - group["q"][0]) / 1.349, F.lit(LEAST_SPREAD))
    return scored.withColumn("score", (F.col("_ld") - group["q"][1]) / spread).where(F.col("score") > threshold).select(
        *INSTANCE, "log_sample_time", "log_id", "query_id", "hour_of_day", "duration",
        F.exp(group["q"][1]).alias("typical_ms"), group["calls"].alias("calls"), "score",
    )
