"""Whether failed statements succeed when they are tried again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtvault.operators.intervals import INSTANCE
from stmtvault.operators.sequences import first_copies
from stmtvault.schema import TARGET_KEY
from stmtvault.session import staged

STATEMENT = [*INSTANCE, "sessionid", "query", "parameters"]
# What `error_recovery` reads of a log.
COLUMNS = [*TARGET_KEY, "log_id", "log_time", "sessionid", "query", "parameters", "loglevel", "sqlstate", "duration", "appname"]


def with_text_digests(records: DataFrame) -> DataFrame:
    """Records with a SHA-256 digest of statement and bind values as `query`, equal for equal texts, and no `parameters`.

    Retries are found by comparing texts, and digests are much smaller to shuffle and store. Missing statements stay missing.
    """
    both = F.concat(F.sha2("query", 256), F.coalesce(F.sha2("parameters", 256), F.lit("")))
    return records.withColumns({"query": F.base64(F.unhex(F.sha2(both, 256))), "parameters": F.lit(None).cast("string")})


def error_recovery(log: DataFrame, within_s: int = 300) -> DataFrame:
    """Failures per application and status code: how many were retried, and how many got through, within `within_s` seconds.

    A later try is the same statement with the same bind values in the same session. It counts when it has
    failed itself, or has run: then it has a duration.

    Tries are put into stretches of `within_s`, each once for failures of its own stretch and once for those of the
    stretch before. Read backwards in time, the last try seen is the next one after each failure. Server
    clocks can go back, so that this one was written before the failure; only then are the tries of the stretch compared one by one.
    """
    within = within_s * 1_000_000
    failed = F.coalesce(F.col("loglevel") == "ERROR", F.lit(False))
    rows = first_copies(log).where(F.col("log_time").isNotNull() & F.col("sessionid").isNotNull() & F.col("query").isNotNull()).select(
        *STATEMENT, "log_id", "appname", "sqlstate", F.xxhash64(*STATEMENT).alias("_statement"), F.unix_micros("log_time").alias("_at"), failed.alias("failed"), "duration"
    )
    rows = rows.where("failed or duration is not null")
    # Few statements fail. Written first, their hashes are known to be small, so that the other rows aren't shuffled to find their tries.
    with_failures = staged(log.sparkSession, rows.where("failed").select("_statement").distinct(), "failures")
    # This is small as well; it is read several times.
    tries = rows.join(with_failures, "_statement", "left_semi").drop("duration", "_statement").checkpoint()
    stretch = F.floor(F.col("_at") / F.lit(within + 1))
    tries = tries.withColumn("_back", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("_stretch", stretch - F.col("_back"))

    backwards = Window.partitionBy(*STATEMENT, "_stretch").orderBy(F.desc("_at"), F.desc("log_id")).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.struct("_at", "log_id")
    following = tries.select(
        "*", F.last(seen, ignorenulls=True).over(backwards).alias("next_try"),
        F.last(F.when(~F.col("failed"), seen), ignorenulls=True).over(backwards).alias("next_success"),
    ).where("failed and _back = 0")
    near = lambda c: F.coalesce(F.col(f"{c}._at") - F.col("_at") <= within, F.lit(False))
    older = lambda c: near(c) & (F.col(f"{c}.log_id") < F.col("log_id"))
    following = following.withColumn("_unclear", older("next_try") | older("next_success"))
    columns = [*INSTANCE, "appname", "sqlstate"]
    clear = following.where("not _unclear").select(
        *columns, near("next_try").alias("retried"), F.when(near("next_success"), F.col("next_success._at") - F.col("_at")).alias("recovery_us")
    )

    other = tries.select(*[F.col(c).alias(f"_{c}") for c in (*STATEMENT, "_stretch", "_at", "log_id", "failed")])
    same = F.lit(True)
    for c in (*STATEMENT, "_stretch"):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    later = (F.col("_log_id") > F.col("log_id")) & F.col("__at").between(F.col("_at"), F.col("_at") + within)
    unclear = following.where("_unclear").join(other, same & later, "left").groupBy(*columns, "log_id").agg(
        F.count("_log_id").alias("tries"), F.min(F.when(~F.col("_failed"), F.col("__at") - F.col("_at"))).alias("recovery_us")
    )
    return clear.union(unclear.select(*columns, F.col("tries") > 0, "recovery_us")).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("failures"), F.count_if("retried").alias("retried"), F.count("recovery_us").alias("recovered"),
        F.max("recovery_us").alias("max_recovery_us"),
    )
