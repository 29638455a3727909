"""The stored warehouse: one log of all instances, seen through one database per tenant.

Layout, all created with Spark SQL DDL:

* `<prefix>logs_meta.log` — the rows of every instance log, partitioned by tenant,
  instance, the caller's day and then by file, so that a batch of loads over any number
  of instances is one write, and a search reads only the folders of its instance and day;
* `<prefix>logs_meta.load_attempts` and `day_attempts` — append-only ledgers of every load
  and every day-opening request; the load ledger and partition ledger are their latest
  state per key;
* `<prefix>logs_meta.log_archive` — rows of days past their retention, moved out of the log,
  in a folder for each tenant;
* `<prefix>logs_meta.open_days` — the registry of days opened for loading;
* `<prefix><tenant>_logs` — the tenant's database. Each `<instance>_log` is a table over that
  instance's folder of the log, partitioned by day and file; a load adds its partitions there.
  `load_attempts`, `day_attempts` and `log_archive` are views of the tenant's part of those tables.

Loads are set operations (see `stmtvault.plans.loading`): a batch of requests
is assessed in one job, the winning file of each touched partition is written
with a dynamic partition overwrite, and the attempts are appended last, so a
batch that stops part way is repaired by applying it again.
"""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stmtvault.functions.parsing import day_label
from stmtvault.operators.records import DEFAULT_CHUNK_BYTES, file_summaries, with_query_prefix
from stmtvault.plans import loading, provisioning, retention
from stmtvault.plans.sql_functions import register_search_functions
from stmtvault.schema import (
    DAY_ATTEMPT_SCHEMA,
    FILE_KEY,
    INSTANCE_LOG_COLUMNS,
    INSTANCE_LOG_SCHEMA,
    INSTANCE_PARTITION,
    LOAD_ATTEMPT_SCHEMA,
    LOG_COLUMNS,
    OPEN_DAY_SCHEMA,
    TARGET_KEY,
)
from stmtvault.session import staged
from stmtvault.sources.csv_logs import list_csv_logs, read_csv_logs

# What callers see of an instance log: all but the search key.
TABLE_COLUMNS = T.StructType([f for f in INSTANCE_LOG_SCHEMA if f.name != "query_prefix"])
# Partitions named in one statement at most.
PARTITIONS_PER_STATEMENT = 1000


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _name_ok(name: str | None) -> bool:
    return name is not None and re.fullmatch(r"[a-z_][a-z0-9_]*", name) is not None


def _by_instance(targets: list[tuple]) -> dict[tuple[str, str], list[tuple]]:
    """The (day, file epoch) partitions of each instance."""
    found = defaultdict(list)
    for tenant, instance, *part in targets:
        found[tenant, instance].append(part)
    return found


def _spec(part: tuple, owner: str = "") -> str:
    day, epoch = part
    return f"PARTITION ({owner}log_sample_time = DATE '{day.isoformat()}', log_timestamp = {int(epoch)})"


class Warehouse:
    """A statement-log warehouse rooted at a shared folder.

    `prefix` is put before every database name so that several warehouses can
    share one catalog (for example one per test).
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.meta_db = f"{prefix}logs_meta"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.meta_db}` LOCATION '{self.root}/logs_meta'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self._meta('open_days')} (tenant string, {_ddl(OPEN_DAY_SCHEMA)}) USING parquet")
        # A load only needs the attempts for its own days.
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._meta('load_attempts')} ({_ddl(LOAD_ATTEMPT_SCHEMA)}) USING parquet PARTITIONED BY (log_sample_time)"
        )
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self._meta('day_attempts')} ({_ddl(DAY_ATTEMPT_SCHEMA)}) USING parquet")
        # Writes replace only the partitions that they bring rows for.
        for table, columns in ((self.log_table, INSTANCE_LOG_SCHEMA), (self._meta("log_archive"), TABLE_COLUMNS)):
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} (tenant string, instance_name string, {_ddl(columns)}) "
                "USING parquet OPTIONS ('partitionOverwriteMode' = 'dynamic') "
                f"PARTITIONED BY ({', '.join(TARGET_KEY)})"
            )

    # -- names ---------------------------------------------------------------

    def tenant_db(self, tenant: str) -> str:
        if not _name_ok(tenant):
            raise ValueError(f"unusable tenant name: {tenant!r}")
        return f"{self.prefix}{tenant}_logs"

    def _meta(self, table: str) -> str:
        return f"`{self.meta_db}`.`{table}`"

    def _instance_log(self, tenant: str, instance: str) -> str:
        return f"`{self.tenant_db(tenant)}`.`{instance}_log`"

    @property
    def log_table(self) -> str:
        """The table that holds the rows of every instance log."""
        return self._meta("log")

    def has_tenant(self, tenant: str) -> bool:
        return _name_ok(tenant) and self.spark.catalog.databaseExists(self.tenant_db(tenant))

    def has_instance(self, tenant: str, instance: str) -> bool:
        return (
            self.has_tenant(tenant)
            and _name_ok(instance)
            and self.spark.catalog.tableExists(f"{self.tenant_db(tenant)}.{instance}_log")
        )

    def tenants(self) -> list[str]:
        pre, suf = self.prefix, "_logs"
        names = [db.name for db in self.spark.catalog.listDatabases()]
        return sorted(n[len(pre):-len(suf)] for n in names if n.startswith(pre) and n.endswith(suf) and n != self.meta_db)

    def instances(self, tenant: str) -> list[str]:
        tables = self.spark.catalog.listTables(self.tenant_db(tenant))
        return sorted(t.name[: -len("_log")] for t in tables if t.name.endswith("_log") and not t.isTemporary)

    # -- setup ---------------------------------------------------------------

    def create_tenant(self, tenant: str) -> bool:
        """Create the tenant's database with two empty ledgers and an empty archive; False if it already existed."""
        db = self.tenant_db(tenant)
        existed = self.spark.catalog.databaseExists(db)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{tenant}_logs'")
        for table in ("load_attempts", "day_attempts", "log_archive"):
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS `{db}`.`{table}` AS SELECT * FROM {self._meta(table)} WHERE tenant = '{tenant}'"
            )
        return not existed

    def create_instance(self, tenant: str, instance: str) -> bool:
        """Create the empty log of one instance, partitioned by day and file; False if it already existed."""
        if not _name_ok(instance):
            raise ValueError(f"unusable instance name: {instance!r}")
        existed = self.has_instance(tenant, instance)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._instance_log(tenant, instance)} ({_ddl(TABLE_COLUMNS)}) USING parquet "
            f"PARTITIONED BY ({', '.join(INSTANCE_PARTITION)}) LOCATION '{self.root}/logs_meta/log/tenant={tenant}/instance_name={instance}'"
        )
        return not existed

    def setup_tenants(self, registrations: DataFrame) -> DataFrame:
        """Create a database for every usable tenant named in the registrations."""
        report = provisioning.tenants(registrations)
        for row in report.where("valid").select("tenant").collect():
            self.create_tenant(row.tenant)
        return report

    def setup_instances(self, registrations: DataFrame) -> DataFrame:
        """Create a log for every usable registered (tenant, instance) pair."""
        self.setup_tenants(registrations)
        report = provisioning.instances(registrations)
        for row in report.where("created").select("tenant", "instance_name").collect():
            self.create_instance(row.tenant, row.instance_name)
        return report

    def onboard_instances(self, registrations: DataFrame) -> DataFrame:
        """Set up each registered instance so that its tenant can search it at once: database, log and search functions.

        Returns one row per registration: what it created, and how many instances its tenant's functions
        reach right after it. What exists already stays as it is.
        """
        tenants = self.spark.createDataFrame([(t,) for t in self.tenants()], "tenant string")
        # Kept, as it would read differently once the tables are there.
        report = staged(self.spark, provisioning.onboarding(registrations, tenants, self.created_instances()), "onboarding")
        for row in report.where("tenant_created").select("_tenant").collect():
            self.create_tenant(row._tenant)
        for row in report.where("table_created").select("_tenant", "_instance").collect():
            self.create_instance(row._tenant, row._instance)
        named = report.where("searchable_instances is not null").select("_tenant").distinct().collect()
        register_search_functions(self, [row._tenant for row in named])
        return report.drop("_tenant", "_instance")

    # -- days ----------------------------------------------------------------

    def open_days(self) -> DataFrame:
        return self.spark.table(self._meta("open_days"))

    def created_instances(self) -> DataFrame:
        rows = [(t, i) for t in self.tenants() for i in self.instances(t)]
        return self.spark.createDataFrame(rows, "tenant string, instance_name string")

    def open_requested_days(self, day_requests: DataFrame, audited: bool = False) -> DataFrame:
        """Open the days named by the requests, for instances that exist.

        Days already open stay as they are. With `audited`, every request of a
        known tenant is also appended to that tenant's day ledger. Returns the
        registry of open days.
        """
        attempts = provisioning.judged_day_requests(day_requests, self.created_instances(), self.open_days())
        if audited:
            # Written first: once the days are open, the same requests would be judged differently.
            tenants = self.spark.createDataFrame([(t,) for t in self.tenants()], "tenant string")
            rows = attempts.join(tenants, "tenant", "left_semi").select(*DAY_ATTEMPT_SCHEMA.fieldNames())
            rows.write.insertInto(self._meta("day_attempts"))
        opening = attempts.groupBy("tenant", "instance_name", "day").agg(
            F.min(F.when(F.col("error").isNull(), F.col("requested_at"))).alias("opened_at"), F.count(F.lit(1)).alias("requests")
        )
        opening.where(F.col("opened_at").isNotNull()).select("tenant", *OPEN_DAY_SCHEMA.fieldNames()).write.insertInto(
            self._meta("open_days")
        )
        return self.open_days()

    def partition_ledger(self) -> DataFrame:
        """Latest outcome per (tenant, instance, partition name) over all recorded day requests."""
        return provisioning.partition_ledger(self.spark.table(self._meta("day_attempts")))

    # -- loading -------------------------------------------------------------

    def attempts(self) -> DataFrame:
        """Every recorded load attempt, of all tenants."""
        return self.spark.table(self._meta("load_attempts")).select(*LOAD_ATTEMPT_SCHEMA.fieldNames())

    def load_ledger(self) -> DataFrame:
        return loading.load_ledger(self.attempts())

    def log(self) -> DataFrame:
        """The stored rows of every instance log, with their owner, without the search key."""
        return self.spark.table(self.log_table).select(*LOG_COLUMNS)

    def apply_csv_requests(self, requests: DataFrame) -> DataFrame:
        """Apply load requests to the CSV files under their `log_base` folders, which must exist.

        Only the requested files are read. The driver handles their paths, never their rows.
        """
        bases = [r.log_base for r in requests.select("log_base").distinct().collect()]
        files = list_csv_logs(self.spark, bases)
        wanted = files.join(requests.select(*FILE_KEY), FILE_KEY, "left_semi").select("file_path").collect()
        # A load goes over its records twice; the texts are split into fields once.
        records = staged(self.spark, read_csv_logs(self.spark, [r.file_path for r in wanted]), "records")
        return self.apply_requests(requests, records, files)

    def apply_requests(
        self,
        requests: DataFrame,
        records: DataFrame,
        files: DataFrame,
        chunk_bytes: int = DEFAULT_CHUNK_BYTES,
    ) -> DataFrame:
        """Apply a batch of load requests; returns the assessed requests of the batch.

        Requests already recorded are skipped, so applying a batch twice, or
        again after a stop, changes nothing more. A partition touched by the
        batch is rewritten only when its last successful request, over
        everything recorded so far and this batch, belongs to this batch; so
        batches may even arrive out of order. Rows are written before the
        attempts are recorded: a stop in between leaves requests unrecorded,
        and applying them again rewrites their partitions whole.
        """
        # All attempts for a partition, or by a request, name the same day.
        named = [r.day for r in requests.select(day_label("partition_name").alias("day")).distinct().collect() if r.day]
        recorded = self.attempts().where(F.col("log_sample_time").isin(named) | F.col("log_sample_time").isNull())
        done = recorded.select("request_id")
        batch = requests.join(done, "request_id", "left_anti")
        # The span of the batch's file names lets the scan skip the records of other files.
        span = batch.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in FILE_KEY for f in (F.min, F.max)]).first()
        for c in FILE_KEY:
            records = records.where(F.col(c).between(F.lit(span[f"min_{c}"]), F.lit(span[f"max_{c}"])))
        wanted = records.join(F.broadcast(batch.select(*FILE_KEY).distinct()), FILE_KEY, "left_semi")
        days = self.open_days().select("tenant", "instance_name", "day", "opened_at")
        assessed = loading.assess_requests(batch, files, days, file_summaries(wanted, chunk_bytes))
        assessed = staged(self.spark, assessed, "assessed")

        history = recorded.withColumn("_new", F.lit(False))
        current = assessed.select(*LOAD_ATTEMPT_SCHEMA.fieldNames()).withColumn("_new", F.lit(True))
        touched = current.where(F.col("log_timestamp").isNotNull() & F.col("log_sample_time").isNotNull()).select(
            *TARGET_KEY
        ).distinct()
        contenders = history.unionByName(current).join(touched, TARGET_KEY, "left_semi")
        latest = Window.partitionBy(*TARGET_KEY).orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
        winners = (
            contenders.where(F.col("error").isNull())
            .withColumn("_rank", F.row_number().over(latest))
            .where("_rank = 1 AND _new")
            .select("request_id")
        )
        chosen = assessed.join(winners, "request_id", "left_semi")
        rows = with_query_prefix(loading.log_rows(records, chosen, chunk_bytes))
        ordered = rows.sortWithinPartitions(*TARGET_KEY, "pid", "log_time", "log_id")
        stored = [c for c in INSTANCE_LOG_COLUMNS if c not in TARGET_KEY]
        ordered.select(*stored, *TARGET_KEY).write.insertInto(self.log_table, overwrite=True)
        self._add_partitions(chosen.where("accepted_rows > 0").select(*TARGET_KEY).distinct().collect())

        # A file without records brings no rows to replace those of an earlier load.
        held = contenders.where("accepted_rows > 0").select(*TARGET_KEY)
        emptied = chosen.where("accepted_rows = 0").select(*TARGET_KEY).join(held, TARGET_KEY, "left_semi")
        self._drop_partitions(emptied.collect())

        # One file for each day, with the partition column last.
        attempts = assessed.select(*[c for c in LOAD_ATTEMPT_SCHEMA.fieldNames() if c != "log_sample_time"], "log_sample_time")
        attempts.repartition("log_sample_time").write.insertInto(self._meta("load_attempts"))
        return assessed

    def drop_file_partition(self, tenant: str, instance: str, day, log_timestamp: int) -> None:
        """Remove one file's rows from an instance log; nothing happens when absent. The ledger is untouched."""
        if self.has_instance(tenant, instance):
            self._drop_partitions([(tenant, instance, day, log_timestamp)])

    def remove_outdated_copies(self) -> DataFrame:
        """Remove the rows of files that were later loaded again under another day; returns the removed partitions.

        The ledger is untouched. Running it again, or after a stop, removes what is left.
        """
        stored = self.log().groupBy(*TARGET_KEY).agg(F.count(F.lit(1)).alias("rows"))
        outdated = staged(self.spark, retention.outdated_copies(self.attempts(), stored), "outdated")
        self._drop_partitions(outdated.select("tenant", "instance_name", "removed_day", "log_timestamp").collect())
        return outdated

    def archive(self) -> DataFrame:
        """The archived rows of every instance log."""
        return self.spark.table(self._meta("log_archive")).select(*LOG_COLUMNS)

    def archive_days(self, before: date) -> DataFrame:
        """Move the days before a date from the instance logs to the archives of their tenants; returns the moved days.

        A day leaves its log only once all its files read back equal from the archive; otherwise it stays, and
        is not returned. Both ledgers are untouched, so a backfill doesn't load archived files again. After a
        stop, running it again moves the rest. A file loaded again into an archived day replaces its archived rows.
        """
        old = self.log().where(F.col("log_sample_time") < F.lit(before))
        moving = staged(self.spark, retention.partition_digests(old), "archiving")
        old.select(*[c for c in LOG_COLUMNS if c not in TARGET_KEY], *TARGET_KEY).write.insertInto(self._meta("log_archive"), overwrite=True)
        copied = self.archive().where(F.col("log_sample_time") < F.lit(before)).join(moving.select(*TARGET_KEY), TARGET_KEY, "left_semi")
        moved = staged(self.spark, retention.complete_days(moving, retention.partition_digests(copied)), "archived")
        self._drop_partitions(moved.select(*TARGET_KEY).collect())
        return retention.archived_days(moved)

    def _drop_partitions(self, targets: list[tuple]) -> None:
        for (tenant, instance), parts in _by_instance(targets).items():
            for some in batched(parts, PARTITIONS_PER_STATEMENT):
                for table, owner in (
                    (self._instance_log(tenant, instance), ""),
                    (self.log_table, f"tenant = '{tenant}', instance_name = '{instance}', "),
                ):
                    self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(_spec(part, owner) for part in some)}")

    def _add_partitions(self, targets: list[tuple]) -> None:
        """Make written partitions known to the tables of their instances."""
        for (tenant, instance), parts in _by_instance(targets).items():
            table = self._instance_log(tenant, instance)
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(_spec, parts))}")
            # Files of a partition that was there before have been replaced.
            self.spark.catalog.refreshTable(table)
