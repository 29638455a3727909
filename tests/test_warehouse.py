"""The stored warehouse against the derived load plan, and its reload, drop and restart behaviour."""

import uuid

import pytest
from pyspark.sql import functions as F

from stmtvault.plans.loading import LoadPlan, load_ledger
from stmtvault.schema import LOAD_LEDGER_COLUMNS, LOG_COLUMNS
from stmtvault.session import scratch_path
from stmtvault.sources.tables import read_inputs
from stmtvault.warehouse import Warehouse


def _fresh(spark):
    return Warehouse(spark, scratch_path(spark, "wh"), prefix=f"t{uuid.uuid4().hex[:8]}_")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return read_inputs(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def loaded(spark, small):
    wh = _fresh(spark)
    wh.setup_instances(small.registrations)
    wh.open_requested_days(small.day_requests, audited=True)
    wh.apply_requests(small.requests, small.records, small.files)
    return wh


def test_stored_log_equals_derived(loaded, small):
    plan = LoadPlan(small)
    stored = loaded.log()
    assert _rows(stored, LOG_COLUMNS) == _rows(plan.log(), LOG_COLUMNS)
    assert _rows(loaded.load_ledger(), LOAD_LEDGER_COLUMNS) == _rows(plan.ledger(), LOAD_LEDGER_COLUMNS)
    dupes = stored.groupBy("tenant", "instance_name", "log_sample_time", "log_id").count().where("count > 1")
    assert dupes.count() == 0


def test_reapplying_changes_nothing(spark, loaded, small):
    before = _rows(loaded.log(), LOG_COLUMNS)
    assessed = loaded.apply_requests(small.requests, small.records, small.files)
    assert assessed.count() == 0
    assert _rows(loaded.log(), LOG_COLUMNS) == before


def test_restart_after_partial_run(spark, small):
    ordered = small.requests.orderBy("requested_at", "request_id").collect()
    cut = ordered[len(ordered) // 2]
    first = small.requests.where(
        (F.col("requested_at") < F.lit(cut.requested_at))
        | ((F.col("requested_at") == F.lit(cut.requested_at)) & (F.col("request_id") < F.lit(cut.request_id)))
    )
    wh = _fresh(spark)
    wh.setup_instances(small.registrations)
    wh.open_requested_days(small.day_requests)
    wh.apply_requests(first, small.records, small.files)
    wh.apply_requests(small.requests, small.records, small.files)
    plan = LoadPlan(small)
    assert _rows(wh.log(), LOG_COLUMNS) == _rows(plan.log(), LOG_COLUMNS)
    assert _rows(wh.load_ledger(), LOAD_LEDGER_COLUMNS) == _rows(plan.ledger(), LOAD_LEDGER_COLUMNS)


def test_batches_in_any_order(spark, small):
    late = small.requests.where(F.col("request_id") % 2 == 0)
    early = small.requests.where(F.col("request_id") % 2 == 1)
    wh = _fresh(spark)
    wh.setup_instances(small.registrations)
    wh.open_requested_days(small.day_requests)
    wh.apply_requests(late, small.records, small.files)
    wh.apply_requests(early, small.records, small.files)
    assert _rows(wh.log(), LOG_COLUMNS) == _rows(LoadPlan(small).log(), LOG_COLUMNS)


def test_drop_partition(spark, loaded):
    log = loaded.log()
    target = log.groupBy("tenant", "instance_name", "log_sample_time", "log_timestamp").count().orderBy("count").first()
    total = log.count()
    ledger = _rows(loaded.load_ledger(), LOAD_LEDGER_COLUMNS)
    for _ in range(2):
        loaded.drop_file_partition(target.tenant, target.instance_name, target.log_sample_time, target.log_timestamp)
    assert loaded.log().count() == total - target["count"]
    assert _rows(loaded.load_ledger(), LOAD_LEDGER_COLUMNS) == ledger


def test_setup_is_idempotent(spark, small):
    wh = _fresh(spark)
    first = _rows(wh.setup_instances(small.registrations), ["tenant", "instance_name", "created"])
    again = _rows(wh.setup_instances(small.registrations), ["tenant", "instance_name", "created"])
    assert first == again
    made = {(r.tenant, r.instance_name) for r in wh.created_instances().collect()}
    assert made == {(t, i) for t, i, c in first if c}
    assert all(t == t.strip() for t, _ in made)


def test_ledger_keeps_first_day_and_last_success(spark):
    import datetime as dt

    utc = dt.timezone.utc
    attempts = spark.createDataFrame(
        [
            (1, "x", "m", "f-1712570400", 1712570400, dt.date(2024, 4, 8), dt.datetime(2024, 4, 8, 1, tzinfo=utc), None, 6),
            (2, "x", "m", "f-1712570400", 1712570400, dt.date(2024, 4, 9), dt.datetime(2024, 4, 9, 1, tzinfo=utc), "BAD_VALUE", None),
            (3, "x", "m", "f-1712570400", 1712570400, dt.date(2024, 4, 8), dt.datetime(2024, 4, 10, 1, tzinfo=utc), "BAD_VALUE", None),
        ],
        "request_id bigint, tenant string, instance_name string, logfile_name string, log_timestamp bigint, "
        "log_sample_time date, requested_at timestamp, error string, accepted_rows bigint",
    )
    row = load_ledger(attempts).first()
    assert row.log_sample_time == dt.date(2024, 4, 8)
    assert row.errors == "BAD_VALUE" and row.load_count == 6
    assert row.log_load_time == dt.datetime(2024, 4, 10, 1, tzinfo=utc).astimezone().replace(tzinfo=None)


def test_day_outcomes_are_kept_across_calls(spark):
    import datetime as dt

    def asked(hour, day="2024-04-08"):
        return spark.createDataFrame(
            [("acme", "main", day, dt.datetime(2024, 4, 8, hour, tzinfo=dt.timezone.utc))],
            "tenant string, instance_name string, partition_name string, requested_at timestamp",
        )

    def outcome():
        return {r.partition_name: r.errors for r in wh.partition_ledger().collect()}

    wh = _fresh(spark)
    wh.create_tenant("acme")
    wh.open_requested_days(asked(1), audited=True)
    assert outcome() == {"2024-04-08": "NO_INSTANCE"}
    wh.create_instance("acme", "main")
    wh.open_requested_days(asked(2), audited=True)
    assert outcome() == {"2024-04-08": None}
    wh.open_requested_days(asked(3), audited=True)
    wh.open_requested_days(asked(4, "2024-04-09"))
    wh.open_requested_days(asked(5, "2024-04-09").union(asked(5, "2024-02-30")), audited=True)
    assert outcome() == {"2024-04-08": "DAY_EXISTS", "2024-04-09": "DAY_EXISTS", "2024-02-30": "BAD_DATE"}


def test_load_from_csv_files(spark, tmp_dir):
    """Made-up log files: one good, one with a short record whose quoted text holds a separator."""
    import datetime as dt
    import os

    from stmtvault.plans.sql_functions import register_search_functions
    from stmtvault.sources.csv_logs import log_file_path

    def write(name, *lines):
        path = log_file_path(tmp_dir, "acme", "main", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write("\n".join(["#".join("abcdefghijklmn"), *lines, ""]))

    line = "2024-04-08 10:00:01#ann#shop#101#10.0.0.1#s1#LOG#00000#1.5#{}##web#client backend#1"
    write("a-1712570400", line.format("select 1"), line.format("select 2"))
    write("a-1712571000", line.format('"select 4#5"').removesuffix("#1"))
    t0 = dt.datetime(2024, 4, 8, tzinfo=dt.timezone.utc)
    columns = "request_id bigint, tenant string, instance_name string, partition_name string, logfile_name string, log_base string, requested_at timestamp"
    names = ["a-1712570400", "a-1712571000", "a-1712571600"]
    requests = spark.createDataFrame([(i, "acme", "main", "2024-04-08", n, tmp_dir, t0) for i, n in enumerate(names)], columns)

    wh = _fresh(spark)
    wh.create_tenant("acme")
    register_search_functions(wh)
    wh.create_instance("acme", "main")
    wh.open_requested_days(requests.select("tenant", "instance_name", "partition_name", "requested_at"))
    found = {r.request_id: (r.error, r.accepted_rows) for r in wh.apply_csv_requests(requests).collect()}
    assert found == {0: (None, 2), 1: ("FIELD_COUNT", None), 2: ("FILE_NOT_FOUND", None)}
    assert [r.query for r in wh.log().orderBy("log_id").collect()] == ["select 1", "select 2"]
    # The functions cover an instance that was added after them.
    assert spark.sql("SELECT * FROM acme_select_pid('main', 101, DATE '2024-04-08')").count() == 2
    assert spark.sql("SELECT * FROM acme_select_pid('other', 101, DATE '2024-04-08')").count() == 0


def test_instance_logs_are_partitioned_tables(spark, loaded, small):
    table = "`{}`.`{}_log`".format
    empty = _fresh(spark)
    empty.setup_instances(small.registrations)
    tenant, instance = loaded.log().select("tenant", "instance_name").first()
    name = table(empty.tenant_db(tenant), instance)
    columns = spark.catalog.listColumns(name)
    assert len(columns) == 18 and [c.name for c in columns if c.isPartition] == ["log_sample_time", "log_timestamp"]
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 0 and spark.table(name).count() == 0
    name, own = table(loaded.tenant_db(tenant), instance), loaded.log().where(f"tenant = '{tenant}' and instance_name = '{instance}'")
    parts = {f"log_sample_time={r.log_sample_time}/log_timestamp={r.log_timestamp}" for r in own.select("log_sample_time", "log_timestamp").distinct().collect()}
    assert {r.partition for r in spark.sql(f"SHOW PARTITIONS {name}").collect()} == parts
    assert _rows(spark.table(name), spark.table(name).columns) == _rows(own, spark.table(name).columns)


def test_csv_texts_are_split_into_fields_once(spark, tmp_dir, monkeypatch):
    import os

    from stmtvault.sources.csv_logs import log_file_path

    path = log_file_path(f"{tmp_dir}/base", "acme", "main", "server-main-1712570400")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as fh:
        fh.write("#".join("h" * 14) + "\n" + "#" * 13 + "\n")
    requests = spark.createDataFrame([("acme", "main", "server-main-1712570400", f"{tmp_dir}/base")], "tenant string, instance_name string, logfile_name string, log_base string")
    monkeypatch.setattr(Warehouse, "apply_requests", lambda self, requests, records, files: records)
    records = _fresh(spark).apply_csv_requests(requests)
    assert records.count() == 1 and not any(f.endswith(".csv") for f in records.inputFiles())
