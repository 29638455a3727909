"""Onboarding, cleanup of outdated copies and the archive, on a small made-up log and against plain Python."""

import datetime as dt
import itertools
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stmtvault.schema import CSV_FIELDS, LOG_COLUMNS, RAW_RECORD_SCHEMA
from stmtvault.session import scratch_path
from stmtvault.sources.tables import read_inputs
from stmtvault.warehouse import Warehouse

T0 = dt.datetime(2024, 4, 8, tzinfo=dt.timezone.utc)
DAYS = [dt.date(2024, 4, d) for d in (8, 9, 10)]
FILES = ["a-1712570400", "b-1712570400", "a-1712571000"]


def _fresh(spark):
    return Warehouse(spark, scratch_path(spark, "wh"), prefix=f"r{uuid.uuid4().hex[:8]}_")


def _rows(frame, columns=LOG_COLUMNS):
    return sorted(map(str, map(tuple, frame.select(*columns).collect())))


def _expected_onboarding(rows, tenants=(), tables=()):
    tenants, tables, found = set(tenants), set(tables), []
    usable = lambda name: name is not None and name.isascii() and name.isidentifier()
    for reg_id, tenant, instance, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        t, i = tenant.lower(), instance and instance.lower()
        new_tenant = usable(t) and t not in tenants
        new_table = usable(t) and usable(i) and (t, i) not in tables
        tenants |= {t} if new_tenant else set()
        tables |= {(t, i)} if new_table else set()
        found.append((reg_id, tenant, instance, new_tenant, new_table, sum(x == t for x, _ in tables) if usable(t) else None))
    return sorted(map(str, found))


def test_onboarding_equals_one_call_at_a_time(spark, data_dir):
    """Made-up registrations with repeated, unusable and missing names, on several days and partly at the same moment."""
    names = [("acme", "main"), ("Acme", "MAIN"), ("acme", None), (" acme", "main"), ("beta", "9x"), ("acme", "copy"), ("beta", "main"), ("acme", "new")]
    rows = [(40 - n, t, i, T0 + dt.timedelta(hours=9 * (n // 3))) for n, (t, i) in enumerate(names * 2)]
    wh = _fresh(spark)
    wh.create_tenant("acme")
    wh.create_instance("acme", "old")
    frame = spark.createDataFrame(rows, "reg_id bigint, tenant string, instance_name string, requested_at timestamp")
    made = wh.onboard_instances(frame)
    assert _rows(made, made.columns) == _expected_onboarding(rows, ["acme"], [("acme", "old")])
    assert spark.sql("SELECT * FROM beta_select_pid('main', 1, DATE '2024-04-08')").count() == 0
    assert {(r.tenant, r.instance_name) for r in wh.created_instances().collect()} == {("acme", i) for i in ("old", "main", "copy", "new")} | {("beta", "main")}
    again = wh.onboard_instances(frame)
    assert again.where("tenant_created or table_created").count() == 0
    assert {r.searchable_instances for r in again.where("lower(tenant) = 'acme'").collect()} == {4}

    given = read_inputs(spark, f"{data_dir}/sf0.001").registrations.select("reg_id", "tenant", "instance_name", "requested_at")
    made = _fresh(spark).onboard_instances(given)
    assert _rows(made, made.columns) == _expected_onboarding([tuple(r) for r in given.collect()])


def _records(spark):
    """Made-up records: three for each file, with an empty and a missing application name."""
    values = {"log_time": "2024-04-08 10:00:00.000", "pid": "7", "duration": "1.5", "query": "select 1"}
    rows = [
        ("acme", "main", name, 10 * n, 14, *[{**values, "appname": app}.get(c) for c in CSV_FIELDS]) for name in FILES for n, app in enumerate(["", None, "web"])
    ]
    return spark.createDataFrame(rows, RAW_RECORD_SCHEMA)


def _requests(spark, loads):
    """One request an hour for each (id, file, day)."""
    rows = [(i, "acme", "main", str(day), FILES[f], T0 + dt.timedelta(hours=i)) for i, f, day in loads]
    return spark.createDataFrame(rows, "request_id bigint, tenant string, instance_name string, partition_name string, logfile_name string, requested_at timestamp")


@pytest.fixture
def load(spark):
    wh = _fresh(spark)
    wh.create_tenant("acme")
    wh.create_instance("acme", "main")
    wh.open_requested_days(spark.createDataFrame([("acme", "main", str(d), T0) for d in DAYS], "tenant string, instance_name string, partition_name string, requested_at timestamp"))
    records = _records(spark)
    files = records.select("tenant", "instance_name", "logfile_name").distinct()
    return wh, lambda *loads: wh.apply_requests(_requests(spark, loads), records, files)


def test_only_the_latest_copy_of_a_file_stays(load):
    wh, apply = load
    # The first file ends on the second day. The second one replaces it on the first day, and is no copy of it.
    apply((1, 0, DAYS[0]), (2, 0, DAYS[2]), (3, 0, DAYS[1]), (4, 1, DAYS[0]), (5, 2, DAYS[0]))
    ledger = _rows(wh.load_ledger(), wh.load_ledger().columns)
    before = wh.log()
    kept = _rows(before.where(F.col("log_sample_time") != F.lit(DAYS[2])))
    removed = [tuple(r) for r in wh.remove_outdated_copies().collect()]
    assert removed == [("acme", "main", FILES[0], 1712570400, DAYS[2], DAYS[1], 3)]
    assert _rows(wh.log()) == kept and len(kept) == 9
    assert wh.remove_outdated_copies().count() == 0
    assert _rows(wh.load_ledger(), wh.load_ledger().columns) == ledger


def test_archive_moves_whole_days(spark, load, monkeypatch):
    wh, apply = load
    apply((1, 0, DAYS[0]), (2, 2, DAYS[0]), (3, 2, DAYS[1]), (4, 0, DAYS[2]))
    every, ledger = _rows(wh.log()), _rows(wh.load_ledger(), wh.load_ledger().columns)
    old = _rows(wh.log().where(F.col("log_sample_time") < F.lit(DAYS[2])))
    assert wh.archive_days(DAYS[0]).count() == 0 and _rows(wh.log()) == every

    def stop(targets):
        raise InterruptedError

    # Stopped before anything was removed, and then after the first removed file.
    drop = wh._drop_partitions
    monkeypatch.setattr(wh, "_drop_partitions", stop)
    with pytest.raises(InterruptedError):
        wh.archive_days(DAYS[2])
    assert _rows(wh.log()) == every and _rows(wh.archive()) == old
    monkeypatch.setattr(wh, "_drop_partitions", lambda targets: (drop(sorted(targets)[:1]), stop(targets)))
    with pytest.raises(InterruptedError):
        wh.archive_days(DAYS[2])
    monkeypatch.undo()
    first = 1712571000 * 10**9
    moved = sorted(map(tuple, wh.archive_days(DAYS[2]).collect()))
    assert moved == [("acme", "main", day, 1, 3, first + 1, first + 3) for day in DAYS[:2]]
    assert _rows(wh.archive()) == old and sorted(old + _rows(wh.log())) == every
    assert _rows(wh.load_ledger(), wh.load_ledger().columns) == ledger
    assert spark.table(f"`{wh.tenant_db('acme')}`.log_archive").count() == 9

    # One file of an archived day is loaded again, by another file of the same epoch.
    apply((9, 1, DAYS[0]))
    assert [tuple(r)[2:5] for r in wh.archive_days(DAYS[2]).collect()] == [(DAYS[0], 1, 3)]
    assert _rows(wh.archive()) == old
