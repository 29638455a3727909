"""Reports on the server's own messages and on missing log files, on made-up rows."""

import datetime as dt

import pytest

from stmtvault.operators.server_activity import connection_activity, maintenance_activity

DAY = dt.date(2024, 4, 8)


def at(hour, minute=0):
    return dt.datetime(2024, 4, 8, hour, minute, tzinfo=dt.timezone.utc)


def local(moment):
    return moment and moment.astimezone().replace(tzinfo=None)


@pytest.fixture
def log(spark):
    def make(*rows):
        columns = "log_time timestamp, query string, user_name string, database_name string, tenant string, instance_name string, log_sample_time date"
        return spark.createDataFrame([(*row, *[None] * (4 - len(row)), "t", "i", DAY) for row in rows], columns)

    return make


def test_connections(log):
    found = connection_activity(log(
        (at(10), "connection authorized: user=ann", "ann", "shop"),
        (at(10, 59), "disconnection: session time: 0:00:01.500 user=ann", "ann", "shop"),
        (at(10, 59), "disconnection: session time: 123456:59:59.999", "ann", "shop"),
        (at(11), "disconnection: session time: 0:60:00.000 user=ann", "ann", "shop"),
        (at(11), "disconnection: session time: 0:00:01.5000", "ann", "shop"),
        (None, "disconnection: session time: 1234567:00:00.000", None, ""),
        (None, "disconnection: session time: 0:00:00.000\n", None, None),
        (at(10), " connection authorized:", "ann", "shop"),
        (at(10), "Disconnection: session time: 0:00:01.500", "ann", "shop"),
        (at(10), None, "ann", "shop"),
    ))
    long = 123456 * 3_600_000 + 3_599_999
    assert {tuple(r)[2:] for r in found.collect()} == {
        (local(at(10)), "ann", "shop", 1, 2, long + 1500, long),
        (local(at(11)), "ann", "shop", 0, 2, None, None),
        (None, None, "", 0, 1, None, None),
        (None, None, None, 0, 1, 0, 0),
    }


def test_maintenance(log):
    found = maintenance_activity(log(
        (at(1), "checkpoint complete: wrote 12 buffers (0.1%)"),
        (at(3), "checkpoint complete: wrote 1234567890 buffers"),
        (None, "checkpoint complete: wrote 30 buffers"),
        (at(2), 'automatic vacuum of table "shop.public.orders": index scans: 1'),
        (at(1), 'automatic aggressive vacuum of table "shop.public.orders"'),
        (None, 'automatic analyze of table "shop.public.orders" system usage'),
        (at(1), 'automatic analyze of table ""'),
        (at(1), 'automatic aggressive analyze of table "x"'),
        (at(1), 'automatic vacuum of table "never closed'),
        (at(1), "checkpoint starting: time"),
        (at(1), None),
    ))
    assert {tuple(r)[3:] for r in found.collect()} == {
        ("checkpoint", None, 3, 42, local(at(1)), local(at(3))),
        ("vacuum", "shop.public.orders", 2, None, local(at(1)), local(at(2))),
        ("analyze", "shop.public.orders", 1, None, None, None),
        ("analyze", "", 1, None, local(at(1)), local(at(1))),
    }
