"""Column expressions that turn log text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation, and none depends on the session time zone: every timestamp is built
from an explicit UTC offset, and every date from epoch arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stmtvault.schema import DURATION_TYPE, IDENTIFIER_PATTERN, MAX_FILE_EPOCH

# Zone abbreviations a log line may end in, with their offsets from UTC in hours.
ZONE_OFFSET_HOURS = {
    "CET": 1, "CEST": 2, "EET": 2, "EEST": 3, "EST": -5, "EDT": -4,
    "CST": -6, "CDT": -5, "MST": -7, "MDT": -6, "PST": -8, "PDT": -7,
}
# Zone names that mean UTC.
UTC_ZONE_NAMES = ("UTC", "GMT")

_LOG_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?)(?: ([^ ]+))?$"
_ZONELESS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?\z"
_OFFSET_PATTERN = r"^([+-])(\d{2})(?::(\d{2}))?$"
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zone_offset_minutes(zone: Column) -> Column:
    """Offset from UTC, in minutes, of a zone suffix; NULL for an unknown zone.

    An empty suffix, `UTC` and `GMT` are UTC; `+HH`, `-HH` and `+HH:MM` are
    numeric offsets; a listed abbreviation maps to its fixed offset.
    """
    sign = F.when(F.regexp_extract(zone, _OFFSET_PATTERN, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(zone, _OFFSET_PATTERN, 2).try_cast("int")
    minutes = F.coalesce(F.nullif(F.regexp_extract(zone, _OFFSET_PATTERN, 3), F.lit("")).try_cast("int"), F.lit(0))
    # One lookup instead of a branch for each name: Spark copies `zone` into every branch.
    known = dict.fromkeys(("", *UTC_ZONE_NAMES), 0) | {name: 60 * hours_off for name, hours_off in ZONE_OFFSET_HOURS.items()}
    named = F.create_map(*[F.lit(x) for item in known.items() for x in item])[zone]
    return F.coalesce(named, F.when(zone.rlike(_OFFSET_PATTERN) & (minutes < 60), sign * (hours * 60 + minutes)))


def parse_log_time(text: Column | str) -> Column:
    """`YYYY-MM-DD HH:MM:SS[.fraction][ zone]` as a UTC timestamp, to the microsecond.

    NULL when the text does not have that shape, names no real instant, or ends
    in an unknown zone. Most texts have no zone, and are spared the search for one.
    """
    s = _col(text)
    local = F.regexp_extract(s, _LOG_TIME_PATTERN, 1)
    zone = F.regexp_extract(s, _LOG_TIME_PATTERN, 2)
    as_utc = F.concat(local, F.lit("Z")).try_cast("timestamp")
    offset = zone_offset_minutes(zone)
    micros = F.unix_micros(as_utc) - offset.cast("long") * F.lit(_MICROS_PER_MINUTE)
    # Without a time or a known zone, the sum is null.
    return F.when(s.rlike(_ZONELESS_PATTERN), F.concat(s, F.lit("Z")).try_cast("timestamp")).when(
        s.rlike(_LOG_TIME_PATTERN), F.timestamp_micros(micros)
    )


def parse_integer(text: Column | str, type_name: str = "int") -> Column:
    """Decimal digits with an optional sign as `int` or `bigint`; NULL when out of range."""
    s = _col(text)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast(type_name))


def parse_duration(text: Column | str) -> Column:
    """A dot decimal in milliseconds, rounded half-up to three places; NULL if malformed."""
    s = _col(text)
    exact = s.try_cast("decimal(38,20)")
    return F.when(
        s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
        F.round(exact, 3).try_cast(DURATION_TYPE),
    )


def file_epoch(logfile_name: Column | str) -> Column:
    """The file's creation epoch: its name's last ten characters, when all are digits.

    NULL for shorter names, for other characters, and for epochs whose ids
    would not fit in a long.
    """
    name = _col(logfile_name)
    tail = F.right(name, F.lit(10))
    epoch = tail.try_cast("long")
    return F.when(tail.rlike("^[0-9]{10}$") & (epoch <= F.lit(MAX_FILE_EPOCH)), epoch)


def day_label(text: Column | str) -> Column:
    """Text that is exactly a real `YYYY-MM-DD` date, as a date; otherwise NULL."""
    s = _col(text)
    return F.when(s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def is_identifier(name: Column | str) -> Column:
    """True when the (already lower-cased) name is usable as a table or schema name."""
    n = _col(name)
    return F.coalesce(n.rlike(IDENTIFIER_PATTERN), F.lit(False))


def utc_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(utc_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    us = utc_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_MICROS_PER_HOUR)))


def utc_floor(ts: Column | str, width_us: int) -> Column:
    """The instant rounded down to a multiple of `width_us` microseconds since the epoch."""
    us = utc_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def epoch_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch in seconds."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / F.lit(86_400)).cast("int"))
