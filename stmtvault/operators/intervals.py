"""Interval operators over statements' execution ranges.

A statement ran during `[exec_range.lower, exec_range.upper)`. Spark has no
interval join, and a join on inequalities alone is a nested loop, so every
operator here first puts ranges into time buckets and joins on (tenant,
instance, bucket):

* a pair of overlapping ranges is found in the bucket where the later-starting
  one starts, which the earlier one necessarily covers; each pair is produced
  once, so no dedupe is needed;
* buckets come in widths that grow eightfold. A range takes the narrowest width at which it
  covers a few buckets only, so even one of thousands of years is a few rows. A starting
  point is looked up at every width that ranges of its instance use;
* the bucket width only trades exploded rows against candidates per bucket;
  it never changes a result.

Missing bounds mean unbounded: a NULL lower is minus infinity, a NULL upper
(no end time) is plus infinity. Empty ranges overlap nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtvault.session import staged

INSTANCE = ["tenant", "instance_name"]
ROW_KEY = ["log_id", "log_sample_time"]

DEFAULT_BUCKET_US = 60_000_000
COARSE_BUCKET_US = 3_600_000_000
_MINUTE_US = 60_000_000
# Minutes of a long range are listed in stretches of this many (11 days).
_STRETCH = 16_384
# Each width of buckets is 2^3 times the one before; a range covers at most 9 of its buckets.
_WIDER_BITS = 3


def range_columns(log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The log with `_lo`, `_hi` (microseconds, NULL when unbounded) and `_empty`."""
    return _ranges(log, [*INSTANCE, *ROW_KEY, "pid", *(extra or [])])


def _ranges(log: DataFrame, columns: list[str]) -> DataFrame:
    # As generated columns, the bounds are worked out once. Otherwise Spark copies the parsing of times into every
    # filter on them, until a stage has more code than it can compile.
    bounds = F.struct(
        F.unix_micros(F.col("exec_range.lower")).alias("_lo"),
        F.unix_micros(F.col("exec_range.upper")).alias("_hi"),
        F.coalesce(F.col("exec_range.is_empty"), F.lit(False)).alias("_empty"),
    )
    return log.select(*columns, F.inline(F.array(bounds)))


def bounded(ranges: DataFrame) -> DataFrame:
    return ranges.where(F.col("_lo").isNotNull() & F.col("_hi").isNotNull() & ~F.col("_empty"))


def _bucket(us, width: int):
    return F.floor(us / F.lit(width)).cast("long")


def _bucket_at(us, width: int, level):
    wider = F.call_function("shiftleft", F.lit(1).cast("long"), level * F.lit(_WIDER_BITS))
    return F.floor(us / (F.lit(width).cast("long") * wider)).cast("long")


def covering_buckets(ranges: DataFrame, start: str, end: str, width: int) -> DataFrame:
    """Each range [start, end) once for every bucket that it touches, as `_level` and `_bucket`."""
    factor = 1 << _WIDER_BITS
    level = F.ceil(F.log((F.col(end) - F.col(start)) / F.lit(float(width * factor))) / F.log(F.lit(float(factor))))
    placed = ranges.withColumn("_level", F.greatest(F.coalesce(level, F.lit(0)), F.lit(0)).cast("int"))
    first, last = (_bucket_at(us, width, F.col("_level")) for us in (F.col(start), F.greatest(F.col(end) - 1, F.col(start))))
    return placed.withColumn("_bucket", F.explode(F.sequence(first, last)))


def looked_up(points: DataFrame, at: str, covering: DataFrame, width: int) -> DataFrame:
    """Each point once for every width that `covering` uses in its instance, with the bucket it falls into."""
    levels = covering.groupBy(*INSTANCE).agg(F.collect_set("_level").alias("_levels"))
    at_levels = points.join(levels, INSTANCE).withColumn("_level", F.explode("_levels")).drop("_levels")
    return at_levels.withColumn("_bucket", _bucket_at(F.col(at), width, F.col("_level")))


def _smaller_key(a: str, b: str):
    """True when row a sorts before row b by (log_id, log_sample_time)."""
    return (F.col(f"{a}.log_id") < F.col(f"{b}.log_id")) | (
        (F.col(f"{a}.log_id") == F.col(f"{b}.log_id")) & (F.col(f"{a}.log_sample_time") < F.col(f"{b}.log_sample_time"))
    )


def _starts_first(a: str, b: str):
    """Order in which the later-starting range of a pair is the one bucketed by its start."""
    return (F.col(f"{a}._lo") < F.col(f"{b}._lo")) | ((F.col(f"{a}._lo") == F.col(f"{b}._lo")) & _smaller_key(a, b))


def bounded_overlaps(ranges: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Every unordered pair of overlapping bounded ranges of one instance, once.

    Output: tenant, instance_name, then for the earlier-starting range `e` and
    the later-starting range `s` their key, pid and bounds (`e_*`, `s_*`).
    """
    # Read three times below; working out a log takes much longer than reading its ranges back.
    b = staged(ranges.sparkSession, bounded(ranges), "ranges")
    covering = covering_buckets(b, "_lo", "_hi", bucket_us)
    starting = looked_up(b, "_lo", covering, bucket_us).alias("s")
    covering = covering.alias("e")
    cond = [F.col(f"e.{c}") == F.col(f"s.{c}") for c in [*INSTANCE, "_level", "_bucket"]] + [
        _starts_first("e", "s"),
        F.col("s._lo") < F.col("e._hi"),
    ]
    joined = covering.join(starting, cond)
    return joined.select(
        *[F.col(f"e.{c}") for c in INSTANCE],
        *[F.col(f"e.{c}").alias(f"e_{c}") for c in [*ROW_KEY, "pid", "_lo", "_hi"]],
        *[F.col(f"s.{c}").alias(f"s_{c}") for c in [*ROW_KEY, "pid", "_lo", "_hi"]],
    )


def _as_pair_rows(pairs: DataFrame) -> DataFrame:
    """Name the two rows a and b, a being the smaller (log_id, log_sample_time)."""
    e_first = (F.col("e_log_id") < F.col("s_log_id")) | (
        (F.col("e_log_id") == F.col("s_log_id")) & (F.col("e_log_sample_time") < F.col("s_log_sample_time"))
    )

    def pick(col: str, first: bool):
        e, s = F.col(f"e_{col}"), F.col(f"s_{col}")
        return F.when(e_first, e if first else s).otherwise(s if first else e)

    lo = F.greatest(F.col("e__lo"), F.col("s__lo"))
    hi = F.least(F.col("e__hi"), F.col("s__hi"))
    both_lo_open = F.col("e__lo").isNull() & F.col("s__lo").isNull()
    both_hi_open = F.col("e__hi").isNull() & F.col("s__hi").isNull()
    overlap = F.when(~both_lo_open & ~both_hi_open, hi - lo)
    return pairs.select(
        *INSTANCE,
        pick("log_id", True).alias("log_id_a"),
        pick("log_sample_time", True).alias("day_a"),
        pick("log_id", False).alias("log_id_b"),
        pick("log_sample_time", False).alias("day_b"),
        pick("pid", True).alias("pid_a"),
        pick("pid", False).alias("pid_b"),
        overlap.cast("long").alias("overlap_us"),
    )


def concurrent_statements(log: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Every pair of statements of one instance whose bounded execution ranges overlap, once."""
    return _as_pair_rows(bounded_overlaps(range_columns(log), bucket_us))


def _unbounded_overlaps(ranges: DataFrame, coarse_us: int = COARSE_BUCKET_US) -> DataFrame:
    """Pairs in which at least one range has no lower bound.

    Such a range x overlaps every non-empty y of its instance with y.lower < x.upper. So x is
    taken to start where the instance's first range does, and to end after the last one when it
    has no end; y is looked up at its start, or at the first one when it has none.
    """
    live = ranges.where(~F.col("_empty"))
    extent = live.groupBy(*INSTANCE).agg(
        F.coalesce(F.least(F.min("_lo"), F.min("_hi")), F.lit(0)).alias("_first"),
        F.coalesce(F.greatest(F.max("_lo"), F.max("_hi")), F.lit(0)).alias("_last"),
    )
    framed = live.join(extent, INSTANCE)
    open_start = framed.where(F.col("_lo").isNull()).withColumn("_end", F.coalesce("_hi", F.col("_last") + 1))
    x = covering_buckets(open_start, "_first", "_end", coarse_us)
    y = looked_up(framed.withColumn("_start", F.coalesce("_lo", "_first")), "_start", x, coarse_us).alias("y")
    x = x.alias("x")
    y_before_x_end = F.col("y._lo").isNull() | F.col("x._hi").isNull() | (F.col("y._lo") < F.col("x._hi"))
    # When both lack a lower bound the pair is met from both sides; keep one.
    once = F.col("y._lo").isNotNull() | _smaller_key("x", "y")
    cond = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in [*INSTANCE, "_level", "_bucket"]] + [y_before_x_end, once]
    joined = x.join(y, cond)
    return joined.select(
        *[F.col(f"x.{c}") for c in INSTANCE],
        *[F.col(f"x.{c}").alias(f"e_{c}") for c in [*ROW_KEY, "pid", "_lo", "_hi"]],
        *[F.col(f"y.{c}").alias(f"s_{c}") for c in [*ROW_KEY, "pid", "_lo", "_hi"]],
    )


def concurrent_statements_unbounded(log: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Pairs of overlapping statements, counting missing bounds as unbounded.

    A range without an upper bound (no end time) has no lower bound either, so
    the pairs split into two disjoint parts: both ranges bounded, and at least
    one without a lower bound.
    """
    ranges = range_columns(log)
    parts = bounded_overlaps(ranges, bucket_us).unionByName(_unbounded_overlaps(ranges))
    return _as_pair_rows(parts)


def concurrent_partners(log: DataFrame, tenant: str, instance: str, log_id: int, day) -> DataFrame:
    """Statements whose bounded range overlapped one given statement's range, with the overlap."""
    ranges = bounded(range_columns(log.where((F.col("tenant") == tenant) & (F.col("instance_name") == instance))))
    target = ranges.where((F.col("log_id") == log_id) & (F.col("log_sample_time") == F.lit(day))).select(
        *INSTANCE, F.col("_lo").alias("_t_lo"), F.col("_hi").alias("_t_hi"), F.col("log_id").alias("_t_id"),
        F.col("log_sample_time").alias("_t_day"),
    )
    # One target row: a broadcast of a single row is always safe.
    joined = ranges.join(F.broadcast(target), INSTANCE).where(
        (F.col("_t_lo") < F.col("_hi"))
        & (F.col("_lo") < F.col("_t_hi"))
        & ~((F.col("log_id") == F.col("_t_id")) & (F.col("log_sample_time") == F.col("_t_day")))
    )
    return joined.select(
        F.col("log_id").alias("partner_log_id"),
        F.col("log_sample_time").alias("partner_day"),
        F.col("pid").alias("partner_pid"),
        (F.least("_hi", "_t_hi") - F.greatest("_lo", "_t_lo")).alias("overlap_us"),
    )


def statements_active(log: DataFrame, tenant: str, instance: str, t, include_unbounded: bool = False) -> DataFrame:
    """Statements of one instance running at instant t: lower <= t < upper."""
    return statements_active_window(log, tenant, instance, t, None, include_unbounded)


def statements_active_window(
    log: DataFrame, tenant: str, instance: str, start, end=None, include_unbounded: bool = False
) -> DataFrame:
    """Statements of one instance running at any moment of [start, end), or at `start` when `end` is None.

    Filters on the range's struct fields reach the Parquet scan of a stored log.
    """
    lower, upper = F.col("exec_range.lower"), F.col("exec_range.upper")
    t0 = F.lit(start).cast("timestamp")
    if end is None:
        lower_ok, upper_ok = lower <= t0, t0 < upper
    else:
        t1 = F.lit(end).cast("timestamp")
        lower_ok, upper_ok = lower < t1, t0 < upper
    if include_unbounded:
        lower_ok = lower.isNull() | lower_ok
        upper_ok = upper.isNull() | upper_ok
    not_empty = ~F.coalesce(F.col("exec_range.is_empty"), F.lit(False))
    rows = log.where(
        (F.col("tenant") == tenant) & (F.col("instance_name") == instance) & not_empty & lower_ok & upper_ok
    )
    return rows.select(
        "log_id", "log_sample_time", "pid",
        lower.alias("exec_start"), upper.alias("exec_end"), "query",
    )


def deadlock_partners(log: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """For each deadlock error, the statements of its instance running when it was reported."""
    targets = log.where((F.col("sqlstate") == "40P01") & F.col("log_time").isNotNull()).select(
        *INSTANCE,
        F.col("log_id").alias("error_log_id"),
        F.col("log_sample_time").alias("error_day"),
        F.unix_micros("log_time").alias("_t"),
    )
    running = covering_buckets(bounded(range_columns(log, ["query_id"])), "_lo", "_hi", bucket_us)
    joined = looked_up(targets, "_t", running, bucket_us).join(running, [*INSTANCE, "_level", "_bucket"]).where(
        (F.col("_lo") <= F.col("_t"))
        & (F.col("_t") < F.col("_hi"))
        & ~((F.col("log_id") == F.col("error_log_id")) & (F.col("log_sample_time") == F.col("error_day")))
    )
    return joined.select(*INSTANCE, "error_log_id", "error_day", "log_id", "log_sample_time", "pid", "query_id")


def minute_events(log: DataFrame) -> DataFrame:
    """Bounded ranges cut into the UTC minutes they overlap, one row per (range, minute)."""
    first, last = (_bucket(us, _MINUTE_US) for us in (F.col("_lo"), F.col("_hi") - 1))
    stretches = bounded(_ranges(log, INSTANCE)).select(
        *INSTANCE, "_lo", "_hi", first.alias("_first"), last.alias("_last"),
        F.explode(F.sequence(F.floor(first / _STRETCH), F.floor(last / _STRETCH))).alias("_stretch"),
    )
    start = F.col("_stretch") * _STRETCH
    minutes = F.sequence(F.greatest("_first", start), F.least("_last", start + (_STRETCH - 1)))
    return stretches.select(*INSTANCE, F.explode(minutes).alias("_minute"), "_lo", "_hi")


def concurrency_per_minute(log: DataFrame) -> DataFrame:
    """Per instance and minute: ranges running at all (`active`) and most running at once (`peak`).

    Within a minute, +1 at each range's start (or the minute's start) and -1 at
    its end if that falls inside the minute; ends sort before starts at equal
    times, because ranges are half-open. The running sum's maximum is the peak.
    The window is per (instance, minute), so a busy instance spreads over tasks.
    """
    pieces = minute_events(log)
    m0 = F.col("_minute") * F.lit(_MINUTE_US)
    starts = pieces.select(*INSTANCE, "_minute", F.greatest("_lo", m0).alias("_t"), F.lit(1).alias("_d"))
    ends = pieces.where(F.col("_hi") < m0 + F.lit(_MINUTE_US)).select(
        *INSTANCE, "_minute", F.col("_hi").alias("_t"), F.lit(-1).alias("_d")
    )
    events = starts.unionByName(ends)
    w = Window.partitionBy(*INSTANCE, "_minute").orderBy("_t", "_d").rowsBetween(Window.unboundedPreceding, 0)
    levels = events.withColumn("_level", F.sum("_d").over(w))
    return levels.groupBy(*INSTANCE, "_minute").agg(
        F.count_if(F.col("_d") == 1).alias("active"), F.max("_level").cast("long").alias("peak")
    ).select(*INSTANCE, F.timestamp_micros(F.col("_minute") * F.lit(_MINUTE_US)).alias("minute"), "active", "peak")


def with_reach(ranges: DataFrame, group: list[str], row_key: list[str], chunk_us: int = COARSE_BUCKET_US) -> DataFrame:
    """Bounded ranges with `_reach`, the latest end of those before them in their group by (start, end, `row_key`), and their time `_chunk`.

    The running maximum is worked out per chunk and seeded with that of all earlier chunks, a small table.
    """
    chunked = ranges.withColumn("_chunk", _bucket(F.col("_lo"), chunk_us))
    prior = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    seeds = chunked.groupBy(*group, "_chunk").agg(F.max("_hi").alias("_chunk_hi")).select(*group, "_chunk", F.max("_chunk_hi").over(prior).alias("_seed_hi"))
    earlier = Window.partitionBy(*group, "_chunk").orderBy("_lo", "_hi", *row_key).rowsBetween(Window.unboundedPreceding, -1)
    reach = F.greatest(F.max("_hi").over(earlier), F.col("_seed_hi"))
    return chunked.join(seeds, [*group, "_chunk"]).withColumn("_reach", reach).drop("_seed_hi")


def overlap_components(log: DataFrame, chunk_us: int = COARSE_BUCKET_US) -> DataFrame:
    """Clusters of one instance's statements connected by overlapping ranges.

    Sorted by start, a range opens a new cluster exactly when it starts at or
    after the end of every range before it. That running maximum is computed
    per (instance, time chunk) and seeded with the maximum end of all earlier
    chunks (a small table), and cluster numbers are offset the same way, so
    the work splits by chunk however busy an instance is.
    """
    b = with_reach(bounded(range_columns(log)), INSTANCE, ROW_KEY, chunk_us)
    prior = Window.partitionBy(*INSTANCE).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    in_chunk = Window.partitionBy(*INSTANCE, "_chunk").orderBy("_lo", "_hi", *ROW_KEY)
    flagged = (
        b
        .withColumn("_opens", (F.col("_reach").isNull() | (F.col("_lo") >= F.col("_reach"))).cast("int"))
        .withColumn("_local", F.sum("_opens").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    )
    opened = flagged.groupBy(*INSTANCE, "_chunk").agg(F.sum("_opens").alias("_n"))
    offsets = opened.select(
        *INSTANCE, "_chunk", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_offset")
    )
    numbered = flagged.join(offsets, [*INSTANCE, "_chunk"]).withColumn("_component", F.col("_offset") + F.col("_local"))
    return numbered.groupBy(*INSTANCE, "_component").agg(
        F.timestamp_micros(F.min("_lo")).alias("component_start"),
        F.timestamp_micros(F.max("_hi")).alias("component_end"),
        F.count(F.lit(1)).alias("members"),
        F.countDistinct("pid").alias("pids"),
    ).drop("_component")
