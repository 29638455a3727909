"""Record-level operators: deduplicate, type and validate, number in file order, range.

A load passes over the raw records twice: a narrow pass counts and judges every
file's records, then a wide one types and numbers those of the accepted files. All
are built-in expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtvault.functions.parsing import file_epoch, parse_duration, parse_integer, parse_log_time
from stmtvault.functions.text import query_prefix
from stmtvault.schema import (
    BAD_VALUE,
    CSV_FIELDS,
    DURATION_TYPE,
    EXEC_RANGE_TYPE,
    EXPECTED_FIELD_COUNT,
    FIELD_COUNT,
    FILE_KEY,
    IDS_PER_FILE,
    NEGATIVE_DURATION,
    RECORD_KEY,
)
from stmtvault.session import spread

# Records of one file are numbered in chunks of this many bytes of the file, so a
# single huge file is numbered by many tasks instead of one.
DEFAULT_CHUNK_BYTES = 256 * 1024 * 1024

# What can be wrong with a single record.
RECORD_ERRORS = (FIELD_COUNT, BAD_VALUE, NEGATIVE_DURATION)

_CONVERTED = {
    "log_time": parse_log_time,
    "pid": lambda c: parse_integer(c, "int"),
    "query_id": lambda c: parse_integer(c, "bigint"),
    "duration": parse_duration,
}


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: copies of a re-shipped file agree on their key, so the key decides.

    Few files are shipped twice. Keys alone tell which, and only the records of these are shuffled.
    """
    repeated = records.groupBy(*RECORD_KEY).count().where("count > 1").select(*[F.col(c).alias(f"_repeated_{c}") for c in FILE_KEY]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_repeated_{c}")) for c in FILE_KEY]
    once = records.join(F.broadcast(repeated), same, "left_anti")
    return once.union(records.join(F.broadcast(repeated), same, "left_semi").dropDuplicates(RECORD_KEY))


def type_records(records: DataFrame) -> DataFrame:
    """Type the 14 text fields and mark each record's first validation error.

    `error` is FIELD_COUNT when the record did not have 14 fields, else BAD_VALUE
    when a non-NULL field does not convert, else NEGATIVE_DURATION when a
    statement with an end time has a negative duration, else NULL. Fields that
    fail to convert are NULL; all other text is kept exactly.
    """
    extra = [c for c in records.columns if c.startswith("_")]
    # Converted in a step of its own, so that the error is judged by the values and converts nothing again.
    typed = records.select(
        *RECORD_KEY,
        "field_count",
        *[_CONVERTED[c](F.col(c)).alias(c) if c in _CONVERTED else F.col(c) for c in CSV_FIELDS],
        *[F.col(c).isNotNull().alias(f"_given_{c}") for c in _CONVERTED],
        *extra,
    )
    bad = reduce(or_, [F.col(f"_given_{c}") & F.col(c).isNull() for c in _CONVERTED])
    error = (
        F.when(F.col("field_count") != F.lit(EXPECTED_FIELD_COUNT), F.lit(FIELD_COUNT))
        .when(bad, F.lit(BAD_VALUE))
        .when(F.col("log_time").isNotNull() & (F.col("duration") < F.lit(0)), F.lit(NEGATIVE_DURATION))
    )
    return typed.select(*RECORD_KEY, *CSV_FIELDS, error.alias("error"), *extra)


def _with_chunk(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Add `_chunk`, the byte range of the file that a record starts in."""
    placed = records.where(F.col("byte_offset").isNotNull())
    return placed.withColumn("_chunk", F.floor(F.col("byte_offset") / F.lit(chunk_bytes)))


def file_summaries(raw: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Per file: distinct record count, the error of its first bad record, the records of each chunk, and whether any are repeated.

    Reads only the fields that can be wrong. Counts are combined on each task before they
    are shuffled, however large or skewed a file is. Errors are numbers until the end, as Spark
    aggregates those without sorting.
    """
    numbers = dict(enumerate(RECORD_ERRORS, 1))
    number = reduce(lambda found, i: found.when(F.col("error") == numbers[i], i), numbers, F)
    judged = type_records(_with_chunk(raw, chunk_bytes)).select(*RECORD_KEY, "_chunk", number.otherwise(0).alias("_error"))
    per_record = judged.groupBy(*RECORD_KEY, "_chunk").agg(F.max("_error").alias("_error"), F.count(F.lit(1)).alias("_copies"))
    # One number for place and error, so that the least one is that of the first bad record.
    bad = F.when(F.col("_error") > 0, F.col("byte_offset") * (len(RECORD_ERRORS) + 1) + F.col("_error"))
    per_chunk = per_record.groupBy(*FILE_KEY, "_chunk").agg(
        F.count(F.lit(1)).alias("rows"), F.min(bad).alias("_bad"), F.max("_copies").alias("_copies")
    )
    first = F.min("_bad") % (len(RECORD_ERRORS) + 1)
    return per_chunk.groupBy(*FILE_KEY).agg(
        F.sum("rows").alias("records"),
        reduce(lambda found, i: found.when(first == i, numbers[i]), numbers, F).alias("first_error"),
        F.collect_list(F.struct(F.col("_chunk").alias("chunk"), "rows")).alias("chunks"),
        (F.max("_copies") > 1).alias("copied"),
    )


def unnumbered_records(raw: DataFrame, files: DataFrame, targets: list[str] | None = None) -> DataFrame:
    """As `numbered_records`, but without `log_id`: only files with repeated records (`copied`) are shuffled."""
    chosen = raw.where("byte_offset is not null").join(F.broadcast(files.drop("chunks")), FILE_KEY)
    copied = chosen.where("copied").dropDuplicates([*RECORD_KEY, *(targets or [])])
    return type_records(chosen.where("not copied").union(copied)).withColumn("log_timestamp", file_epoch(F.col("logfile_name")))


def numbered_records(
    raw: DataFrame, files: DataFrame, targets: list[str] | None = None, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Distinct, typed records of the given files, with `log_timestamp` and `log_id`.

    `files` has the file's key and its `chunks` (see `file_summaries`); its other columns,
    whose names start with `_`, are added to the rows. A file may come once per value of
    the columns `targets`. `log_id` is the file's epoch * 10^9 + the record's place in the
    file, so ids keep file order within a file and epoch order across files; a name without
    an epoch gives NULL for both.

    Places count on from the chunks before, so no task holds more than one chunk of a file,
    and one shuffle by (file, chunk) serves the removal of copies and the numbering. The files, a short
    row for each chunk, are sent to the records, so that those of other files aren't shuffled.
    """
    part = F.col("_part")
    before = F.aggregate(
        F.filter("chunks", lambda c: c["chunk"] < part["chunk"]), F.lit(0).cast("long"), lambda n, c: n + c["rows"]
    )
    chunks = files.withColumn("_part", F.explode("chunks")).withColumn("_before", before)
    chunks = chunks.withColumn("_chunk", part["chunk"]).drop("chunks", "copied", "_part")
    group = [*FILE_KEY, "_chunk", *(targets or [])]
    in_chunk = Window.partitionBy(*group).orderBy("byte_offset")
    chosen = _with_chunk(raw, chunk_bytes).join(F.broadcast(chunks), [*FILE_KEY, "_chunk"])
    placed = (
        spread(chosen, raw.count(), *group)
        .withColumn("_place", F.col("_before") + F.dense_rank().over(in_chunk))
        .withColumn("_copy_of", F.lag("byte_offset").over(in_chunk))
        .where(~F.col("_copy_of").eqNullSafe(F.col("byte_offset")))
    )
    epoch = file_epoch(F.col("logfile_name"))
    return (
        type_records(placed)
        .withColumn("log_timestamp", epoch)
        .withColumn("log_id", F.col("log_timestamp") * F.lit(IDS_PER_FILE) + F.col("_place"))
        .drop("_chunk", "_before", "_place", "_copy_of")
    )


def exec_range(log_time: str = "log_time", duration: str = "duration"):
    """The half-open interval `[log_time - duration, log_time)` during which a statement ran.

    A zero duration gives an empty range; a missing duration leaves the start
    unbounded; a missing end time leaves both bounds unknown.
    """
    end = F.col(log_time)
    dur = F.col(duration)
    dur_us = (dur * F.lit(1000)).cast("long")
    start = F.timestamp_micros(F.unix_micros(end) - dur_us)
    empty = F.coalesce(end.isNotNull() & (dur == F.lit(0).cast(DURATION_TYPE)), F.lit(False))
    return F.struct(
        F.when(~empty, start).alias("lower"),
        F.when(~empty, end).alias("upper"),
        empty.alias("is_empty"),
    ).cast(EXEC_RANGE_TYPE)


def with_query_prefix(log: DataFrame) -> DataFrame:
    return log.withColumn("query_prefix", query_prefix(F.col("query")))
