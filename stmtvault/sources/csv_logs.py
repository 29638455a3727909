"""Reader and writer for `#`-delimited CSV log exports on disk.

Files live at `<base>/<tenant>/<instance>/csv_files/<logfile>.csv`, have a header
line that is ignored, and bind their 14 fields by position. The reader returns
the same raw-record shape as the `log_records` table, so everything downstream
works the same on either source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stmtvault.schema import CSV_FIELDS, EXPECTED_FIELD_COUNT, FILE_KEY, RAW_RECORD_SCHEMA

# Options that read the exports faithfully: quotes are doubled, quoted fields may
# span lines, an unquoted empty field is NULL while `""` is the empty string.
CSV_READ_OPTIONS = {
    "sep": "#",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_RECORD_DDL = ", ".join(f"`{c}` string" for c in [*CSV_FIELDS, "_corrupt_record"])

_PATH_PATTERN = r"^(.*)/([^/]+)/([^/]+)/csv_files/([^/]+)\.csv$"


def log_file_path(log_base: str, tenant: str, instance: str, logfile_name: str) -> str:
    return f"{log_base.rstrip('/')}/{tenant}/{instance}/csv_files/{logfile_name}.csv"


def list_csv_logs(spark: SparkSession, log_bases: Sequence[str]) -> DataFrame:
    """The CSV files under the given folders, with their owner and name; their content is not read."""
    if not log_bases:
        return spark.createDataFrame([], "file_path string, tenant string, instance_name string, logfile_name string")
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(list(log_bases))
    names = {"tenant": 2, "instance_name": 3, "logfile_name": 4}
    return found.where(F.col("path").rlike(_PATH_PATTERN)).select(
        F.col("path").alias("file_path"), *[F.regexp_extract("path", _PATH_PATTERN, i).alias(c) for c, i in names.items()]
    )


def _quoted_lines(lines: DataFrame) -> DataFrame:
    """`lines` with `_at`, where each starts in its file, `_opens` and `_closes`, whether a record starts and ends there,
    and `_record`, where the record that the line belongs to starts.

    Spark deals a large file to several tasks in byte ranges, and a range can begin inside a quoted
    field. Whether it does depends on the number of quotes before it being odd. So each range
    counts its quotes and bytes, and notes its last line that would start a record in either case. A
    small table of these, added up in the order of the ranges, tells every range how it begins.
    """
    byte_range = ["_path", "_range"]
    earlier = (Window.unboundedPreceding, -1)
    in_range = Window.partitionBy(*byte_range).orderBy("_n")
    so_far = lambda c: F.coalesce(F.sum(c).over(in_range.rowsBetween(*earlier)), F.lit(0))
    sized = lines.withColumn("_quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    sized = sized.withColumn("_bytes", (F.octet_length("value") + 1).cast("long"))

    narrow = sized.select(*byte_range, "_n", "_quotes", "_bytes").withColumn("_odd", so_far("_quotes") % 2).withColumn("_inside", so_far("_bytes"))
    ranges = narrow.groupBy(*byte_range).agg(
        F.sum("_quotes").alias("_quotes"), F.sum("_bytes").alias("_bytes"),
        *[F.max(F.when(F.col("_odd") == odd, F.col("_inside"))).alias(f"_last_{odd}") for odd in (0, 1)],
    )
    before = Window.partitionBy("_path").orderBy("_range").rowsBetween(*earlier)
    ranges = ranges.select(
        *byte_range, "_last_0", "_last_1",
        (F.coalesce(F.sum("_quotes").over(before), F.lit(0)) % 2).alias("_begins_odd"),
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_base"),
    )
    last = F.col("_base") + F.when(F.col("_begins_odd") == 0, F.col("_last_0")).otherwise(F.col("_last_1"))
    ranges = ranges.withColumn("_carried", F.max(last).over(before)).select(*byte_range, "_begins_odd", "_base", "_carried")

    placed = sized.withColumn("_odd", so_far("_quotes")).withColumn("_at", so_far("_bytes")).join(ranges, byte_range)
    placed = placed.withColumn("_at", F.col("_at") + F.col("_base")).withColumn("_odd", (F.col("_odd") + F.col("_begins_odd")) % 2)
    placed = placed.withColumn("_opens", F.col("_odd") == 0).withColumn("_closes", (F.col("_odd") + F.col("_quotes")) % 2 == 0)
    own = F.max(F.when(F.col("_opens"), F.col("_at"))).over(in_range.rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("_record", F.coalesce(own, "_carried"))


def _field_count(corrupt: Column) -> Column:
    """Fields of a record that doesn't have the usual number: one more than the separators outside quotes."""
    return F.size(F.split(F.regexp_replace(corrupt, r'"[^"]*"', ""), "#"))


def read_csv_logs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Raw records of the given CSV files, in the `log_records` shape; the header line is left out.

    A large file is read by many tasks, although quoted fields may span lines. `byte_offset` is
    where the record starts. A record with the wrong number of fields keeps the count it had.
    """
    if not paths:
        return spark.createDataFrame([], RAW_RECORD_SCHEMA)
    text = spark.read.option("lineSep", "\n").text(list(paths))
    lines = _quoted_lines(text.select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_range"),
        F.monotonically_increasing_id().alias("_n"), "value",
    ))
    whole = F.col("_opens") & F.col("_closes")
    parts = F.array_sort(F.collect_list(F.struct("_at", "value")))
    spanning = lines.where(~whole).groupBy("_path", "_record").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value"))
    records = lines.where(whole).select("_path", "_record", "value").union(spanning).where("_record > 0")
    records = records.withColumn("value", F.regexp_replace("value", r"\r\z", "")).where("value <> ''")
    fields = records.withColumn("_fields", F.from_csv("value", _RECORD_DDL, CSV_READ_OPTIONS))
    path, corrupt = F.col("_path"), F.col("_fields._corrupt_record")
    return fields.select(
        *[F.regexp_extract(path, _PATH_PATTERN, i).alias(c) for i, c in enumerate(FILE_KEY, 2)],
        F.col("_record").alias("byte_offset"),
        F.when(corrupt.isNull(), F.lit(EXPECTED_FIELD_COUNT)).otherwise(_field_count(corrupt)).cast("int").alias("field_count"),
        *[F.col(f"_fields.{c}").alias(c) for c in CSV_FIELDS],
    ).select(*[f.name for f in RAW_RECORD_SCHEMA.fields])
