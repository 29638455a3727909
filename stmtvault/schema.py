"""Fixed schemas, column lists and error codes of the statement-log warehouse.

Every schema is declared, never inferred: the CSV exports bind their fields by
position, and the stored tables keep one layout for all tenants and instances.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of one CSV log record, in file order.
CSV_FIELDS = [
    "log_time", "user_name", "database_name", "pid", "client", "sessionid", "loglevel",
    "sqlstate", "duration", "query", "parameters", "appname", "backend_type", "query_id",
]
EXPECTED_FIELD_COUNT = len(CSV_FIELDS)

# Identity of one shipped log file: the folder it sits in and its name without `.csv`.
FILE_KEY = ["tenant", "instance_name", "logfile_name"]
# Identity of one raw record.
RECORD_KEY = FILE_KEY + ["byte_offset"]
# One instance-log partition: the caller's day label, then the file's epoch.
INSTANCE_PARTITION = ["log_sample_time", "log_timestamp"]
TARGET_KEY = ["tenant", "instance_name", *INSTANCE_PARTITION]
# Identity of one stored log row.
LOG_KEY = ["tenant", "instance_name", "log_sample_time", "log_id"]

# Raw records as shipped: names of the file, where the record starts, how many
# `#`-separated fields it had, and the 14 fields as text.
RAW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType(), False),
        T.StructField("instance_name", T.StringType(), False),
        T.StructField("logfile_name", T.StringType(), False),
        T.StructField("byte_offset", T.LongType(), False),
        T.StructField("field_count", T.IntegerType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in CSV_FIELDS]
)

EXEC_RANGE_TYPE = T.StructType(
    [
        T.StructField("lower", T.TimestampType(), True),
        T.StructField("upper", T.TimestampType(), True),
        T.StructField("is_empty", T.BooleanType(), True),
    ]
)

DURATION_TYPE = T.DecimalType(18, 3)
TOTAL_DURATION_TYPE = T.DecimalType(28, 3)
AVG_DURATION_TYPE = T.DecimalType(22, 7)

# Typed values of the 14 CSV fields.
TYPED_FIELDS = [
    T.StructField("log_time", T.TimestampType(), True),
    T.StructField("user_name", T.StringType(), True),
    T.StructField("database_name", T.StringType(), True),
    T.StructField("pid", T.IntegerType(), True),
    T.StructField("client", T.StringType(), True),
    T.StructField("sessionid", T.StringType(), True),
    T.StructField("loglevel", T.StringType(), True),
    T.StructField("sqlstate", T.StringType(), True),
    T.StructField("duration", DURATION_TYPE, True),
    T.StructField("query", T.StringType(), True),
    T.StructField("parameters", T.StringType(), True),
    T.StructField("appname", T.StringType(), True),
    T.StructField("backend_type", T.StringType(), True),
    T.StructField("query_id", T.LongType(), True),
]

# The instance log, one per tenant and instance, partitioned by the last two columns. `query_prefix` is the search key; searches never return it.
INSTANCE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType(), True),
        T.StructField("log_time", T.TimestampType(), True),
        T.StructField("exec_range", EXEC_RANGE_TYPE, True),
    ]
    + TYPED_FIELDS[1:]
    + [
        T.StructField("query_prefix", T.StringType(), True),
        T.StructField("log_sample_time", T.DateType(), True),
        T.StructField("log_timestamp", T.LongType(), True),
    ]
)
INSTANCE_LOG_COLUMNS = [f.name for f in INSTANCE_LOG_SCHEMA.fields]

# Columns of the loaded log across all tenants and instances (the stored table
# plus its owner, without the hidden search key).
LOG_COLUMNS = ["tenant", "instance_name"] + [c for c in INSTANCE_LOG_COLUMNS if c != "query_prefix"]

# What a process trace returns: the log without its owner and without exec_range.
TRACE_COLUMNS = [c for c in LOG_COLUMNS if c not in ("tenant", "instance_name", "exec_range")]

LOAD_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType(), True),
        T.StructField("instance_name", T.StringType(), True),
        T.StructField("logfile_name", T.StringType(), True),
        T.StructField("log_timestamp", T.LongType(), True),
        T.StructField("log_sample_time", T.DateType(), True),
        T.StructField("log_load_time", T.TimestampType(), True),
        T.StructField("errors", T.StringType(), True),
        T.StructField("load_count", T.LongType(), True),
    ]
)
LOAD_LEDGER_COLUMNS = [f.name for f in LOAD_LEDGER_SCHEMA.fields]

# Every load attempt is appended here; the ledger is a view over it.
LOAD_ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("tenant", T.StringType(), True),
        T.StructField("instance_name", T.StringType(), True),
        T.StructField("logfile_name", T.StringType(), True),
        T.StructField("log_timestamp", T.LongType(), True),
        T.StructField("log_sample_time", T.DateType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("accepted_rows", T.LongType(), True),
    ]
)

PARTITION_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType(), True),
        T.StructField("instance_name", T.StringType(), True),
        T.StructField("partition_name", T.StringType(), True),
        T.StructField("partition_created_at", T.TimestampType(), True),
        T.StructField("errors", T.StringType(), True),
    ]
)
PARTITION_LEDGER_COLUMNS = [f.name for f in PARTITION_LEDGER_SCHEMA.fields]

# Every day-opening attempt; the partition ledger is a view over it.
DAY_ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType(), True),
        T.StructField("instance_name", T.StringType(), True),
        T.StructField("partition_name", T.StringType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

# Days opened for loading, per instance.
OPEN_DAY_SCHEMA = T.StructType(
    [
        T.StructField("instance_name", T.StringType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("opened_at", T.TimestampType(), True),
        T.StructField("requests", T.LongType(), True),
    ]
)

# Error codes of a rejected load.
BAD_FILE_NAME = "BAD_FILE_NAME"
FILE_NOT_FOUND = "FILE_NOT_FOUND"
NO_DAY_PARTITION = "NO_DAY_PARTITION"
FIELD_COUNT = "FIELD_COUNT"
BAD_VALUE = "BAD_VALUE"
NEGATIVE_DURATION = "NEGATIVE_DURATION"

# Error codes of a day-opening request.
BAD_DATE = "BAD_DATE"
NO_INSTANCE = "NO_INSTANCE"
DAY_EXISTS = "DAY_EXISTS"

# The largest file epoch whose ids (epoch * 10^9 + position) still fit in a long.
MAX_FILE_EPOCH = 9_223_372_035
IDS_PER_FILE = 1_000_000_000

# Length of the searchable statement prefix.
QUERY_PREFIX_LENGTH = 1000

# Tenant and instance names must be usable as identifiers.
IDENTIFIER_PATTERN = "^[a-z_][a-z0-9_]*$"
