"""What a server says about itself in its log: connections, checkpoints, vacuums and analyzes.

The patterns are those of the server's own messages, from the start of the text and with their exact case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtvault.functions.parsing import utc_hour
from stmtvault.schema import INSTANCE_PARTITION

OPENING = "connection authorized:"
CLOSING = "disconnection:"
_SESSION_TIME = r"^disconnection: session time: ([0-9]{1,6}):([0-5][0-9]):([0-5][0-9])\.([0-9]{3})(?:\s|\z)"
_MILLISECONDS = (3_600_000, 60_000, 1000, 1)

CHECKPOINT = "checkpoint complete:"
_BUFFERS = r"^checkpoint complete: wrote ([0-9]{1,9}) buffers"
_TABLE_WORK = r'^automatic (?:aggressive (?=vacuum))?(vacuum|analyze) of table "([^"]*)"'


def connection_activity(log: DataFrame) -> DataFrame:
    """Connections opened and closed per instance, UTC hour, role and database, with session lengths, to find clients that reconnect too often.

    A closing without a readable session length still counts as closed.
    """
    opened, closed = F.col("query").startswith(OPENING), F.col("query").startswith(CLOSING)
    parts = [F.regexp_extract("query", _SESSION_TIME, i + 1).try_cast("long") * ms for i, ms in enumerate(_MILLISECONDS)]
    messages = log.where(opened | closed).withColumn("hour", utc_hour("log_time")).withColumn("_ms", sum(parts[1:], parts[0]))
    return messages.groupBy("tenant", "instance_name", "hour", "user_name", "database_name").agg(
        F.count_if(opened).alias("opened"), F.count_if(closed).alias("closed"), F.sum("_ms").alias("total_session_ms"), F.max("_ms").alias("max_session_ms")
    )


def maintenance_activity(log: DataFrame) -> DataFrame:
    """Checkpoints per instance and day with the buffers they wrote, and automatic vacuums and analyzes by table."""
    query = F.col("query")
    checkpoint = query.startswith(CHECKPOINT)
    work = log.where(checkpoint | query.rlike(_TABLE_WORK)).select(
        "tenant", "instance_name", INSTANCE_PARTITION[0], "log_time",
        F.when(checkpoint, "checkpoint").otherwise(F.regexp_extract(query, _TABLE_WORK, 1)).alias("activity"),
        F.when(~checkpoint, F.regexp_extract(query, _TABLE_WORK, 2)).alias("table_name"),
        F.regexp_extract(query, _BUFFERS, 1).try_cast("long").alias("_buffers"),
    )
    return work.groupBy("tenant", "instance_name", INSTANCE_PARTITION[0], "activity", "table_name").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("_buffers").alias("buffers"), F.min("log_time").alias("first_at"), F.max("log_time").alias("last_at")
    )
