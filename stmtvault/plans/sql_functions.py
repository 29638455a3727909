"""Per-tenant SQL table functions over the stored log.

For each tenant, `<tenant>_select_pid(instance_name, pid, day)` traces one
process and `<tenant>_select_query_pid_count(instance_name, text, day)`
summarises statements by prefix. Each reads only that tenant's partitions, so an
instance of another tenant simply matches nothing, and an instance added later is
covered at once. Spark turns the instance and the day into partition filters. They
are temporary functions, which Spark lets callers name without a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtvault.schema import TRACE_COLUMNS, TYPED_FIELDS

_TRACE_TYPES = {
    "log_id": "BIGINT", "log_sample_time": "DATE", "log_timestamp": "BIGINT",
    **{f.name: f.dataType.simpleString().upper() for f in TYPED_FIELDS},
}

# Turns `lower(text) || '%'` into a LIKE pattern Spark accepts: a backslash
# before an ordinary character is dropped, since it only made that character literal.
_PATTERN_SQL = "regexp_replace(concat(lower(translate(p_text, 'Σİ', 'σi')), '%'), '(?s)(\\\\\\\\[%_\\\\\\\\])|\\\\\\\\(.)', '$1$2')"


def pid_function_sql(warehouse, tenant: str) -> str:
    cols = ", ".join(f"`{c}`" for c in TRACE_COLUMNS)
    returns = ", ".join(f"`{c}` {_TRACE_TYPES[c]}" for c in TRACE_COLUMNS)
    return (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {tenant}_select_pid(p_instance STRING, p_pid INT, p_day DATE) "
        f"RETURNS TABLE ({returns}) RETURN "
        f"SELECT {cols} FROM {warehouse.log_table} "
        f"WHERE tenant = '{tenant}' AND instance_name = p_instance AND pid = p_pid AND log_sample_time = p_day ORDER BY log_id"
    )


def prefix_function_sql(warehouse, tenant: str) -> str:
    return (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {tenant}_select_query_pid_count("
        "p_instance STRING, p_text STRING, p_day DATE) "
        "RETURNS TABLE (pid INT, sql_count BIGINT, avg_duration DECIMAL(22,7), "
        "min_duration DECIMAL(18,3), max_duration DECIMAL(18,3)) RETURN "
        "SELECT pid, count(1) AS sql_count, CAST(avg(duration) AS DECIMAL(22,7)) AS avg_duration, "
        "min(duration) AS min_duration, max(duration) AS max_duration "
        f"FROM {warehouse.log_table} "
        f"WHERE tenant = '{tenant}' AND instance_name = p_instance AND log_sample_time = p_day AND query_prefix LIKE {_PATTERN_SQL} "
        "GROUP BY pid ORDER BY sql_count DESC, pid ASC NULLS LAST"
    )


def register_search_functions(warehouse, tenants: list[str] | None = None) -> DataFrame:
    """(Re)create both functions for every tenant, or those given; one row per function with the instances it spans."""
    rows = []
    for tenant in warehouse.tenants() if tenants is None else tenants:
        n = len(warehouse.instances(tenant))
        warehouse.spark.sql(pid_function_sql(warehouse, tenant))
        warehouse.spark.sql(prefix_function_sql(warehouse, tenant))
        rows += [(tenant, f"{tenant}_select_pid", n), (tenant, f"{tenant}_select_query_pid_count", n)]
    return warehouse.spark.createDataFrame(rows, "tenant string, function_name string, instances bigint").select(
        "tenant", "function_name", F.col("instances").cast("long")
    )
