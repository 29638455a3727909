"""DuckDB SQL that states what some jobs return, used to check them.

Each statement runs over the input tables registered as views under their own
names. Only jobs whose result follows directly from the raw tables have one;
the SQL files sit beside the plans they check.
"""

from __future__ import annotations

from importlib import resources

ORACLE_FILES = {
    "file_partition_keys": "file_partition_keys.sql",
    "tenant_create": "tenant_create.sql",
    "instance_table_create": "instance_table_create.sql",
    "duplicate_record_report": "duplicate_record_report.sql",
    "late_load_report": "late_load_report.sql",
}


def oracle_queries() -> dict[str, str]:
    folder = resources.files("stmtvault.plans").joinpath("sql")
    return {name: folder.joinpath(file).read_text(encoding="utf-8") for name, file in ORACLE_FILES.items()}
