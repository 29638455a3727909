"""Readers for the warehouse's raw inputs, stored as Parquet tables.

`log_records` holds the records of the shipped CSV files, already split into
their `#`-separated fields; the other four tables are the folder listing and the
callers' requests. Each reader selects columns by name, so Parquet reads only
what a job uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("log_records", "log_files", "load_requests", "day_requests", "instance_registrations")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LogInputs:
    """The five raw inputs of a load: records, folder listing and the three request streams."""

    records: DataFrame
    files: DataFrame
    requests: DataFrame
    day_requests: DataFrame
    registrations: DataFrame


def read_inputs(spark: SparkSession, folder: str) -> LogInputs:
    return LogInputs(
        records=read_input(spark, folder, "log_records"),
        files=read_input(spark, folder, "log_files"),
        requests=read_input(spark, folder, "load_requests"),
        day_requests=read_input(spark, folder, "day_requests"),
        registrations=read_input(spark, folder, "instance_registrations"),
    )
