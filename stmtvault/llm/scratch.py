"""Intermediate tables in the cluster's shared folder, where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stmtvault.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the shared folder and read it back; later steps then never recompute it."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
