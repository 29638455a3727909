"""Positions in a global order, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtvault.llm.scratch import saved


def numbered(rows: DataFrame, columns: list, name: str) -> DataFrame:
    """`rows` with the column `name`: 0, 1, 2 ... in the order of `columns`.

    The table is range-partitioned and saved, so that a lost executor can't change which row
    got which number. Each partition counts from its own offset.
    """
    parts = saved(rows.repartitionByRange(*columns).withColumn("_part", F.spark_partition_id()), "ordered")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*columns)) - 1
    return parts.withColumn("_inside", inside).join(offsets, "_part").withColumn(name, F.col("_offset") + F.col("_inside")).drop("_part", "_inside", "_offset")
