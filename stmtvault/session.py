"""Session settings the jobs rely on, and the shared scratch folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession

# Whole records that one task of a shuffle gets, about; some 100 MB.
ROWS_PER_TASK = 500_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged intermediate results.

    It is the session's `spark.checkpoint.dir`. Only a local session may leave that
    unset; it gets a fresh folder of its own machine. On a cluster other machines
    could not read such a folder, so there the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("Set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="stmtvault-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder."""
    import uuid

    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def staged(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared scratch folder and read it back.

    This cuts the lineage, so later steps (and a lost executor) reread the written
    files, and of these only the columns they need, instead of working it out again. It is read in
    the given session: a stream's batches have their own, whose writes another one may not see.
    """
    path = scratch_path(spark, f"stage-{name}")
    frame.write.parquet(path)
    # Read with the known schema: an empty result leaves no files to infer it from.
    return spark.read.schema(frame.schema).parquet(path)


def spread(frame: DataFrame, rows: int, *keys: str | Column) -> DataFrame:
    """`frame` dealt by its keys over enough tasks for `rows` rows, where the session's own number of tasks is too small.

    That number is fixed, so each task would get more and more as the input grows.
    """
    tasks = rows // ROWS_PER_TASK
    if tasks <= int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return frame
    return frame.repartition(tasks, *keys)
