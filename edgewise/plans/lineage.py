"""Materialising intermediate tables that several actions reuse."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder (spark.checkpoint.dir or setCheckpointDir), if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def materialize(df: DataFrame) -> DataFrame:
    """Compute df once and cut its lineage.

    With a checkpoint folder the rows are written there as a parquet table and read back: one
    computation, a lineage that survives lost executors, and column pruning for later readers.  (An
    eager Dataset.checkpoint would compute the plan twice.)  Without a checkpoint folder the rows are
    persisted to memory and disk instead.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if base:
        path = f"{base.rstrip('/')}/edgewise-tables/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder for tables and files a job writes."""
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir (a folder shared by the cluster) or pass an output folder")
    return f"{base.rstrip('/')}/edgewise-{name}-{uuid.uuid4().hex[:12]}"
