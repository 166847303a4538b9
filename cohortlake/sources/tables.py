"""Raw landing data held in Parquet tables rather than files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Scans of fewer tasks than this may be spread, so that at most a few gigabytes are shuffled.
SPREAD_TASKS = 64


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table as stored."""
    return spark.read.parquet(path)


def read_for_parsing(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of raw text, spread over the cores, or SPREAD_TASKS of them.

    A table stored as a few large row groups scans in that many tasks, however
    many cores the cluster has, and CPU-heavy parsing then runs on a few of
    them. Such a scan is spread round-robin first. A larger table is read as it
    is, with no shuffle.
    """
    df = spark.read.parquet(path)
    cores = min(spark.sparkContext.defaultParallelism, SPREAD_TASKS)
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df
