"""Reading input tables and staging intermediate rows in the shared folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.session import new_run_folder

_SOURCE_ROOT = str(Path(__file__).resolve().parents[2])


def _let_local_workers_import(spark: SparkSession) -> None:
    """With a local master, start Python workers with this package on their path.

    On a cluster it is shipped with the application, as with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    if spark.sparkContext.master.startswith("local") and "PYTHONPATH" not in environment:
        environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [_SOURCE_ROOT, os.environ.get("PYTHONPATH")]))


def share(spark: SparkSession, value):
    """``value`` as a broadcast variable for tasks that use this package."""
    _let_local_workers_import(spark)
    return spark.sparkContext.broadcast(value)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read back.

    Later steps read the files, so a lost executor costs a re-read and not the
    work done so far, and columns nobody asks for are never read again.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_with_row_ids(df: DataFrame, purpose: str, name: str = "row_id") -> DataFrame:
    """``df`` staged with a unique long per row, fixed once written; repeated rows differ by it."""
    return stage(df.withColumn(name, F.monotonically_increasing_id()), purpose)


def identified(df: DataFrame, purpose: str) -> tuple[DataFrame, list[str]]:
    """``df`` with columns that identify each row in every later scan, and their names.

    Rows of a plain file scan are known by file and place in it; other rows are
    staged first.
    """
    plan = df._jdf.queryExecution().analyzed().getClass().getSimpleName()
    if plan != "LogicalRelation" or "_metadata" in map(str.lower, df.columns):
        name = free_name(df, "row_key")
        return stage_with_row_ids(df, purpose, name), [name]
    file, place = free_name(df, "row_file"), free_name(df, "row_place")
    return df.select("*", F.col("_metadata.file_path").alias(file),
                     F.col("_metadata.row_index").alias(place)), [file, place]


class Scratch:
    """Staged rows that are deleted when a block of work is done: ``with Scratch(spark) as s``."""

    def __init__(self, spark: SparkSession):
        self.spark, self.root, self.count = spark, new_run_folder(spark, "scratch"), 0

    def stage(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        root.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(root, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
