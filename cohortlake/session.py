"""Where jobs keep the tables they write for a run: under the session's checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# The JVM never compiles a method of over 8,000 bytes but interprets it for every row. With
# this limit, Spark runs wide projections as many small methods.
WIDE_ROWS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Opening a file counts as reading 4 MB by default, which makes a task of every 32 small files.
SMALL_FILES = {"spark.sql.files.openCostInBytes": str(256 * 1024)}

# Folders of staged rows that the innermost ``discard_staged`` block deletes.
_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (``spark.checkpoint.dir``).

    Stores and reports a job writes for a run live in a fresh subfolder of it,
    so every executor sees them and nothing lands on a machine-local disk. Only
    a local-mode session without the setting gets a new temporary folder, since
    there the driver's disk is the only disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="cohortlake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the scratch root for one job run."""
    return f"{scratch_root(spark)}/cohortlake/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def discard_staged(spark: SparkSession) -> Iterator[None]:
    """Delete what ``stage`` writes inside this block when it ends, but for rows staged to keep."""
    made: list[str] = []
    token = _staged.set(made)
    try:
        yield
    finally:
        _staged.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def new_staged_folder(spark: SparkSession, purpose: str, keep: bool = False) -> str:
    """A new folder for staged rows; without ``keep`` a ``discard_staged`` block deletes it."""
    path, made = new_run_folder(spark, purpose), _staged.get()
    if made is not None and not keep:
        made.append(path)
    return path


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Actions inside this block run with ``settings``; the session's own return after it."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stage(df: DataFrame, purpose: str, keep: bool = False, options: dict[str, str] | None = None
          ) -> DataFrame:
    """``df`` written as Parquet under the scratch root and read back.

    What is costly or may differ between two scans happens once; later steps read
    the stored rows, also after an executor is lost. ``keep`` lets them outlive a
    ``discard_staged`` block. ``options`` are those of the Parquet writer.
    """
    path = new_staged_folder(df.sparkSession, purpose, keep)
    with with_settings(df.sparkSession, WIDE_ROWS):
        df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
