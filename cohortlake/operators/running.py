"""Running totals over sorted rows of which one group may be too large for a task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.session import stage

_TOTALS = {"sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
           "min": (F.min, F.least), "max": (F.max, F.greatest)}


def running(rows: DataFrame, group: list[str], order: str, totals: dict[str, tuple[str, str]],
            before: bool = False) -> DataFrame:
    """``rows`` with a column per running total, ``{"name": ("sum", "column")}``; also min and max.

    Totals run over the rows of a ``group`` in ascending ``order``, which must differ between
    them, up to and including the row itself, or only up to the one ``before`` it. Nulls are
    skipped.

    Rows are dealt to tasks by ranges of group and order, and each task takes up its first
    group where the tasks before it left off.
    """
    rows = stage(rows.repartitionByRange(*group, order)
                 .withColumn("task_no", F.spark_partition_id()), "ordered")
    own = Window.partitionBy("task_no", *group).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(*group).orderBy("task_no").rowsBetween(
        Window.unboundedPreceding, -1)
    per_task = rows.groupBy("task_no", *group).agg(
        *[_TOTALS[kind][0](column).alias(name) for name, (kind, column) in totals.items()])
    # Only the first group of a task can have begun before it, so this has a row per task at most.
    carried = per_task.select(
        F.col("task_no").alias("task_no_before"), *[F.col(g).alias(f"{g}_before") for g in group], F.count(F.lit(1)).over(earlier).alias("tasks_before"),
        *[_TOTALS[kind][0](name).over(earlier).alias(f"{name}_before")
          for name, (kind, _) in totals.items()]).filter("tasks_before > 0").drop("tasks_before")

    def total(name: str, kind: str, column: str) -> Column:
        return _TOTALS[kind][1](F.col(f"{name}_before"), F.col(f"{name}_own")).alias(name)

    with_own = rows.select("*", *[_TOTALS[kind][0](column).over(own).alias(f"{name}_own")
                                  for name, (kind, column) in totals.items()])
    same = [F.col(c).eqNullSafe(F.col(f"{c}_before")) for c in ("task_no", *group)]
    return with_own.join(F.broadcast(carried), same, "left").select(
        *[c for c in rows.columns if c != "task_no"],
        *[total(name, *what) for name, what in totals.items()])
