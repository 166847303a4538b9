"""Bringing stored variants in line with what the landing directories hold today.

Loads never change a stored row. When a laboratory delivers corrected files, this job
makes a new version of the store from the old one and the files as they are now.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.audit import COMPARED_COLUMNS
from cohortlake.operators.joins import broadcast_if_small
from cohortlake.operators.store import CuratedStore, conform_to_schema, first_offer_per_variant
from cohortlake.schemas import SAMPLE_KEY, VARIANT_COLUMNS, VARIANT_KEY, VARIANTS
from cohortlake.session import stage

_VALUES = [c for c in VARIANT_COLUMNS if c not in VARIANT_KEY]


def variant_changes(stored: DataFrame, decoded: DataFrame, failed: DataFrame,
                    run_time: datetime) -> DataFrame:
    """What becomes of each variant key: the key, ``change``, and its ``old`` and ``new`` values.

    ``inserted`` and ``corrected`` variants take the values delivered now. A stored variant
    that is delivered no longer is ``withdrawn`` if its specimen has other variants in the
    same directory and no file there that failed; else it is ``kept``, as are unchanged ones.
    """
    offered = conform_to_schema(first_offer_per_variant(decoded), VARIANTS, run_time)
    broken = failed.select("sample_id", F.col("landing_dir").alias("batch_id"))
    complete = decoded.select(*SAMPLE_KEY).distinct().join(broken, SAMPLE_KEY, "left_anti").withColumn(
        "complete", F.lit(True)).checkpoint()
    differs = reduce(or_, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in COMPARED_COLUMNS])
    change = (F.when(F.col("old").isNull(), "inserted")
              .when(F.col("new").isNull(), F.when(F.col("complete"), "withdrawn").otherwise("kept"))
              .when(differs, "corrected").otherwise("kept"))
    return (stored.select(*VARIANT_KEY, F.struct(*_VALUES).alias("old"))
            .join(offered.select(*VARIANT_KEY, F.struct(*_VALUES).alias("new")), VARIANT_KEY, "full")
            .join(broadcast_if_small(complete), SAMPLE_KEY, "left")
            .select(*VARIANT_KEY, change.alias("change"), "old", "new"))


def apply_redeliveries(samples: DataFrame | None, stored: DataFrame, decoded: DataFrame,
                       failed: DataFrame, batches: list[str], target: CuratedStore,
                       run_time: datetime) -> DataFrame:
    """Write the updated tables to the empty store ``target``; return each key's change and vaf.

    ``decoded`` holds the variants of all admitted files of ``batches``, and ``failed`` the
    files that could not be decoded. Other batches are copied without being compared. Rows
    that were corrected or withdrawn are kept as they were in ``<target>/replaced``, with the
    time of the change. The store that ``stored`` comes from is left as it is, so a run that
    failed can be repeated with another target.
    """
    delivered = F.col("batch_id").isin(batches)
    changes = stage(variant_changes(stored.filter(delivered), decoded, failed, run_time), "variant-changes")
    now = F.when(F.col("change").isin("inserted", "corrected"), F.col("new")).when(
        F.col("change") == "kept", F.col("old"))
    changes = changes.withColumn("now", now)
    others = stored.filter(~delivered)
    target.seed(samples, changes.filter("now IS NOT NULL").select(*VARIANT_KEY, "now.*").unionByName(
        others.select(*VARIANT_COLUMNS)))
    (changes.filter(F.col("change").isin("corrected", "withdrawn"))
     .select(*VARIANT_KEY, "old.*", "change", F.lit(run_time).cast("timestamp").alias("changed_at"))
     .write.parquet(f"{target.root}/replaced"))
    return changes.select(*VARIANT_KEY, "change", F.col("old.vaf").alias("vaf_before"),
                          F.col("now.vaf").alias("vaf_after")).unionByName(
        others.select(*VARIANT_KEY, F.lit("kept").alias("change"), F.col("vaf").alias("vaf_before"),
                      F.col("vaf").alias("vaf_after")))
