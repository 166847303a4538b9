"""Releases of the cohort for researchers, in which no patient stands out."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.cohort import date_shift
from cohortlake.operators.positions import PASS
from cohortlake.operators.privacy import with_patients_alike
from cohortlake.operators.store import write_partitioned_variants
from cohortlake.schemas import SAMPLE_KEY
from cohortlake.session import stage

# What others may know of a patient and look for in a release.
KNOWN_FACTS = ["tissue", "disease_group", "sex_inferred", "diagnosis"]


def mask_rare(samples: DataFrame, k: int) -> DataFrame:
    """``samples`` with ``masked`` and ``withheld``, so that the rest share their facts with k patients.

    A diagnosis is removed where fewer than ``k`` patients agree in all facts. Rows that are
    still in a group of fewer than ``k`` after that are to be withheld.
    """
    rare = F.col("n_patients") < k
    rows = with_patients_alike(samples, KNOWN_FACTS).withColumns({
        "masked": rare & F.col("diagnosis").isNotNull(),
        "diagnosis": F.when(~rare, F.col("diagnosis"))}).drop("n_patients")
    return with_patients_alike(rows, KNOWN_FACTS).withColumn("withheld", rare).drop("n_patients")


def research_release(samples: DataFrame, variants: DataFrame, path: str, secret: str,
                     run_time: datetime, k: int = 5) -> DataFrame:
    """Write a release under the new folder ``path`` and return its samples.

    ``samples`` has neither patient pseudonyms nor notes, and its dates are shifted per patient
    by an offset that only ``secret`` reveals. ``variants`` holds the passing variants of these
    samples, and ``release`` when it was made and how many rows were masked and withheld.
    """
    rows = stage(mask_rare(samples, k).select(
        *SAMPLE_KEY, *KNOWN_FACTS, F.date_add("collection_date", date_shift(secret)).alias("shifted_date"),
        "tumor_purity", "qc_status", "masked", "withheld"), "release")
    released = rows.filter("NOT withheld").drop("masked", "withheld")
    own = write_partitioned_variants(variants.filter(F.col("filter") == PASS).join(
        released.select(*SAMPLE_KEY), SAMPLE_KEY, "left_semi"), f"{path}/variants")
    counts = own.groupBy(*SAMPLE_KEY).agg(F.count(F.lit(1)).alias("n_variants"))
    released.join(counts, SAMPLE_KEY, "left").withColumn(
        "n_variants", F.coalesce("n_variants", F.lit(0).cast("bigint"))).write.parquet(f"{path}/samples")
    rows.agg(F.lit(run_time).cast("timestamp").alias("released_at"), F.lit(k).alias("k"),
             F.count_if(~F.col("withheld")).alias("n_released"),
             F.count_if(F.col("masked") & ~F.col("withheld")).alias("n_masked"),
             F.count_if("withheld").alias("n_withheld")).write.parquet(f"{path}/release")
    return samples.sparkSession.read.parquet(f"{path}/samples")
