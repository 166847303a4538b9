"""Publishing landing directories whose new rows pass the data-quality checks.

Readers see the published store only. A directory's new rows are checked before
they are written to it, and a directory that fails a check leaves it untouched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.audit import QualityGateError
from cohortlake.operators.store import CuratedStore, conform_to_schema, new_variants
from cohortlake.schemas import SAMPLE_KEY, SAMPLES, VARIANTS
from cohortlake.session import stage

RESULT = ("landing_dir string, published boolean, failed_checks array<string>, "
          "new_samples bigint, new_variants bigint")


def _outside_unit(c: str) -> Column:
    return (F.col(c) < 0) | (F.col(c) > 1)


def publish_checked(store: CuratedStore, clean: DataFrame, decoded: DataFrame,
                    directories: list[str], run_time: datetime, strict: bool = False) -> DataFrame:
    """Publish each directory's new rows if they pass; a row per directory says what happened.

    ``clean`` holds the directories' cleaned manifest rows and ``decoded`` the variants of
    their admitted files. Directories count in name order: a sample that several offer is
    new in the first, and again in later ones while none that offered it was published.
    Checks are ``purity_range`` and ``vaf_range``, values from 0 to 1; NULL passes. With
    ``strict``, directories that pass are published and the run then ends in
    ``QualityGateError`` naming what failed.
    """
    spark = store.spark
    offers = clean.join(store.samples().select(*SAMPLE_KEY), SAMPLE_KEY, "left_anti")
    dirs = offers.groupBy(*SAMPLE_KEY).agg(F.array_sort(F.collect_set("landing_dir")).alias("dirs"))
    samples = stage(offers.join(dirs, SAMPLE_KEY).withColumn(
        "earlier", F.filter("dirs", lambda d: d < F.col("landing_dir"))).drop("dirs"), "new-samples")
    variants = stage(new_variants(store.variants(), decoded, directories), "new-variants")

    # Counts per directory and set of earlier directories: a few rows, whatever the cohort's size.
    offered: dict[str, list] = {}
    for r in samples.groupBy("landing_dir", "earlier").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(_outside_unit("tumor_purity")).alias("bad")).collect():
        offered.setdefault(r.landing_dir, []).append((set(r.earlier), r.n, r.bad))
    called = {r.batch_id: (r.n, r.bad) for r in variants.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_outside_unit("vaf")).alias("bad")).collect()}

    published, results = [], []
    for name in sorted(directories):
        new = [(n, bad) for earlier, n, bad in offered.get(name, []) if not earlier & set(published)]
        n_variants, bad_vafs = called.get(name, (0, 0))
        failed = [check for check, bad in [("purity_range", sum(b for _, b in new)),
                                           ("vaf_range", bad_vafs)] if bad]
        if not failed:
            published.append(name)
        results.append((name, not failed, failed, sum(n for n, _ in new), n_variants))

    passed = F.array(*map(F.lit, published)).cast("array<string>")
    store.append_samples(conform_to_schema(
        samples.filter(F.col("landing_dir").isin(published)
                       & ~F.arrays_overlap("earlier", passed)), SAMPLES, run_time))
    store.append_variants(conform_to_schema(
        variants.filter(F.col("batch_id").isin(published)), VARIANTS, run_time))
    held_back = [f"{name}: {', '.join(failed)}" for name, ok, failed, *_ in results if not ok]
    if strict and held_back:
        raise QualityGateError("not published: " + "; ".join(held_back))
    return spark.createDataFrame(results, RESULT)
