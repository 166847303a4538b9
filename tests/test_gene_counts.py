"""Gene counts added batch by batch equal counting everything again; all records are made up."""

import random

import pytest
from pyspark.sql import functions as F

from cohortlake.plans.gene_counts import GeneCounts
from cohortlake.schemas import VARIANTS
from tests.test_cohort_findings import table


def test_counts_after_each_batch(spark, workdir):
    rng = random.Random(8)
    rows = [(f"S-{rng.randrange(4000)}", b, rng.choice(["A", "A", "B", None]), rng.choice([0.5, 0.25, None]), "PASS")
            for b in ("b1", "b2", "b3") for _ in range(6000)]
    rows += [("S-1", "b2", "late", None, "PASS"), ("S-1", "b0", "A", 0.5, "LOWQ")]
    variants = table(spark, VARIANTS, "sample_id batch_id gene vaf filter", rows)
    counts = GeneCounts(spark, f"{workdir}/counts")
    for batch in ("b0", "b1", "b2", "b2", "b1", "b3"):
        GeneCounts(spark, f"{workdir}/counts").add(batch, variants)
    assert counts.batches() == ["b0", "b1", "b2", "b3"]
    got = {(r.batch_id, r.gene): r for r in counts.history().collect()}
    expected = set()
    for last in ("b1", "b2", "b3"):
        for gene in {r[2] for r in rows if r[1] <= last and r[4] == "PASS"}:
            own = [r for r in rows if r[1] <= last and r[2] == gene and r[4] == "PASS"]
            r, vafs = got[last, gene], [x[3] for x in own if x[3] is not None]
            expected.add((last, gene))
            assert r.n_variants == len(own)
            assert r.n_samples_approx == pytest.approx(len({x[0] for x in own}), rel=0.05)
            assert r.mean_vaf == (pytest.approx(sum(vafs) / len(vafs)) if vafs else None)
    assert got.keys() == expected


def test_a_batch_that_failed_part_way_is_added_again(spark, workdir):
    variants = table(spark, VARIANTS, "sample_id batch_id gene filter", [("S-1", "b1", "A", "PASS")])
    counts = GeneCounts(spark, f"{workdir}/counts")
    counts.add("b1", variants)
    counts._after(0).write.parquet(f"{workdir}/counts/after/1")  # written, but not entered in the list
    counts.add("b2", variants.withColumn("batch_id", F.lit("b2")))
    assert [(r.n_samples_approx, r.n_variants) for r in counts.summary().collect()] == [(1, 2)]
