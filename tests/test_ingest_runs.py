"""Loads, streams and gates on a small landing zone whose results are stated by hand."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import cohort as C
from cohortlake.operators import store as S
from cohortlake.operators.audit import QualityGateError
from cohortlake.plans import ingest as I
from cohortlake.plans import jobs
from tests.test_landing_and_store import build_zone, write


@pytest.fixture()
def zone(workdir):
    return build_zone(os.path.join(workdir, "landing"))


def test_loads_report_rows_offered_and_inserted(spark, zone, workdir):
    store = S.CuratedStore(spark, os.path.join(workdir, "store"))
    for _ in range(2):
        I.ingest_batch(spark, zone, store, "batch_2026_01")
    samples = [(r.sample_rows, r.samples_inserted) for r in
               store.reports("samples").orderBy("loaded_at").collect()]
    variants = [(r.variants_offered, r.variants_inserted) for r in
                store.reports("variants").orderBy("loaded_at").collect()]
    assert samples == [(3, 3), (3, 0)]
    assert variants == [(4, 3), (4, 0)]


def test_blank_batch_is_not_loaded_again(spark, workdir):
    from datetime import datetime, timezone
    rows = spark.createDataFrame(
        [("S-1", "", "chr1", 5, "A", "T", "f", 1)],
        "sample_id string, batch_id string, chrom string, pos bigint, ref string, alt string, "
        "file_name string, line_no bigint")
    for c in S.VARIANT_VALUE_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    store = S.CuratedStore(spark, os.path.join(workdir, "store"))
    for day in (1, 2):
        S.load_variants(store, rows, [""], datetime(2026, 1, day, tzinfo=timezone.utc))
    assert [(r.batch_id, r.pos) for r in store.variants().collect()] == [("", 5)]


def test_gate_fails_a_run_and_names_the_checks(spark, zone, workdir):
    store = S.CuratedStore(spark, os.path.join(workdir, "clean"))
    I.ingest_batch(spark, zone, store, "batch_2026_01", gate=True)
    bad = S.CuratedStore(spark, os.path.join(workdir, "bad"))
    I.ingest_batch(spark, zone, bad, "batch_2026_01")
    bad.append_samples(bad.samples().limit(1).withColumn("sample_id", F.lit("S-9"))
                       .withColumn("tumor_purity", F.lit(1.5).cast("float")))
    with pytest.raises(QualityGateError, match="purity_out_of_range"):
        I.ingest_batch(spark, zone, bad, "batch_2026_01", gate=True)


def test_dates_shift_by_patient_and_secret(spark, data_root):
    with pytest.raises(ValueError):
        jobs.shift_collection_dates(spark, str(data_root / "sf0.001"))
    rows = spark.sql("""SELECT concat('S-', id) AS sample_id, 'b' AS batch_id,
        concat('P-', id % 20) AS patient_id, date'2026-03-01' AS collection_date FROM range(40)""")
    samples = S.conform_to_schema(rows, S.SAMPLES, None)

    def shifted(secret):
        return {r[0]: r[1:] for r in C.shift_collection_dates(samples, secret).select(
            "sample_id", *[c for c in C.shift_collection_dates(samples, secret).columns
                           if "date" in c]).collect()}
    a, b = shifted("one"), shifted("two")
    assert all(a[f"S-{i}"] == a[f"S-{i + 20}"] for i in range(20))
    assert a != b
