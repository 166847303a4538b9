"""Corrected deliveries, research releases, MAF rows and column profiles; all records are made up."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import maf
from cohortlake.operators.profile import profile_table
from cohortlake.operators.store import CuratedStore, read_partitioned_variants
from cohortlake.plans import redeliveries as R
from cohortlake.plans import release
from cohortlake.schemas import SAMPLES, VARIANTS
from tests.compare import compare, duck
from tests.test_cohort_findings import NOW, rows_of, table

KEY = "sample_id batch_id chrom pos ref alt"


def test_redeliveries_correct_withdraw_and_insert(spark, workdir):
    def stored(*rows):
        return table(spark, VARIANTS, KEY + " gene vaf", [(s, b, "1", p, "A", "T", "G", v) for s, b, p, v in rows])

    old = stored(("S-1", "b1", 1, 0.5), ("S-1", "b1", 2, 0.5), ("S-1", "b1", 3, None), ("S-2", "b1", 1, 0.5),
                 ("S-3", "b1", 1, 0.5), ("S-1", "", 9, 0.25), ("S-4", "b0", 1, None)).withColumn(
        "ingested_at", F.lit("2025-01-01").cast("timestamp"))
    decoded = stored(("S-1", "b1", 1, 0.5), ("S-1", "b1", 3, 0.75), ("S-1", "b1", 4, 0.125), ("S-2", "b1", 7, 0.5)
                     ).drop("ingested_at").withColumns({"file_name": F.lit("f"), "line_no": F.lit(1)})
    failed = spark.createDataFrame([("b1", "S-2")], "landing_dir string, sample_id string")
    target = CuratedStore(spark, f"{workdir}/one")
    got = R.apply_redeliveries(None, old, decoded, failed, ["b1"], target, NOW)
    assert {(r.sample_id, r.batch_id, r.pos, r.change, r.vaf_before, r.vaf_after) for r in got.collect()} == {
        ("S-1", "b1", 1, "kept", 0.5, 0.5), ("S-1", "b1", 2, "withdrawn", 0.5, None),
        ("S-1", "b1", 3, "corrected", None, 0.75), ("S-1", "b1", 4, "inserted", None, 0.125),
        ("S-2", "b1", 1, "kept", 0.5, 0.5), ("S-2", "b1", 7, "inserted", None, 0.5),
        ("S-3", "b1", 1, "kept", 0.5, 0.5), ("S-1", "", 9, "kept", 0.25, 0.25), ("S-4", "b0", 1, "kept", None, None)}
    late = target.variants().filter(F.year("ingested_at") == 2026)
    assert sorted((r.sample_id, r.pos) for r in late.collect()) == [("S-1", 3), ("S-1", 4), ("S-2", 7)]
    replaced = spark.read.parquet(f"{workdir}/one/replaced")
    assert sorted((r.pos, r.vaf, r.change) for r in replaced.collect()) == [(2, 0.5, "withdrawn"), (3, None, "corrected")]
    again = R.apply_redeliveries(None, target.variants(), decoded, failed, ["b1"],
                                 CuratedStore(spark, f"{workdir}/two"), datetime(2027, 1, 1, tzinfo=timezone.utc))
    assert [tuple(r) for r in again.groupBy("change").count().collect()] == [("kept", 8)]
    assert spark.read.parquet(f"{workdir}/two/replaced").count() == 0


def test_release_hides_rare_patients(spark, workdir):
    rows = [(f"S-{i}", "b", f"P-{i}", "lung", "common") for i in range(3)]
    rows += [("S-3", "b", "P-3", "lung", "rare"), ("S-4", "b", None, "lung", "rare"), ("S-5", "b", None, "lung", None)]
    rows += [("S-6", "b", "P-6", "skin", "common"), ("S-6", "c", "P-6", "skin", "common"), ("S-7", "b", "P-7", "skin", None)]
    samples = table(spark, SAMPLES, "sample_id batch_id patient_id tissue diagnosis", rows).withColumn("notes", F.lit("x"))
    variants = table(spark, VARIANTS, KEY + " filter", [
        ("S-0", "b", "1", 1, "A", "T", "PASS"), ("S-0", "b", "1", 2, "A", "T", "LOWQ"), ("S-0", "c", "1", 1, "A", "T", "PASS"),
        ("S-3", "b", "1", 1, "A", "T", "PASS"), ("S-6", "b", "1", 1, "A", "T", "PASS")])
    got = release.research_release(samples, variants, f"{workdir}/r", "secret", NOW, k=3)
    assert {(r.sample_id, r.diagnosis, r.n_variants) for r in got.collect()} == {
        ("S-0", "common", 1), ("S-1", "common", 0), ("S-2", "common", 0), ("S-3", None, 1), ("S-4", None, 0), ("S-5", None, 0)}
    assert not {"patient_id", "notes"} & set(got.columns)
    out = read_partitioned_variants(spark, f"{workdir}/r/variants")
    assert sorted(r.sample_id for r in out.collect()) == ["S-0", "S-3"]
    log = spark.read.parquet(f"{workdir}/r/release").first()
    assert (log.n_released, log.n_masked, log.n_withheld) == (6, 2, 3)


def test_mutation_annotations(spark, workdir):
    rows = [("1", 10, "A", "T", "missense_variant", "G"), ("chr1", 20, "AC", "A", "frameshift_variant", "G"),
            ("1", 30, "A", "AGG", "intron_variant&splice_donor_variant", "G"), ("1", 40, "CAT", "CGG,*,cat,", None, None),
            ("1", 50, "GATC", "GA", "inframe_deletion", "G"), ("1", 60, "a", "AT", "frameshift_variant", "G"),
            ("1", 70, "A", "<DEL>", "intron_variant", "G")]
    variants = table(spark, VARIANTS, KEY + " consequence gene filter dp",
                     [("S-1", "b", c, p, r, a, q, g, "PASS", 7) for c, p, r, a, q, g in rows]
                     + [("S-1", "b", "1", 1, "A", "T", None, None, "LOWQ", 1)])
    got = maf.mutation_annotations(variants)
    assert sorted(rows_of(got.select("Start_Position", "End_Position", "Reference_Allele", "Tumor_Seq_Allele2",
                                     "Variant_Type", "Variant_Classification", "Hugo_Symbol"))) == [
        (10, 10, "A", "T", "SNP", "Missense_Mutation", "G"), (21, 21, "C", "-", "DEL", "Frame_Shift_Del", "G"),
        (30, 31, "-", "GG", "INS", "Splice_Site", "G"), (41, 42, "AT", "GG", "DNP", "Targeted_Region", "Unknown"),
        (52, 53, "TC", "-", "DEL", "In_Frame_Del", "G"), (60, 61, "-", "T", "INS", "Frame_Shift_Ins", "G")]
    maf.write_maf(got.coalesce(1), f"{workdir}/maf")
    lines = [r.value for r in spark.read.text(f"{workdir}/maf").collect()]
    assert lines[0].split("\t") == got.columns
    assert "G\tchr1\t10\t10\tMissense_Mutation\tSNP\tA\tT\tS-1.b\t7\t\t" in lines


@pytest.mark.parametrize("name", ["curated_samples", "curated_variants"])
def test_profiles_match_sql(spark, data_root, name):
    for folder in ("sf0.001", "odd"):
        rows = spark.read.parquet(str(data_root / folder / f"{name}.parquet"))
        parts = []
        for column, kind in rows.dtypes:
            number = kind in ("float", "double", "int", "bigint")
            limits = [f"{f}({column}) FILTER (NOT isnan(CAST({column} AS DOUBLE)))::DOUBLE" if number else "NULL::DOUBLE"
                      for f in ("min", "max")]
            listed = (f"CASE WHEN count(DISTINCT {column}) <= 20 THEN coalesce(list_sort(list(DISTINCT {column}) "
                      f"FILTER ({column} IS NOT NULL)), []) END" if kind == "string" else "NULL")
            parts.append(f"""SELECT 't' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
                count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct, {limits[0]} AS min_number,
                {limits[1]} AS max_number, {listed}::VARCHAR[] AS text_values,
                (SELECT coalesce(list(batch_id ORDER BY batch_id), []) FROM (SELECT batch_id FROM {name} GROUP BY batch_id
                 HAVING count({column}) = 0)) AS empty_batches FROM {name}""")
        assert compare(profile_table(rows, "t"), duck(str(data_root / folder)), " UNION ALL ".join(parts)) is None
    empty = {r.column_name: r for r in profile_table(rows.limit(0), "t").collect()}
    assert len(empty) == len(rows.columns) and empty["sample_id"].text_values == [] == empty["sample_id"].empty_batches
    assert empty["ingested_at"].text_values is None and empty["ingested_at"].n_rows == 0
