"""Cohort findings on a few rows whose results are stated by hand; all records are made up."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import cohort as C
from cohortlake.operators import landing as L
from cohortlake.operators import privacy as P
from cohortlake.operators import store as S
from cohortlake.operators import vcf as V
from cohortlake.operators.audit import QualityGateError
from cohortlake.plans.publish import publish_checked
from cohortlake.schemas import SAMPLES, VARIANTS

NOW = datetime(2026, 1, 1, tzinfo=timezone.utc)


def table(spark, schema, names, rows):
    """Rows of ``names`` in the layout ``schema``; other columns are NULL."""
    kept = {f.name: f.dataType for f in schema.fields}
    ddl = ", ".join(f"{n} {kept[n].simpleString()}" for n in names.split())
    df = spark.createDataFrame(rows, ddl)
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                       for c, t in kept.items()])


def variants(spark, rows):
    return table(spark, VARIANTS, "sample_id batch_id chrom pos filter gene vaf hotspot", rows
                 ).fillna({"ref": "A", "alt": "T"})


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def samples(spark):
    return table(spark, SAMPLES, "sample_id batch_id patient_id tissue qc_status tumor_purity", [
        ("S-1", "b1", "P-1", "lung", "PASS", 0.5), ("S-1", "b2", "P-1", "lung", "PASS", 0.5),
        ("S-2", "b1", "P-2", "colon", "PASS", 0.5), ("S-3", "b1", "P-3", None, "FAIL", 0.5)])


@pytest.fixture(scope="module")
def calls(spark):
    return variants(spark, [
        ("S-1", "b1", "chr1", 10, "PASS", "KRAS", 0.1, True),
        ("S-1", "b2", "1", 10, "PASS", "KRAS", 0.2, False),
        ("S-1", "b2", "chr1", 20, "PASS", "TP53", None, None),
        ("S-2", "b1", "chr1", 10, "PASS", "KRAS", 0.4, None),
        ("S-2", "b1", "chr2", 5, "LOWQ", "TP53", 0.9, True),
        ("S-3", "b1", "chr1", 10, "PASS", "NRAS", 0.3, False),
        ("S-9", "b1", "chr3", 7, "PASS", None, 0.5, True)])


def test_hotspots_count_samples_once_and_unflagged_rows(samples, calls):
    assert rows_of(C.hotspot_recurrence(samples, calls)) == [
        ("chr1", 10, "A", "T", 3, 1, ["colon", "lung"])]


def test_sites_never_flagged_leave_before_samples_are_gathered(samples, calls):
    plan = C.hotspot_recurrence(samples, calls)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan


def test_recurrent_sites_need_two_samples(calls):
    assert rows_of(C.recurrent_variants(calls)) == [
        ("chr1", 10, "A", "T", 3, 3, ["KRAS", "NRAS"])]


def test_vaf_quantiles_interpolate(calls):
    got = {r.gene: r for r in C.vaf_distribution_by_gene(calls).collect()}
    assert set(got) == {"KRAS", "NRAS", "TP53", None}
    assert got["KRAS"].n_vaf == 3 and got["KRAS"].vaf_p50 == pytest.approx(0.2)
    assert got["KRAS"].vaf_p75 == pytest.approx(0.3) and got["KRAS"].vaf_p10 == pytest.approx(0.12)
    assert tuple(got["TP53"])[1:] == (0, None, None, None, None, None)


def test_concordance_of_resequenced_samples(spark, calls):
    assert rows_of(C.resequencing_concordance(calls)) == [("S-1", "b1", "b2", 1, 2, 1, 0.5)]
    apart = variants(spark, [("S-1", b, "chr1", i, "PASS", None, None, None)
                             for i, b in enumerate(["b1", "b2", "b3"])])
    assert sorted(rows_of(C.resequencing_concordance(apart))) == [
        ("S-1", a, b, 1, 1, 0, 0.0) for a, b in [("b1", "b2"), ("b1", "b3"), ("b2", "b3")]]


def test_burden_counts_covered_positions_once(spark):
    names = [f"S-{i}" for i in range(1, 8)]
    samples = table(spark, SAMPLES, "sample_id batch_id", [(s, "b") for s in names])
    regions = spark.createDataFrame(
        [("S-1", "b", "chr1", 0, 60), ("S-1", "b", "1", 40, 100), ("S-1", "b", "chr1", 50, 55)]
        + [(s, "b", "chr1", 0, 100) for s in names[1:6]],
        "sample_id string, batch_id string, chrom string, start_pos bigint, end_pos bigint")
    hit = [("S-1", p) for p in (1, 40, 41, 100, 101)] + [(s, 7) for s in names[1:5]] + [("S-7", 5)]
    calls = variants(spark, [(s, "b", "chr1", p, "PASS", None, None, None) for s, p in hit])
    got = {r[0]: tuple(r)[2:] for r in C.sample_mutation_burden(samples, calls, regions).collect()}
    assert got["S-1"] == (100, 4, 40000.0, 10000.0, True)
    assert got["S-2"] == (100, 1, 10000.0, 10000.0, False)
    assert got["S-6"] == (100, 0, None, 10000.0, None)  # no calls at all: missing, not zero
    assert got["S-7"] == (0, 0, None, 10000.0, None)    # no callable bases


def test_sorted_reports_keep_their_order(samples, calls):
    assert [r.vaf for r in C.gene_carriers(samples, calls, "KRAS").collect()] == pytest.approx(
        [0.4, 0.2, 0.1])
    assert [r.gene for r in C.gene_summary(calls).collect()] == ["KRAS", "NRAS", "TP53", None]
    assert rows_of(C.top_genes(calls, 2)) == [("KRAS", 3), ("TP53", 2)]
    assert [tuple(r) for r in C.patients_with_gene_by_tissue(samples, calls, "KRAS").collect()] == [
        ("colon", 1, 1), ("lung", 1, 1)]
    high = calls.withColumn("impact", F.lit("HIGH"))
    assert [r.vaf for r in C.high_impact_variants(samples, high).collect()] == [
        pytest.approx(0.4), pytest.approx(0.2), pytest.approx(0.1), None]
    approx = {r.gene: r.n_samples_approx for r in C.gene_summary_approx(calls).collect()}
    assert approx == {"KRAS": 2, "NRAS": 1, "TP53": 1, None: 1}


def test_patients_who_share_what_is_known(spark):
    rows = [("S-1", "b", "P-1", "lung", " Adeno "), ("S-2", "b", "P-2", "lung", "adeno"),
            ("S-3", "b", "P-2", "lung", "ADENO"), ("S-4", "b", None, "lung", None),
            ("S-5", "b", None, "lung", None), ("S-6", "b", "P-6", "Lung", "adeno")]
    samples = table(spark, SAMPLES, "sample_id batch_id patient_id tissue diagnosis", rows)
    got = {r.sample_id: r.n_patients for r in P.reidentification_risk(samples).collect()}
    assert got == {"S-1": 2, "S-2": 2, "S-3": 2, "S-4": 2, "S-5": 2, "S-6": 1}


def test_notes_lose_what_identifies_and_keep_the_rest(spark):
    notes = {
        "MRN 00-794768 on label, redact": "[record number] on label, redact",
        "patient d.o.b. 1961-02-03 written on tube": "patient d.o.b. [date] written on tube",
        "contact ward 17 re: results": "contact [ward] re: results",
        "ask Dr. Ada Example, a.b@lab.example, +44 20 7946 0000":
            "ask [name], [email], [number]",
        "see S-0000012 of 5 March 2026": "see [id] of [date]",
        "FFPE block 3 of 5, consent form v2 on file": "FFPE block 3 of 5, consent form v2 on file",
        "": "", None: None}
    samples = table(spark, SAMPLES, "sample_id batch_id notes",
                    [(str(i), "b", n) for i, n in enumerate(notes)])
    got = {int(r.sample_id): (r.notes, r.changed) for r in P.scrub_notes(samples).collect()}
    assert got == {i: (clean, clean != n) for i, (n, clean) in enumerate(notes.items())}


def test_late_files_by_day(spark):
    files = [("batch_2026_01", "2026-01-31 23:59:59", None), ("batch_2026_01", "2026-02-01 00:00:00", 1),
             ("batch_2026_12", "2027-01-02 23:00:00", 2), ("batch_2026_13", "2029-01-01 00:00:00", None),
             ("other", "2029-01-01 00:00:00", None)]
    listing = spark.createDataFrame(
        [(d, f"S-{i}.somatic.vcf", 0, t) for i, (d, t, _) in enumerate(files)],
        "landing_dir string, file_name string, size_bytes bigint, arrived_at string")
    listing = listing.withColumn("arrived_at", F.to_timestamp(F.concat("arrived_at", F.lit(" UTC")),
                                                             "yyyy-MM-dd HH:mm:ss z"))
    got = {r.sample_id: r.delay_days for r in L.late_arrivals(L.landing_inventory(listing)).collect()}
    assert got == {f"S-{i}": n for i, (*_, n) in enumerate(files) if n}


def test_every_consequence_of_a_variant(spark):
    def line(n, pos, csq):
        return ("b", "S-1.somatic.vcf", n, f"chr1\t{pos}\t.\tA\tT\t9\tPASS\tCALLER=c{csq}\tGT:VAF\t0/1:0.5")
    lines = spark.createDataFrame(
        [line(1, 5, ";CSQ=KRAS|stop|HIGH,||,NRAS|.|LOW|a|b|c|d|more"), line(2, 5, ";CSQ=LATER"),
         line(3, 6, ""), line(4, 7, ";CSQ=NEW")],
        "landing_dir string, file_name string, line_no bigint, line string")
    stored = variants(spark, [("S-1", "b", "chr1", 7, "PASS", "OLD", 0.1, None),
                              ("S-1", "b", "chr1", 8, "PASS", None, 0.1, None)])
    got = S.variant_consequences(stored, V.annotated_variants(lines)).select(
        "pos", "entry_no", *V.CSQ_FIELDS, "filter")
    assert sorted(rows_of(got)) == [
        (5, 1, "KRAS", "stop", "HIGH", None, None, None, None, "PASS"),
        (5, 3, "NRAS", ".", "LOW", "a", "b", "c", "d", "PASS"),
        (7, 1, "OLD", None, None, None, None, None, None, "PASS")]


def test_genes_count_every_entry_of_a_variant(spark):
    entries = variants(spark, [
        ("S-1", "b", "chr1", 5, "PASS", "KRAS", 0.1, None),
        ("S-1", "b", "chr1", 5, "PASS", "KRAS", 0.1, None),  # another transcript of the gene
        ("S-1", "b", "chr1", 5, "PASS", "NRAS", 0.1, None),
        ("S-2", "b", "chr1", 5, "PASS", "KRAS", 0.1, None),
        ("S-2", "b", "chr1", 9, "PASS", "KRAS", 0.1, None),
        ("S-2", "b", "chr1", 9, "LOWQ", "TP53", 0.1, None),
        ("S-2", "b", "chr1", 9, "PASS", None, 0.1, None)])
    assert rows_of(C.consequence_gene_summary(entries)) == [("KRAS", 2, 3), ("NRAS", 1, 1)]


def test_only_directories_that_pass_are_published(spark, workdir):
    clean = table(spark, SAMPLES, "sample_id batch_id tumor_purity", [
        ("S-1", "d1", 0.5), ("S-2", "d2", 1.5), ("S-3", "d3", 0.5), ("S-3", "d3", 0.7), ("S-4", "d4", 1.0)])
    clean = clean.withColumn("landing_dir", F.when(F.col("tumor_purity") == F.lit(0.5).cast("float"), F.when(
        F.col("sample_id") == "S-3", "d2").otherwise("d1")).when(F.col("sample_id") == "S-3", "d3")
        .otherwise(F.col("batch_id")))
    decoded = variants(spark, [("S-1", "d1", "chr1", 1, "PASS", None, 1.0, None),
                               ("S-4", "d4", "chr1", 1, "PASS", None, 1.2, None)]
                       ).withColumn("file_name", F.lit("f")).withColumn("line_no", F.lit(1))
    store = S.CuratedStore(spark, os.path.join(workdir, "published"))
    dirs = ["d1", "d2", "d3", "d4"]
    assert rows_of(publish_checked(store, clean, decoded, dirs, NOW)) == [
        ("d1", True, [], 1, 1), ("d2", False, ["purity_range"], 2, 0), ("d3", True, [], 1, 0),
        ("d4", False, ["vaf_range"], 1, 1)]
    assert sorted(r.sample_id for r in store.samples().collect()) == ["S-1", "S-3"]
    assert [r.sample_id for r in store.variants().collect()] == ["S-1"]
    with pytest.raises(QualityGateError, match="d2: purity_range; d4: vaf_range"):
        publish_checked(store, clean, decoded, dirs, NOW, strict=True)
    assert store.samples().count() == 2
