"""A miniature landing zone on disk, ingested twice; all records are made up for the tests."""

import hashlib
import os
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import cohort as C
from cohortlake.operators import store as S
from cohortlake.schemas import VARIANTS
from cohortlake.plans import ingest as I

HEAD = "##fileformat=VCFv4.2\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS\n"


def site(chrom, pos, gene, vaf, dp=100, filt="PASS", impact="HIGH"):
    info = f"CALLER=c;CSQ={gene}|stop_gained|{impact}|c.1A>T|p.X1Y|1/2"
    return f"{chrom}\t{pos}\t.\tA\tT\t50\t{filt}\t{info}\tGT:AD:DP:VAF\t0/1:60,40:{dp}:{vaf}\n"


def write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, encoding="utf-8", newline="") as f:
        f.write(text)


def build_zone(root):
    b1, b2 = os.path.join(root, "batch_2026_01"), os.path.join(root, "batch_2026_05")
    # Batch 1: a byte-order mark, a quoted note with comma, quote and newline, a short row,
    # a duplicate key, a blank platform, a sample without a file.
    write(f"{b1}/sample_manifest.csv",
          "﻿sample_id,patient_id,batch_id,collection_date,tissue,diagnosis,disease_group,"
          "tumor_purity,sex_reported,sex_inferred,sequencing_platform,qc_status,notes\n"
          'S-1,P-1,batch_2026_01,2026-01-07, LUNG ,adeno,Thoracic,63%,f,F,NovaSeq6000,pass,'
          '"note, with ""quote""\nand newline"\n'
          "S-2,P-2,batch_2026_01,01/17/2026,colon,crc,GI,0.5,m,M,,PASS,\n"
          "S-2,P-2,batch_2026_01,01/17/2026,colon,crc,GI,0.4,m,M,,PASS,fuller\n"
          "S-3,P-3,batch_2026_01\n")
    write(f"{b1}/S-1.somatic.vcf", HEAD + site("chr12", 10, "KRAS", 0.4)
          + site("chr12", 10, "KRAS", 0.9, dp=7) + site("chr1", 5, "TP53", 0.2))
    write(f"{b1}/S-2.somatic.vcf", (HEAD + site("chr17", 9, "TP53", 0.3)).replace("\n", "\r\n"))
    write(f"{b1}/S-9.somatic.vcf", HEAD + site("chr1", 1, "KRAS", 0.5))        # orphan
    write(f"{b1}/S-1.somatic.vcf.md5", "0" * 32 + "\n")
    # Batch 2: reordered header, an unknown column, library_prep, a zero-byte file,
    # a failing file, a batch id unlike the directory, S-1 re-sequenced.
    write(f"{b2}/sample_manifest.csv",
          "batch_id,sample_id,referring_lab,library_prep,qc_status,tumor_purity,tissue,patient_id\n"
          "batch_2026_05,S-1,lab-1,PCR-free,PASS,0.7,lung,P-1\n"
          "batch_2026_5,S-4,lab-2,amplicon,PASS,0.6,breast,P-4\n"
          "batch_2026_05,S-5,lab-2,amplicon,FAIL,0.6,breast,P-5\n"
          "batch_2026_05,S-6,lab-2,amplicon,PASS,0.6,breast,P-6\n")
    write(f"{b2}/S-1.somatic.vcf", HEAD + site("chr12", 10, "KRAS", 55.0))
    write(f"{b2}/S-4.somatic.vcf", HEAD + site("chr2", 3, "EGFR", 12.5))
    write(f"{b2}/S-5.somatic.vcf", "")
    write(f"{b2}/S-6.somatic.vcf", HEAD + site("chr3", 4, "EGFR", 12.5)
          + "chr3\tx\t.\tA\tT\t1\tPASS\tCSQ=X\tGT\t0/1\n")
    return root


@pytest.fixture()
def zone(workdir):
    return build_zone(os.path.join(workdir, "landing"))


def test_ingest_is_idempotent_and_first_write_wins(spark, zone, workdir):
    store = S.CuratedStore(spark, os.path.join(workdir, "store"))
    first = {r.landing_dir: r for r in I.ingest_landing_zone(spark, zone, store).summary.collect()}
    b1, b2 = first["batch_2026_01"], first["batch_2026_05"]
    assert (b1.sample_rows, b1.samples_inserted, b1.files_found, b1.files_skipped) == (3, 3, 3, 1)
    assert (b1.variants_decoded, b1.variants_inserted, b1.batch_id_mismatches) == (4, 3, 0)
    assert (b2.sample_rows, b2.files_found, b2.files_skipped, b2.variants_decoded) == (4, 4, 1, 2)
    assert (b2.variants_inserted, b2.batch_id_mismatches) == (2, 1)

    samples = {(r.sample_id, r.batch_id): r for r in store.samples().collect()}
    assert samples[("S-1", "batch_2026_01")].tumor_purity == pytest.approx(0.63)
    assert samples[("S-1", "batch_2026_01")].tissue == "lung"
    assert samples[("S-2", "batch_2026_01")].notes == "fuller"
    assert samples[("S-2", "batch_2026_01")].sequencing_platform == ""
    assert samples[("S-1", "batch_2026_01")].library_prep is None
    assert samples[("S-1", "batch_2026_05")].library_prep == "PCR-free"
    kras = [r for r in store.variants().collect() if r.chrom == "chr12" and r.batch_id == "batch_2026_01"]
    assert len(kras) == 1 and kras[0].dp == 100
    before = sorted(map(tuple, store.variants().collect())), sorted(map(tuple, store.samples().collect()))

    again = {r.landing_dir: r for r in I.ingest_landing_zone(spark, zone, store).summary.collect()}
    assert all(r.samples_inserted == 0 and r.variants_inserted == 0 for r in again.values())
    assert again["batch_2026_01"].variants_decoded == 4
    after = sorted(map(tuple, store.variants().collect())), sorted(map(tuple, store.samples().collect()))
    assert before == after

    v, s = store.variants(), store.samples()
    assert C.variants_with_samples(s, v).count() == 4       # S-4's variant has no sample row
    assert C.variants_with_samples_any_batch(s, v).count() == 8   # S-1 twice; S-4 by id alone
    genes = {r.gene: r for r in C.gene_summary(v).collect()}
    assert genes["KRAS"].n_samples == 1 and genes["KRAS"].n_variants == 2


def test_only_repeated_keys_are_grouped_when_loading(spark, monkeypatch):
    head = "file_name string, line_no bigint, sample_id string, batch_id string, chrom string, pos bigint, "
    rows = [(f, n, "S-1", "b", "1", pos, "A", alt) for f, n, pos, alt in [
        ("S-1.b", 4, 1, "T"), ("S-1.a", 9, 1, "T"), ("S-1.a", 5, 2, "T"), ("S-1.a", 6, 3, "T"), ("S-1.a", 7, 4, None),
        ("S-1.a", 8, 4, None)]]
    decoded = spark.createDataFrame(rows, head + "ref string, alt string")
    rest = [c for c in VARIANTS.fieldNames() if c not in decoded.columns and c != "ingested_at"]
    decoded = decoded.select("*", *[F.lit(None).cast(VARIANTS[c].dataType).alias(c) for c in rest])
    grouped, group = [], S.first_offer_per_variant
    monkeypatch.setattr(S, "first_offer_per_variant", lambda df: grouped.append(df.count()) or group(df))
    got = S.new_variants(decoded.filter("pos = 3"), decoded, ["b"]).collect()
    assert sorted((r.pos, r.file_name, r.line_no, r.n_lines) for r in got) == [
        (1, "S-1.a", 9, 2), (2, "S-1.a", 5, 1), (4, "S-1.a", 7, 2)]
    assert grouped == [4]


def test_ingest_batch_without_manifest_writes_nothing(spark, zone, workdir):
    os.makedirs(os.path.join(zone, "batch_2026_09"))
    write(os.path.join(zone, "batch_2026_09", "S-7.somatic.vcf"), HEAD + site("chr1", 1, "G", 0.1))
    store = S.CuratedStore(spark, os.path.join(workdir, "store"))
    with pytest.raises(I.MissingManifestError):
        I.ingest_batch(spark, zone, store, "batch_2026_09")
    assert not os.path.exists(os.path.join(workdir, "store"))


def test_partitioned_copy_round_trips_odd_values(spark, workdir):
    rows = [("S-1", "b", "", 1, None, "A", "T"), ("S-1", "b", "1", 2, None, "A", "T"),
            ("S-2", "01", "chrX", 3, "rs1", "G", "C")]
    df = spark.createDataFrame(rows, "sample_id string, batch_id string, chrom string, pos bigint, "
                                     "vcf_id string, ref string, alt string")
    full = S.conform_to_schema(df, VARIANTS, datetime(2026, 1, 1, tzinfo=timezone.utc))
    path = os.path.join(workdir, "by_chrom")
    back = S.write_partitioned_variants(full, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, full.collect()))
    plan = back.filter(F.col("batch_id") == "01")._jdf.queryExecution().executedPlan().toString()
    pruned = re.search(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert pruned and "batch_id" in pruned.group(1)
