"""Files that wait for their manifest; all deliveries are made up."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import store as S
from cohortlake.plans import ingest as I
from cohortlake.schemas import LANDING_FILES
from cohortlake.session import new_run_folder, scratch_root
from cohortlake.streaming import WaitingRoom
from tests.test_landing_and_store import build_zone, site, write

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def day(n):
    return START + timedelta(days=n)


FILES = [("b1", "S-1.somatic.vcf", 0), ("b1", "S-1.rerun.somatic.vcf", 30), ("b1", "S-2.somatic.vcf", 4),
         ("b1", "S-9.somatic.vcf", 1), ("b1", "S-8.somatic.vcf", 31), ("b1", "S-1.somatic.vcf.gz", 2),
         ("b2", "S-1.somatic.vcf", 3)]
MANIFESTS = [("b1", "S-1", 15), ("b1", "S-2", 15), ("b2", "S-1", 13), ("b2", "S-3", 13)]
EXPECTED = {("b1", "S-1.somatic.vcf"): (0, 15, True), ("b1", "S-1.rerun.somatic.vcf"): (30, 30, False),
            ("b1", "S-2.somatic.vcf"): (4, 15, True), ("b1", "S-9.somatic.vcf"): (1, None, True),
            ("b1", "S-8.somatic.vcf"): (31, None, False), ("b2", "S-1.somatic.vcf"): (3, 13, False)}


@pytest.mark.parametrize("cuts", [[], [2, 14, 20], [14]])
def test_files_are_loaded_once_their_manifest_is_there(spark, workdir, cuts):
    lines = spark.createDataFrame(
        [(d, f, i, f"chr1\t{100 + n}\t.\tA\tT\t9\tPASS\tCALLER=c\tGT:VAF\t0/1:0.5") for n, (d, f, _) in
         enumerate(FILES) for i in (1, 2)], "landing_dir string, file_name string, line_no long, line string")
    store = S.CuratedStore(spark, f"{workdir}/store")
    for lo, hi in zip([-1, *cuts], [*cuts, 99]):
        files = spark.createDataFrame([(d, f, 1, day(n)) for d, f, n in FILES if lo < n <= hi], LANDING_FILES)
        named = spark.createDataFrame([(d, s, day(n)) for d, s, n in MANIFESTS if lo < n <= hi],
                                      "landing_dir string, sample_id string, arrived_at timestamp")
        streams = []
        for name, rows in (("files", files), ("manifests", named)):
            rows.coalesce(1).write.mode("append").parquet(f"{workdir}/{name}")
            streams.append(spark.readStream.schema(rows.schema).parquet(f"{workdir}/{name}"))
        room = WaitingRoom(spark, f"{workdir}/room", store)  # a new one each time, as after a restart
        room.start(*streams, lines, available_now=True).awaitTermination()
        if hi == 14:  # overdue files are reported while they wait
            waiting = room.report(day(14)).filter("admitted_at is null and overdue")
            assert sorted(r.file_name for r in waiting.collect()) == ["S-1.somatic.vcf", "S-9.somatic.vcf"]
    got = {(r.landing_dir, r.file_name): (r.arrived, r.admitted, r.overdue) for r in room.report(day(31)).select(
        "*", F.unix_micros("arrived_at").alias("arrived"), F.unix_micros("admitted_at").alias("admitted")).collect()}
    micros = lambda n: None if n is None else int(day(n).timestamp() * 1e6)
    assert got == {k: (micros(a), micros(b), late) for k, (a, b, late) in EXPECTED.items()}
    assert sorted((r.batch_id, r.sample_id, r.pos) for r in store.variants().collect()) == [
        ("b1", "S-1", 100), ("b1", "S-1", 101), ("b1", "S-2", 102), ("b2", "S-1", 106)]


def test_runs_leave_their_store_and_reports_only(spark, workdir):
    zone = build_zone(os.path.join(workdir, "landing"))
    base = os.path.join(scratch_root(spark).removeprefix("file:"), "cohortlake")
    before = set(os.listdir(base)) if os.path.exists(base) else set()
    report = I.ingest_landing_zone(spark, zone, S.CuratedStore(spark, os.path.join(workdir, "store")))
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(base)) - before}
    assert left == {"rejected-lines"}
    for rows in (report.summary, report.orphan_files, report.samples_without_vcf, report.failed_files,
                 report.rejected_lines):
        rows.collect()


def test_log_shows_that_a_repeated_run_adds_nothing(spark, workdir):
    zone = build_zone(os.path.join(workdir, "landing"))
    store, log = S.CuratedStore(spark, os.path.join(workdir, "store")), new_run_folder(spark, "log")
    for _ in range(2):
        rows = I.append_ingestion_log(I.ingest_landing_zone(spark, zone, store), log)
    runs = {n: {r.landing_dir: r for r in rows.collect() if r.run_no == n} for n in (1, 2)}
    assert runs[1].keys() == runs[2].keys() and len(runs[1]) > 0
    assert sum(r.variants_inserted for r in runs[1].values()) == store.variants().count()
    for d, first in runs[1].items():
        again = runs[2][d]
        assert (again.samples_inserted, again.variants_inserted) == (0, 0)
        assert (again.sample_rows, again.files_found, again.files_skipped, again.variants_decoded) == (
            first.sample_rows, first.files_found, first.files_skipped, first.variants_decoded)
