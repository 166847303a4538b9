"""Ingest runs: landing batches into the curated store, with per-directory reports.

All directories of a run are loaded together as one set-based job. Rows a key
is offered by several directories are resolved as if the directories ran one
after another in name order: a sample key is inserted from the first offering
directory, and variant keys never span directories (their batch id is the
directory). The result equals a directory-by-directory run, with one shuffle
per table instead of one job per directory and file.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators import landing as L
from cohortlake.operators import manifest as M
from cohortlake.operators import vcf as V
from cohortlake.operators.audit import enforce_quality_gate, quality_checks
from cohortlake.operators.joins import broadcast_if_small
from cohortlake.operators.store import CuratedStore, load_samples, load_variants
from cohortlake.session import (
    SMALL_FILES, WIDE_ROWS, discard_staged, scratch_root, stage, with_settings,
)
from cohortlake.sources import landing_directories, list_landing_zone, read_manifests, scan_vcf_files

SUMMARY_COLUMNS = ["landing_dir", "sample_rows", "samples_inserted", "files_found",
                   "files_skipped", "variants_decoded", "variants_inserted",
                   "batch_id_mismatches"]


class MissingManifestError(FileNotFoundError):
    """A landing directory to ingest has no sample manifest."""


@dataclass
class LandingInputs:
    """Raw inputs of a run: manifest rows, VCF lines, file listing, manifest directories."""

    manifests: DataFrame
    lines: DataFrame
    listing: DataFrame
    directories: list[str]


def from_landing_zone(spark: SparkSession, root: str,
                      directories: list[str] | None = None) -> LandingInputs:
    """Inputs read from files: every batch folder with a manifest (or those given)."""
    found = landing_directories(spark, root)
    if directories is not None:
        missing = [d for d in directories if d not in found]
        if missing:
            raise MissingManifestError(f"no sample manifest in {', '.join(missing)}")
        found = [d for d in found if d in directories]
    manifests = read_manifests(spark, root, found).withColumnRenamed("ord", "row_no")
    return LandingInputs(manifests, scan_vcf_files(spark, root, found),
                         list_landing_zone(spark, root, found), found)


def from_tables(manifest_rows: DataFrame, vcf_lines: DataFrame, landing_files: DataFrame,
                directories: list[str] | None = None) -> LandingInputs:
    """Inputs held in tables: raw manifest rows, raw VCF lines and a file listing."""
    found = sorted(r[0] for r in manifest_rows.select("landing_dir").distinct().collect())
    if directories is not None:
        missing = [d for d in directories if d not in found]
        if missing:
            raise MissingManifestError(f"no sample manifest rows for {', '.join(missing)}")
        found = [d for d in found if d in directories]
    return LandingInputs(M.raw_manifest_rows(manifest_rows), vcf_lines, landing_files, found)


@dataclass
class IngestReport:
    """What a run did: the per-directory summary and the rows behind its counts."""

    summary: DataFrame
    orphan_files: DataFrame
    samples_without_vcf: DataFrame
    failed_files: DataFrame
    rejected_lines: DataFrame
    run_time: datetime


def _in_dirs(df: DataFrame, dirs: list[str]) -> DataFrame:
    return df.filter(F.col("landing_dir").isin(dirs))


def ingest(inputs: LandingInputs, store: CuratedStore, run_time: datetime | None = None,
           gate: bool = False) -> IngestReport:
    """Clean and load samples, gate and decode VCF files, load variants, report.

    Orphan files (no manifest row for their sample in their directory) are never
    decoded; a failed file adds nothing; neither fails the run. Re-running with
    the same inputs inserts nothing and reports the same other counts. With
    ``gate``, the run ends in ``QualityGateError`` when the loaded tables fail a
    critical check; what was loaded stays for inspection.
    """
    with discard_staged(store.spark), with_settings(store.spark, WIDE_ROWS | SMALL_FILES):
        return _ingest(inputs, store, run_time or datetime.now(timezone.utc), gate)


def _ingest(inputs: LandingInputs, store: CuratedStore, run_time: datetime, gate: bool) -> IngestReport:
    dirs = inputs.directories
    spark = store.spark
    scratch_root(spark)
    # Small per-sample and per-file tables are checkpointed: they are reused by
    # the loads and the report, and the checkpoint cuts their lineage.
    clean = M.clean_manifest(_in_dirs(inputs.manifests, dirs)).checkpoint()
    inventory = L.landing_inventory(_in_dirs(inputs.listing, dirs)).checkpoint()
    gated = L.files_with_manifest(inventory, clean)
    lines = _in_dirs(inputs.lines, dirs).join(
        broadcast_if_small(gated.select(*V.FILE_ID)), V.FILE_ID, "left_semi")
    parsed = stage(V.for_loading(V.parsed_lines(lines)), "parsed-lines")
    status = V.file_status(parsed).checkpoint()
    failed = status.filter("failed")
    decoded = V.decode_parsed(parsed, failed)

    sample_counts = load_samples(store, clean, run_time)
    variant_counts = load_variants(store, decoded, dirs, run_time)

    if gate:
        enforce_quality_gate(quality_checks(store.samples(), store.variants()))

    orphans = L.orphan_files(inventory, clean)
    zero = F.lit(0).cast("bigint")
    per_dir = {
        "found": inventory.groupBy("landing_dir").agg(F.count(F.lit(1)).alias("files_found")),
        "orphans": orphans.groupBy("landing_dir").agg(F.count(F.lit(1)).alias("n_orphans")),
        "files": status.groupBy("landing_dir").agg(
            F.count_if("failed").alias("n_failed"),
            F.sum(F.when(~F.col("failed"), F.col("n_data_lines") - F.col("n_rejected"))
                  .otherwise(0)).alias("variants_decoded")),
        "mismatch": clean.groupBy("landing_dir").agg(
            F.count_if(F.col("batch_id") != F.col("landing_dir")).alias("batch_id_mismatches")),
        "variants": variant_counts.withColumnRenamed("batch_id", "landing_dir"),
    }
    summary = spark.createDataFrame([(d,) for d in dirs], "landing_dir string").join(
        sample_counts, "landing_dir", "left")
    for df in per_dir.values():
        summary = summary.join(df, "landing_dir", "left")
    summary = summary.select(
        "landing_dir",
        F.coalesce("sample_rows", zero).alias("sample_rows"),
        F.coalesce("samples_inserted", zero).alias("samples_inserted"),
        F.coalesce("files_found", zero).alias("files_found"),
        (F.coalesce("n_orphans", zero) + F.coalesce("n_failed", zero)).alias("files_skipped"),
        F.coalesce("variants_decoded", zero).cast("bigint").alias("variants_decoded"),
        F.coalesce("variants_inserted", zero).alias("variants_inserted"),
        F.coalesce("batch_id_mismatches", zero).alias("batch_id_mismatches"),
    ).checkpoint().orderBy("landing_dir")
    rejected = stage(parsed.filter(F.col("is_data") & ~F.col("good")).select(
        *V.LINE_ID, "n_columns", "n_format_keys", "n_sample_values"), "rejected-lines", keep=True)
    return IngestReport(
        summary=summary,
        orphan_files=orphans,
        samples_without_vcf=L.samples_without_vcf(inventory, clean),
        failed_files=failed.select(*V.FILE_ID, "first_fatal_line", "n_data_lines"),
        rejected_lines=rejected,
        run_time=run_time,
    )


def ingest_batch(spark: SparkSession, landing_root: str, store: CuratedStore, landing_dir: str,
                 run_time: datetime | None = None, gate: bool = False) -> IngestReport:
    """Ingest one landing directory read from files; fails before any write without a manifest."""
    with discard_staged(spark):
        return ingest(from_landing_zone(spark, landing_root, [landing_dir]), store, run_time, gate)


def ingest_landing_zone(spark: SparkSession, landing_root: str, store: CuratedStore,
                        run_time: datetime | None = None, gate: bool = False) -> IngestReport:
    """Ingest every landing directory holding a manifest, as if in name order."""
    with discard_staged(spark):
        return ingest(from_landing_zone(spark, landing_root), store, run_time, gate)


def append_ingestion_log(report: IngestReport, log_path: str) -> DataFrame:
    """Append a run's summary rows to a stored log with the next run number; return the log.

    Log rows are only ever appended; run_no is one more than the largest stored.
    """
    spark = report.summary.sparkSession
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(log_path)
    exists = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
    schema = ("run_no int, landing_dir string, sample_rows bigint, samples_inserted bigint, "
              "files_found bigint, files_skipped bigint, variants_decoded bigint, "
              "variants_inserted bigint, batch_id_mismatches bigint, logged_at timestamp")
    last = 0
    if exists:
        last = spark.read.schema(schema).parquet(log_path).agg(F.max("run_no")).first()[0] or 0
    rows = report.summary.select(F.lit(last + 1).cast("int").alias("run_no"), *SUMMARY_COLUMNS,
                                 F.lit(report.run_time).cast("timestamp").alias("logged_at"))
    rows.coalesce(1).write.mode("append").parquet(log_path)
    return spark.read.schema(schema).parquet(log_path)
