"""The landing zone's file inventory and its reconciliation with the manifests.

Files are matched to manifests within their own landing directory, by sample
id only: a manifest row's batch id plays no part in admitting a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.joins import broadcast_if_small
from cohortlake.operators.vcf import FILE_ID, file_status, parsed_lines, sample_of
from cohortlake.schemas import VCF_SUFFIX


def landing_inventory(listing: DataFrame) -> DataFrame:
    """Somatic VCF text files (``*.somatic.vcf``, zero-byte ones included) with sample and batch."""
    return (listing.filter(F.col("file_name").endswith(VCF_SUFFIX))
            .select(*FILE_ID, sample_of(F.col("file_name")).alias("sample_id"),
                    F.col("landing_dir").alias("batch_id"), "size_bytes", "arrived_at"))


def _manifest_ids(clean: DataFrame) -> DataFrame:
    return clean.select("landing_dir", "sample_id").distinct()


def files_with_manifest(inventory: DataFrame, clean: DataFrame) -> DataFrame:
    """Inventory files whose sample has a manifest row in the same landing directory."""
    return (inventory.join(_manifest_ids(clean), ["landing_dir", "sample_id"], "left_semi")
            .select(*FILE_ID, "sample_id"))


def orphan_files(inventory: DataFrame, clean: DataFrame) -> DataFrame:
    """Inventory files with no manifest row for their sample in their directory; skipped."""
    return (inventory.join(_manifest_ids(clean), ["landing_dir", "sample_id"], "left_anti")
            .select(*FILE_ID, "sample_id"))


def samples_without_vcf(inventory: DataFrame, clean: DataFrame) -> DataFrame:
    """Manifest samples whose directory holds no file for them; they still load."""
    delivered = inventory.select("landing_dir", "sample_id")
    return _manifest_ids(clean).join(delivered, ["landing_dir", "sample_id"], "left_anti")


def late_arrivals(inventory: DataFrame) -> DataFrame:
    """Files that arrived after the month their directory ``batch_YYYY_MM`` is named for.

    ``delay_days`` counts from the last day of that month to the date of arrival, in UTC.
    Directories with other names belong to no month and are left out.
    """
    month = F.regexp_extract("landing_dir", r"^batch_([0-9]{4}_(?:0[1-9]|1[0-2]))\z", 1)
    last_day = F.last_day(F.concat(F.replace(month, F.lit("_"), F.lit("-")), F.lit("-01")).try_cast("date"))
    arrival = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    return (inventory.select(*FILE_ID, "sample_id", "arrived_at",
                             F.date_diff(arrival, last_day).alias("delay_days"))
            .filter("delay_days > 0"))


def batch_id_mismatches(clean: DataFrame, inventory: DataFrame) -> DataFrame:
    """Manifest samples whose batch id is not their directory's name, and whether a file exists.

    Their variants load under the directory name and so join no sample row.
    """
    delivered = (inventory.select("landing_dir", "sample_id").distinct()
                 .withColumn("has_file", F.lit(True)))
    return (clean.filter(F.col("batch_id") != F.col("landing_dir"))
            .join(delivered, ["landing_dir", "sample_id"], "left")
            .select("landing_dir", "sample_id", "batch_id",
                    F.coalesce("has_file", F.lit(False)).alias("has_file")))


def header_checks(inventory: DataFrame, status: DataFrame) -> DataFrame:
    """Inventory files with their header flags; a file without lines has none."""
    st = broadcast_if_small(status.select(*FILE_ID, "n_lines", "has_fileformat",
                                          "has_column_header", "failed"))
    return (inventory.select(*FILE_ID).join(st, FILE_ID, "left")
            .select(*FILE_ID,
                    F.coalesce("has_fileformat", F.lit(False)).alias("has_fileformat"),
                    F.coalesce("has_column_header", F.lit(False)).alias("has_column_header"),
                    F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines"),
                    F.coalesce("failed", F.lit(False)).alias("failed")))


def validate_vcf_headers(inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether each delivered file declares ``##fileformat=VCFv4`` and has a ``#CHROM`` line."""
    checks = header_checks(inventory, file_status(parsed_lines(lines)))
    return checks.select(*FILE_ID, "has_fileformat", "has_column_header",
                         (F.col("has_fileformat") & F.col("has_column_header")).alias("valid"))


def quarantine_candidates(inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Files to set aside: invalid headers ('header') or whole-file decode failure ('decode')."""
    checks = header_checks(inventory, file_status(parsed_lines(lines)))
    valid = F.col("has_fileformat") & F.col("has_column_header")
    reason = F.when(~valid, F.lit("header")).when(F.col("failed"), F.lit("decode"))
    return (checks.select(*FILE_ID, reason.alias("reason"), "n_lines")
            .filter(F.col("reason").isNotNull()))


def copy_to_rejected_area(listed: DataFrame, lines: DataFrame, area: str) -> None:
    """Copy every line of the listed files to ``area``, partitioned by landing_dir and file_name.

    The landing directories are only read. Each copied line keeps its number.
    """
    files = broadcast_if_small(listed.select(*FILE_ID))
    (lines.join(files, FILE_ID, "left_semi").select(*FILE_ID, "line_no", "line")
     .hint("rebalance", "landing_dir", "file_name")
     .write.mode("append").partitionBy("landing_dir", "file_name").parquet(area))
