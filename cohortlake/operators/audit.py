"""Data-quality reports on decoded rows and on the curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.joins import broadcast_if_small
from cohortlake.operators.store import first_offer_per_variant
from cohortlake.schemas import VARIANT_KEY

# Value columns compared when a re-delivered variant meets its stored row.
COMPARED_COLUMNS = [
    "vcf_id", "qual", "filter", "caller", "max_pop_af", "hotspot", "ccf", "gnomad_af_popmax",
    "gene", "consequence", "impact", "hgvsc", "hgvsp", "exon", "mane_select", "gt",
    "ad_ref", "ad_alt", "dp", "vaf",
]


def duplicate_variant_keys(decoded: DataFrame) -> DataFrame:
    """Variant keys decoded more than once, and the (file, line) the load keeps."""
    first = first_offer_per_variant(decoded)
    return (first.filter(F.col("n_lines") > 1)
            .select(*VARIANT_KEY, "n_lines", F.col("file_name").alias("kept_file"),
                    F.col("line_no").alias("kept_line_no")))


def ignored_corrections(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Offered variants whose key is stored with other values, which the load ignores.

    Values are compared NULL-safely; the differing columns are listed in a
    fixed order.
    """
    offered = first_offer_per_variant(decoded).select(
        *VARIANT_KEY, *[F.col(c).alias("new_" + c) for c in COMPARED_COLUMNS])
    batches = broadcast_if_small(decoded.select("batch_id").distinct())
    stored = stored.join(batches, "batch_id", "left_semi")
    j = offered.join(stored.select(*VARIANT_KEY, *COMPARED_COLUMNS), VARIANT_KEY)
    diffs = F.array(*[F.when(~F.col("new_" + c).eqNullSafe(F.col(c)), F.lit(c))
                      for c in COMPARED_COLUMNS])
    return (j.select(*VARIANT_KEY, F.filter(diffs, lambda x: x.isNotNull())
                     .alias("differing_columns"))
            .filter(F.size("differing_columns") > 0))


def batch_row_counts(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Rows per table and batch, plus a total per table (batch_id NULL)."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        per = df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
        total = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(None).cast("string").alias("batch_id"), "n_rows")
        return per.unionByName(total).select(F.lit(name).alias("table_name"), "batch_id",
                                             "n_rows")
    return counts(samples, "samples").unionByName(counts(variants, "variants"))


def fraction_range_check(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Stored VAFs and purities outside [0, 1]; NULLs are not counted."""
    v = variants.agg(F.count_if((F.col("vaf") < 0) | (F.col("vaf") > 1)).alias("vaf_out_of_range"))
    s = samples.agg(F.count_if((F.col("tumor_purity") < 0) | (F.col("tumor_purity") > 1))
                    .alias("purity_out_of_range"))
    return v.crossJoin(s)


def batch_field_coverage(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Per batch: rows and NULLs in the columns only newer layouts fill."""
    s = samples.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("library_prep").isNull()).alias("library_prep_nulls"))
    v = variants.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.count_if(F.col("ccf").isNull()).alias("ccf_nulls"),
        F.count_if(F.col("gnomad_af_popmax").isNull()).alias("gnomad_af_popmax_nulls"),
        F.count_if(F.col("mane_select").isNull()).alias("mane_select_nulls"))
    zero = F.lit(0).cast("bigint")
    return s.join(v, "batch_id", "full").select(
        "batch_id",
        *[F.coalesce(c, zero).alias(c) for c in
          ["n_samples", "library_prep_nulls", "n_variants", "ccf_nulls",
           "gnomad_af_popmax_nulls", "mane_select_nulls"]])


# Thresholds of the quality gate: the largest share of rows allowed to fail a check.
GATE_LIMITS = {
    "vaf_out_of_range": 0.0,
    "purity_out_of_range": 0.0,
    "duplicate_sample_keys": 0.0,
    "duplicate_variant_keys": 0.0,
    "null_variant_keys": 0.0,
    "orphan_variants": 0.05,
}


def quality_checks(samples: DataFrame, variants: DataFrame,
                   limits: dict[str, float] | None = None) -> DataFrame:
    """One row per check on the curated tables: failing rows, rows checked, pass or fail.

    Checks: fractions outside [0, 1]; repeated keys in either table; NULL in a
    variant key column; variants whose (sample_id, batch_id) has no sample row.
    """
    limits = {**GATE_LIMITS, **(limits or {})}
    n_v = variants.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("vaf") < 0) | (F.col("vaf") > 1)).alias("vaf_out_of_range"),
        F.count_if(F.greatest(*[F.col(c).isNull() for c in VARIANT_KEY])).alias("null_variant_keys"))
    n_s = samples.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("tumor_purity") < 0) | (F.col("tumor_purity") > 1))
        .alias("purity_out_of_range"))
    dup_s = (samples.groupBy("sample_id", "batch_id").agg(F.count(F.lit(1)).alias("c"))
             .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("duplicate_sample_keys")))
    dup_v = (variants.groupBy(*VARIANT_KEY).agg(F.count(F.lit(1)).alias("c"))
             .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("duplicate_variant_keys")))
    orphans = (variants.select("sample_id", "batch_id")
               .join(samples.select("sample_id", "batch_id").distinct(),
                     ["sample_id", "batch_id"], "left_anti")
               .agg(F.count(F.lit(1)).alias("orphan_variants")))
    wide = (n_v.withColumnRenamed("n", "n_variants").crossJoin(n_s.withColumnRenamed("n", "n_samples"))
            .crossJoin(dup_s).crossJoin(dup_v).crossJoin(orphans))
    on_variants = ["vaf_out_of_range", "null_variant_keys", "duplicate_variant_keys",
                   "orphan_variants"]
    rows = F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("n_failing"),
                 F.col("n_variants" if name in on_variants else "n_samples").alias("n_checked"),
                 F.lit(float(limits[name])).alias("max_share"))
        for name in limits])
    return (wide.select(F.inline(rows))
            .withColumn("passed", F.col("n_failing") <= F.col("max_share") * F.col("n_checked")))


class QualityGateError(RuntimeError):
    """Raised when a critical check on the curated tables fails."""


def enforce_quality_gate(checks: DataFrame) -> None:
    """Raise ``QualityGateError`` naming every failed check."""
    failed = [r["check"] for r in checks.filter(~F.col("passed")).select("check").collect()]
    if failed:
        raise QualityGateError("quality gate failed: " + ", ".join(sorted(failed)))
