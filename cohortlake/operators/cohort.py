"""Cohort questions over the curated ``samples`` and ``variants`` tables.

Variants join samples on (sample_id, batch_id): a variant whose batch has no
sample row drops out. Sorts put NULLs last; order among ties is not fixed
unless a tie-breaker is stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.schemas import SAMPLE_KEY, VARIANT_KEY
from cohortlake.session import stage

PASS = "PASS"


def round_half_away(x: Column, digits: int) -> Column:
    """Round a double half away from zero, as decimal text reads it.

    ``floor(|x| * 10^d + 0.5)`` works on the scaled binary value, which is how
    values such as a mean of 0.12345 are expected to round up.
    """
    scale = 10.0 ** digits
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale


def variants_with_samples(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Each variant with its sample's metadata, joined on sample and batch."""
    s = samples.select(*SAMPLE_KEY, "patient_id", "tissue", "disease_group", "tumor_purity",
                       "qc_status", "library_prep")
    v = variants.select(*VARIANT_KEY, "gene", "impact", "filter", "vaf")
    return v.join(s, SAMPLE_KEY, "inner").select(
        *VARIANT_KEY, "gene", "impact", "filter", "vaf", "patient_id", "tissue",
        "disease_group", "tumor_purity", "qc_status", "library_prep")


def variants_with_samples_any_batch(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Variants paired with every sample row of the same sample id, whatever the batch.

    A sample stored under two batches doubles its variants: this is the join on
    sample id alone, kept apart from the default join for that reason.
    """
    s = samples.select("sample_id", F.col("batch_id").alias("sample_batch_id"), "tissue",
                       "qc_status")
    v = variants.select("sample_id", F.col("batch_id").alias("variant_batch_id"), "chrom",
                        "pos", "ref", "alt", "gene", "filter", "vaf")
    return v.join(s, "sample_id", "inner").select(
        "sample_id", "variant_batch_id", "chrom", "pos", "ref", "alt", "sample_batch_id",
        "gene", "filter", "vaf", "tissue", "qc_status")


def gene_carriers(samples: DataFrame, variants: DataFrame, gene: str = "KRAS") -> DataFrame:
    """Passing variants in one gene with sample tissue, diagnosis and purity, by VAF descending."""
    v = variants.filter((F.col("gene") == gene) & (F.col("filter") == PASS)).select(
        *SAMPLE_KEY, "consequence", "hgvsp", "vaf")
    s = samples.select(*SAMPLE_KEY, "tissue", "diagnosis", "tumor_purity")
    return (v.join(s, SAMPLE_KEY).orderBy(F.col("vaf").desc_nulls_last())
            .select("sample_id", "tissue", "diagnosis",
                    F.round("tumor_purity", 2).alias("tumor_purity"), "consequence", "hgvsp",
                    F.round("vaf", 4).alias("vaf")))


def _gene_groups(variants: DataFrame, exact: bool) -> DataFrame:
    v = variants.filter(F.col("filter") == PASS)
    distinct = (F.count_distinct("sample_id") if exact
                else F.greatest(F.approx_count_distinct("sample_id", 0.01), F.lit(1)))
    return v.groupBy("gene").agg(
        distinct.alias("n_samples" if exact else "n_samples_approx"),
        F.count(F.lit(1)).alias("n_variants"),
        round_half_away(F.avg("vaf"), 4).alias("mean_vaf"))


def gene_summary(variants: DataFrame) -> DataFrame:
    """Per gene over passing variants: distinct samples, rows, mean VAF (4 places)."""
    return _gene_groups(variants, exact=True).orderBy(
        F.col("n_samples").desc(), F.col("n_variants").desc(), F.col("gene").asc_nulls_last())


def consequence_gene_summary(consequences: DataFrame) -> DataFrame:
    """Per gene, the distinct samples and variants with a passing consequence entry in it.

    ``consequences`` has a row per variant and entry, so a variant that affects several
    genes counts for each of them, and once for a gene that several entries name.
    """
    per_variant = consequences.filter((F.col("filter") == PASS) & F.col("gene").isNotNull()).select(
        "gene", *VARIANT_KEY).distinct()
    return per_variant.groupBy("gene").agg(
        F.count_distinct("sample_id").alias("n_samples"), F.count(F.lit(1)).alias("n_variants")
    ).orderBy(F.col("n_samples").desc(), F.col("n_variants").desc(), "gene")


def gene_summary_approx(variants: DataFrame) -> DataFrame:
    """As ``gene_summary``, with the distinct sample count estimated by HyperLogLog++.

    The sketch keeps a fixed-size buffer per gene, so the aggregate needs no
    per-gene set of sample ids; relative error is about 1%.
    """
    return _gene_groups(variants, exact=False)


def high_impact_variants(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """HIGH-impact passing variants in QC-passing samples, by VAF descending."""
    v = variants.filter((F.col("impact") == "HIGH") & (F.col("filter") == PASS)).select(
        *SAMPLE_KEY, "gene", "consequence", "hgvsp", "vaf", "hotspot", "caller")
    s = samples.filter(F.col("qc_status") == PASS).select(*SAMPLE_KEY, "tissue",
                                                           "disease_group")
    return (v.join(s, SAMPLE_KEY).orderBy(F.col("vaf").desc_nulls_last())
            .select("sample_id", "tissue", "disease_group", "gene", "consequence", "hgvsp",
                    F.round("vaf", 4).alias("vaf"), "hotspot", "caller"))


def top_genes(variants: DataFrame, k: int = 10) -> DataFrame:
    """The k genes with most variant rows (no filter), ties by gene ascending, NULL last."""
    return (variants.groupBy("gene").agg(F.count(F.lit(1)).alias("n_variants"))
            .orderBy(F.col("n_variants").desc(), F.col("gene").asc_nulls_last())
            .limit(k))


def _passing_in_samples(samples: DataFrame, variants: DataFrame, gene: str | None,
                        sample_cols: list[str]) -> DataFrame:
    cond = F.col("filter") == PASS
    if gene is not None:
        cond = cond & (F.col("gene") == gene)
    v = variants.filter(cond).select(*SAMPLE_KEY, "gene")
    return v.join(samples.select(*SAMPLE_KEY, *sample_cols), SAMPLE_KEY)


def patients_with_gene_by_tissue(samples: DataFrame, variants: DataFrame,
                                 gene: str = "TP53") -> DataFrame:
    """Per tissue: distinct patients and samples carrying a passing variant in ``gene``."""
    j = _passing_in_samples(samples, variants, gene, ["tissue", "patient_id"])
    return (j.groupBy("tissue")
            .agg(F.count_distinct("patient_id").alias("n_patients"),
                 F.count_distinct("sample_id").alias("n_samples"))
            .orderBy(F.col("n_patients").desc(), F.col("tissue").asc_nulls_last()))


def gene_by_tissue_counts(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Passing variants cross-tabulated by gene and tissue: distinct samples and rows."""
    j = _passing_in_samples(samples, variants, None, ["tissue"])
    return j.groupBy("gene", "tissue").agg(F.count_distinct("sample_id").alias("n_samples"),
                                           F.count(F.lit(1)).alias("n_variants"))


def recurrent_variants(variants: DataFrame) -> DataFrame:
    """Passing sites (chrom, pos, ref, alt) carried by at least two distinct samples.

    Rows are reduced to one per site and sample first, so a hotspot seen in many
    samples sends counts and its few distinct genes, not its rows.
    """
    site = ["chrom", "pos", "ref", "alt"]
    return (variants.filter(F.col("filter") == PASS)
            .groupBy(*site, "sample_id").agg(F.count(F.lit(1)).alias("n"),
                                             F.collect_set("gene").alias("genes"))
            .groupBy(*site).agg(F.count(F.lit(1)).alias("n_samples"),
                                F.sum("n").alias("n_variants"), _distinct_values("genes"))
            .filter(F.col("n_samples") >= 2))


def _distinct_values(sets: str) -> Column:
    """The values of a group's arrays, each once and in order, under the arrays' name."""
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_sort(sets))))).alias(sets)


def _bare_chrom() -> Column:
    """The chromosome without a leading ``chr``, which only some callers write."""
    return F.regexp_replace("chrom", "^chr", "")


def hotspot_recurrence(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Sites flagged as hotspots, with the samples and tissues whose passing variants hit them.

    A site counts when one row flags it; all its rows are counted then. Chromosomes are
    compared and returned in their ``chr`` form.
    """
    site = ["chrom", "pos", "ref", "alt"]
    v = variants.filter(F.col("filter") == PASS).select(
        *SAMPLE_KEY, F.concat(F.lit("chr"), _bare_chrom()).alias("chrom"), *site[1:], "hotspot")
    # Few sites are flagged, so the others leave before samples and tissues are gathered.
    flagged = v.filter("hotspot").select(*[F.col(c).alias(f"flagged_{c}") for c in site]).distinct()
    v = v.join(flagged, [F.col(c).eqNullSafe(F.col(f"flagged_{c}")) for c in site], "left_semi")
    return (v.join(samples.select(*SAMPLE_KEY, "tissue"), SAMPLE_KEY)
            .groupBy(*site, "sample_id").agg(F.bool_or("hotspot").alias("flagged"),
                                             F.collect_set("tissue").alias("tissues"))
            .groupBy(*site).agg(F.count(F.lit(1)).alias("n_samples"),
                                F.count_if("flagged").alias("n_flagged_samples"),
                                _distinct_values("tissues"))
            .filter(F.col("n_flagged_samples") > 0))


def vaf_distribution_by_gene(variants: DataFrame) -> DataFrame:
    """Per gene, quantiles of the passing allele fractions, to tell clonal from subclonal drivers.

    Quantiles are exact, interpolated between neighbours. The aggregate keeps a count per
    distinct fraction, so it stays small however many variants a gene has.
    """
    shares = [0.10, 0.25, 0.50, 0.75, 0.90]
    groups = variants.filter(F.col("filter") == PASS).groupBy("gene").agg(
        F.count("vaf").alias("n_vaf"),
        F.percentile(F.col("vaf").cast("double"), F.array(*map(F.lit, shares))).alias("q"))
    return groups.select("gene", "n_vaf", *[F.get("q", F.lit(i)).alias(f"vaf_p{round(100 * p)}")
                                            for i, p in enumerate(shares)])


def resequencing_concordance(variants: DataFrame) -> DataFrame:
    """For each pair of batches of a re-sequenced sample, how many passing sites they share.

    A low concordance points at a swapped or mislabelled tube. Sites are reduced to
    counts per set of batches that found them before any pair is formed.
    """
    found = (variants.filter(F.col("filter") == PASS)
             .groupBy("sample_id", _bare_chrom().alias("chrom"), "pos", "ref", "alt")
             .agg(F.array_sort(F.collect_set("batch_id")).alias("batches"))
             .groupBy("sample_id", "batches").agg(F.count(F.lit(1)).alias("n")))
    found = stage(found, "sites-per-batches")
    sizes = (found.select("sample_id", F.explode("batches").alias("batch"), "n")
             .groupBy("sample_id", "batch").agg(F.sum("n").alias("n")))
    shared = (found.select("sample_id", F.explode("batches").alias("batch_a"), "batches", "n")
              .select("sample_id", "batch_a", F.explode("batches").alias("batch_b"), "n")
              .filter("batch_a < batch_b")
              .groupBy("sample_id", "batch_a", "batch_b").agg(F.sum("n").alias("n_shared")))
    a = sizes.select("sample_id", F.col("batch").alias("batch_a"), F.col("n").alias("n_a"))
    b = sizes.select("sample_id", F.col("batch").alias("batch_b"), F.col("n").alias("n_b"))
    pairs = a.join(b, "sample_id").filter("batch_a < batch_b").join(
        shared, ["sample_id", "batch_a", "batch_b"], "left")
    n_shared = F.coalesce("n_shared", F.lit(0).cast("bigint"))
    return pairs.select("sample_id", "batch_a", "batch_b", "n_a", "n_b", n_shared.alias("n_shared"),
                        (n_shared / (F.col("n_a") + F.col("n_b") - n_shared)).alias("concordance"))


def sample_mutation_burden(samples: DataFrame, variants: DataFrame, regions: DataFrame
                           ) -> DataFrame:
    """Passing variants per million callable bases of each sample, and whether that is extreme.

    ``regions`` (sample_id, batch_id, chrom, start_pos, end_pos) cover the positions
    start_pos + 1 to end_pos, each counted once however many regions overlap. The burden is
    NULL without regions or without any variant row, passing or not. Hypermutated samples
    lie more than 1.5 interquartile ranges above the cohort's upper quartile.

    Regions and variants of a chromosome are read in order of position: a variant is covered
    when a region that began before it reaches it, so no variant is paired with regions.
    """
    place = [*SAMPLE_KEY, "chrom"]
    begin = regions.filter("start_pos < end_pos").select(
        *SAMPLE_KEY, _bare_chrom().alias("chrom"), F.col("start_pos").alias("at"), "end_pos",
        F.lit(None).cast("bigint").alias("n"))
    calls = (variants.groupBy(*SAMPLE_KEY, _bare_chrom().alias("chrom"), (F.col("pos") - 1).alias("at"))
             .agg(F.count_if(F.col("filter") == PASS).alias("n")))
    in_order = Window.partitionBy(*place).orderBy("at")
    reached = F.max("end_pos").over(in_order)  # by regions that begin here or earlier
    before = F.max("end_pos").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = begin.unionByName(calls, allowMissingColumns=True).select(
        *SAMPLE_KEY, "n",
        F.when(F.col("n").isNull(), F.greatest(
            F.lit(0), F.col("end_pos") - F.greatest("at", before))).alias("bases"),
        F.when(reached > F.col("at"), F.col("n")).alias("covered"))
    zero = F.lit(0).cast("bigint")
    totals = rows.groupBy(*SAMPLE_KEY).agg(F.sum("bases").alias("bases"), F.count("n").alias("calls"),
                                           F.sum("covered").alias("covered"))
    burden = F.when((F.col("callable_bases") > 0) & (F.col("calls") > 0),
                    F.col("n_pass") * 1e6 / F.col("callable_bases"))
    per_sample = stage(samples.select(*SAMPLE_KEY).join(totals, SAMPLE_KEY, "left").select(
        *SAMPLE_KEY, F.coalesce("bases", zero).alias("callable_bases"),
        F.coalesce("covered", zero).alias("n_pass"), "calls").withColumn("burden", burden)
        .drop("calls"), "burdens")
    quartile = F.percentile("burden", F.array(F.lit(0.25), F.lit(0.75)))
    q1, q3 = F.get("q", F.lit(0)), F.get("q", F.lit(1))
    limit = per_sample.agg(quartile.alias("q")).select(
        (q3 + 1.5 * (q3 - q1)).alias("cohort_threshold"))
    return per_sample.crossJoin(limit).withColumn(
        "hypermutated", F.col("burden") > F.col("cohort_threshold"))


def variants_per_sample(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Per sample row: variant rows and passing rows of the same sample and batch."""
    counts = variants.groupBy(*SAMPLE_KEY).agg(
        F.count(F.lit(1)).alias("n_variants"), F.count_if(F.col("filter") == PASS).alias("n_pass"))
    return (samples.select(*SAMPLE_KEY).join(counts, SAMPLE_KEY, "left")
            .select(*SAMPLE_KEY, F.coalesce("n_variants", F.lit(0).cast("bigint")).alias("n_variants"),
                    F.coalesce("n_pass", F.lit(0).cast("bigint")).alias("n_pass")))


def cohort_rollup(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Samples and patients by disease group, tissue and mutated gene, with subtotals.

    ``level`` tells what a row counts, so a subtotal differs from a group of missing values.
    Genes are those with a passing variant of the same sample and batch. Whoever is in several
    groups counts in each, and once above them.
    """
    counts = [F.count_distinct("sample_id").alias("n_samples"),
              F.count_distinct("patient_id").alias("n_patients")]
    group = ["disease_group", "tissue"]
    level = F.element_at(F.array(*map(F.lit, ["tissue", "disease_group", "", "cohort"])),
                         (F.col("grouping") + 1).cast("int"))
    totals = samples.rollup(*group).agg(F.grouping_id().alias("grouping"), *counts).select(
        level.alias("level"), *group, F.lit(None).cast("string").alias("gene"), "n_samples", "n_patients")
    mutated = variants.filter(F.col("filter") == PASS).select(*SAMPLE_KEY, "gene").distinct()
    genes = (samples.select(*SAMPLE_KEY, "patient_id", *group).join(mutated, SAMPLE_KEY)
             .groupBy(*group, "gene").agg(*counts))
    return totals.unionByName(genes.withColumn("level", F.lit("gene")))


def resequenced_samples(samples: DataFrame) -> DataFrame:
    """Sample ids stored under two or more batches, with the batches in order."""
    return (samples.groupBy("sample_id")
            .agg(F.count_distinct("batch_id").alias("n_batches"),
                 F.array_sort(F.collect_set("batch_id")).alias("batches"))
            .filter(F.col("n_batches") >= 2))


def sex_discordance(samples: DataFrame) -> DataFrame:
    """Samples whose reported and inferred sex are both known and differ."""
    return (samples.filter(F.col("sex_reported").isNotNull() & F.col("sex_inferred").isNotNull()
                           & (F.col("sex_reported") != F.col("sex_inferred")))
            .select(*SAMPLE_KEY, "sex_reported", "sex_inferred"))


def researcher_view(samples: DataFrame) -> DataFrame:
    """Samples without the patient pseudonym, the free-text notes and the load time."""
    return samples.drop("patient_id", "notes", "ingested_at")


def date_shift(secret: str, max_days: int = 180) -> Column:
    """A keyed per-patient offset of -max_days..max_days days.

    The offset is derived from SHA-256 of the secret and the patient id, so all
    dates of one patient move together and intervals between them are kept;
    without the secret the offset cannot be recomputed. A row without a
    patient id is keyed by its own sample and batch instead.
    """
    who = F.coalesce(F.concat(F.lit("p:"), F.col("patient_id")),
                     F.concat(F.lit("s:"), F.col("sample_id"), F.lit("\x00"), F.col("batch_id")))
    digest = F.sha2(F.concat(F.lit(secret), F.lit("\x00"), who), 256)
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % (2 * max_days + 1)
            - max_days).cast("int")


def shift_collection_dates(samples: DataFrame, secret: str, max_days: int = 180) -> DataFrame:
    """Collection dates moved by each patient's ``date_shift``."""
    return samples.select(*SAMPLE_KEY, F.date_add("collection_date", date_shift(secret, max_days))
                          .alias("shifted_date"))
