"""Questions about places on the genome: neighbouring variants, and where variants could be seen.

A leading ``chr`` makes no difference between chromosomes; results have it, except where a
variant's own key is returned. Regions cover the positions start_pos + 1 to end_pos.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.running import running
from cohortlake.schemas import SAMPLE_KEY, VARIANT_KEY
from cohortlake.session import stage

PASS = "PASS"
SITE = ["chrom", "pos", "ref", "alt"]
# Regions and positions are joined within stretches of the genome of 2^20 bases.
BIN_BITS = 20


def _with_chr(df: DataFrame) -> DataFrame:
    return df.withColumn("chrom", F.concat(F.lit("chr"), F.regexp_replace("chrom", "^chr", "")))


def _carriers(variants: DataFrame) -> DataFrame:
    """Each passing site once per sample that has it, in any batch."""
    return _with_chr(variants.filter(F.col("filter") == PASS)).select(*SITE, "sample_id").distinct()


def _covered(regions: DataFrame) -> DataFrame:
    """(sample_id, chrom, start_pos, end_pos): what a sample's regions cover, without overlaps.

    Each region keeps what those that begin before it do not reach.
    """
    longest = _with_chr(regions.filter("start_pos < end_pos")).groupBy(
        "sample_id", "chrom", "start_pos").agg(F.max("end_pos").alias("end_pos"))
    return running(longest, ["sample_id", "chrom"], "start_pos", {"reached": ("max", "end_pos")},
                   before=True).select(
        "sample_id", "chrom", F.greatest("start_pos", "reached").alias("start_pos"), "end_pos"
    ).filter("start_pos < end_pos")


def _edges(covered: DataFrame) -> DataFrame:
    """(chrom, at, step): by how much the number of covering samples changes after a position."""
    return covered.select("chrom", F.inline(F.array(
        F.struct(F.col("start_pos").alias("at"), F.lit(1).cast("bigint").alias("step")),
        F.struct(F.col("end_pos").alias("at"), F.lit(-1).cast("bigint").alias("step")))))


def cohort_callable_depth(regions: DataFrame) -> DataFrame:
    """Stretches of the genome with the number of samples in which variants could be called.

    A stretch is as long as that number stays the same; overlapping regions of a sample and
    repeated sequencing count once. Stretches that no sample covers are left out.
    """
    edges = _edges(_covered(regions)).groupBy("chrom", "at").agg(F.sum("step").alias("step"))
    return running(edges.filter("step != 0"), ["chrom"], "at",
                   {"n_samples": ("sum", "step"), "start_pos": ("max", "at")}, before=True
                   ).filter("n_samples > 0").select(
        "chrom", "start_pos", F.col("at").alias("end_pos"), "n_samples")


def hotspot_callability(samples: DataFrame, variants: DataFrame, regions: DataFrame,
                        min_carriers: int = 2) -> DataFrame:
    """For each recurrent site, the samples that carry it, don't, or can't be judged.

    Carriers have a passing variant there in any batch. Of the others, those are callable
    that have variants and a region over the site in the same batch; the rest is unknown.

    The samples that cover a site are counted by a running total along the genome. Only
    carriers are looked up one by one, since those must not count as callable.
    """
    cohort = samples.select("sample_id").distinct()
    variants = variants.join(cohort, "sample_id", "left_semi")
    carriers = _carriers(variants)
    sites = stage(carriers.groupBy(*SITE).agg(F.count(F.lit(1)).alias("n_carriers"))
                  .filter(F.col("n_carriers") >= min_carriers), "recurrent-sites")
    called = variants.select(*SAMPLE_KEY).distinct()
    covered = stage(_covered(regions.join(called, SAMPLE_KEY, "left_semi")), "covered")

    places = sites.select("chrom", (F.col("pos") - 1).alias("at"), F.lit(0).cast("bigint").alias("step"),
                          F.lit(True).alias("site"))
    along = _edges(covered).withColumn("site", F.lit(False)).union(places).groupBy("chrom", "at").agg(
        F.sum("step").alias("step"), F.bool_or("site").alias("site"))
    depth = running(along, ["chrom"], "at", {"n_covered": ("sum", "step")}).filter("site").select(
        "chrom", (F.col("at") + 1).alias("pos"), "n_covered")

    def bin_of(at: Column) -> Column:
        return F.shiftright(at, BIN_BITS)

    pieces = covered.withColumn("bin", F.explode(F.sequence(
        bin_of(F.col("start_pos")), bin_of(F.col("end_pos") - 1))))
    seen = (carriers.join(sites, SITE, "left_semi").withColumn("bin", bin_of(F.col("pos") - 1))
            .join(pieces, ["sample_id", "chrom", "bin"])
            .filter((F.col("start_pos") < F.col("pos")) & (F.col("pos") <= F.col("end_pos")))
            .groupBy(*SITE).agg(F.count(F.lit(1)).alias("n_seen")))
    callable_ = F.col("n_covered") - F.coalesce("n_seen", F.lit(0))
    n = cohort.agg(F.count(F.lit(1)).alias("n"))
    return (sites.join(depth, ["chrom", "pos"]).join(seen, SITE, "left").crossJoin(n)
            .withColumn("n_callable", callable_)
            .select(*SITE, "n_carriers", "n_callable",
                    (F.col("n") - F.col("n_carriers") - F.col("n_callable")).alias("n_unknown"),
                    (F.col("n_carriers") / (F.col("n_carriers") + F.col("n_callable")))
                    .alias("carrier_share")))


def mutation_clusters(variants: DataFrame, max_gap: int = 1000) -> DataFrame:
    """Runs of a sample's passing variants with at most ``max_gap`` bases between neighbours.

    A run is as long as its gaps allow. Each batch of a sample is taken by itself.
    """
    group = [*SAMPLE_KEY, "chrom"]
    places = _with_chr(variants.filter(F.col("filter") == PASS)).groupBy(*group, "pos").agg(
        F.size(F.collect_set(F.struct("ref", "alt"))).alias("n"))
    places = running(places, group, "pos", {"last": ("max", "pos")}, before=True)
    opens = F.when(F.col("last").isNull() | (F.col("pos") - F.col("last") > max_gap), F.col("pos"))
    runs = running(places.withColumn("opens", opens), group, "pos", {"start_pos": ("max", "opens")})
    return (runs.groupBy(*group, "start_pos")
            .agg(F.max("pos").alias("end_pos"), F.count(F.lit(1)).alias("n_positions"),
                 F.sum("n").alias("n_variants"))
            .filter("n_positions > 1")
            .withColumn("mean_gap", (F.col("end_pos") - F.col("start_pos")) / (F.col("n_positions") - 1)))


def nearest_recurrent_site(variants: DataFrame, min_samples: int = 2) -> DataFrame:
    """For each variant, the closest passing site that ``min_samples`` samples have.

    It may lie before or after the variant, or be its own; of two equally close ones the
    first counts. Both columns are NULL on a chromosome without such a site.
    """
    recurrent = _carriers(variants).groupBy(*SITE).count().filter(F.col("count") >= min_samples)
    rows = variants.select(*VARIANT_KEY, F.concat(F.lit("chr"), F.regexp_replace("chrom", "^chr", ""))
                           .alias("on"))
    places = (rows.select("on", "pos", F.lit(None).cast("bigint").alias("site"))
              .union(recurrent.select("chrom", "pos", "pos"))
              .groupBy("on", "pos").agg(F.max("site").alias("site")))
    places = running(places, ["on"], "pos", {"before": ("max", "site")})
    places = running(places.withColumn("from_end", -F.col("pos")), ["on"], "from_end",
                     {"after": ("min", "site")})
    first = F.col("after").isNull() | (F.col("pos") - F.col("before") <= F.col("after") - F.col("pos"))
    nearest = places.select("on", "pos", F.when(first, F.col("before")).otherwise(F.col("after"))
                            .alias("nearest_pos"))
    return rows.join(nearest, ["on", "pos"]).select(
        *VARIANT_KEY, "nearest_pos", (F.col("nearest_pos") - F.col("pos")).alias("distance"))


def _shared_length(a: Column, b: Column, piece) -> Column:
    """How many bases ``a`` and ``b`` share at one end, leaving each at least one.

    ``piece(x, n)`` is the n-th base of x from that end.
    """
    most = F.least(F.length(a), F.length(b)) - 1
    differs = F.filter(F.sequence(F.lit(1), most), lambda n: piece(a, n) != piece(b, n))
    return F.when(most > 0, F.coalesce(F.array_min(differs) - 1, most)).otherwise(0)


def normalized_variants(variants: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """One row per alternate allele, trimmed of the bases that it shares with the reference.

    Shared bases go at the end first, then at the start, and each allele keeps one. Empty
    parts of ``alt`` are left out but counted. Alleles with anything but the letters A, C,
    G, T and N stay as written. The columns ``kept`` follow as they are.
    """
    rows = variants.select(*VARIANT_KEY, *kept, F.posexplode(F.split("alt", ",")).alias("place", "allele")
                           ).filter("allele != ''")
    bases = F.col("ref").rlike(r"^[ACGTNacgtn]+\z") & F.col("allele").rlike(r"^[ACGTNacgtn]+\z")
    rows = rows.withColumns({"bases": bases, "a": F.when(bases, F.upper("ref")).otherwise(F.col("ref")),
                             "b": F.when(bases, F.upper("allele")).otherwise(F.col("allele"))})
    a, b = F.col("a"), F.col("b")
    tail = F.when(F.col("bases"), _shared_length(a, b, lambda x, n: F.substring(x, -n, F.lit(1)))).otherwise(0)
    rows = rows.withColumn("tail", tail).withColumns({
        "a": F.substring(a, F.lit(1), F.length(a) - F.col("tail")),
        "b": F.substring(b, F.lit(1), F.length(b) - F.col("tail"))})
    head = F.when(F.col("bases"), _shared_length(a, b, lambda x, n: F.substring(x, n, F.lit(1)))).otherwise(0)
    rows = rows.withColumn("head", head)
    return rows.select(*VARIANT_KEY, (F.col("place") + 1).alias("allele_no"),
                       (F.col("pos") + F.col("head")).alias("norm_pos"),
                       F.substring(a, F.col("head") + 1, F.length(a)).alias("norm_ref"),
                       F.substring(b, F.col("head") + 1, F.length(b)).alias("norm_alt"), *kept)
