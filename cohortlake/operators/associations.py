"""What goes together in a cohort: genes mutated in the same samples, specimens sharing mutations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.positions import PASS, SITE, _carriers
from cohortlake.operators.running import running
from cohortlake.session import stage

# Genes of a sample that are paired with as many others in one step.
GENES_AT_ONCE = 1000
# Sites of more specimens than this are compared by matrix products.
COMMON = 100
# Specimens of a block; a task compares two blocks.
SPECIMENS_AT_ONCE = 8192


def fisher_p(n: int, n_a: int, n_b: int, n_both: int) -> float:
    """Two-sided p-value of Fisher's exact test for two properties of ``n`` samples.

    Sums the probabilities of all overlaps no likelier than the one observed, given how many
    samples have either property. Neighbouring overlaps' ratios are simple, so no factorials
    are needed.
    """
    k = np.arange(max(0, n_a + n_b - n), min(n_a, n_b) + 1, dtype=float)
    ratios = (n_a - k[:-1]) * (n_b - k[:-1]) / ((k[:-1] + 1) * (n - n_a - n_b + k[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    likely = np.exp(logs - logs.max())
    own = logs[int(n_both - k[0])]
    return float(min(1.0, likely[logs <= own + 1e-7].sum() / likely.sum()))


def _p_values(counts: DataFrame) -> DataFrame:
    """``counts`` (n_samples, n_a, n_b, n_both) with p_value."""
    def test(batches):
        for batch in batches:
            rows = zip(*[batch.column(c).to_pylist() for c in ("n_samples", "n_a", "n_b", "n_both")])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([fisher_p(*r) for r in rows], pa.float64())],
                names=[*batch.schema.names, "p_value"])
    return counts.mapInArrow(test, "n_samples long, n_a long, n_b long, n_both long, n_pairs long, "
                                   "p_value double")


def corrected(tests: DataFrame) -> DataFrame:
    """(p_value, q_value) by Benjamini and Hochberg's method; a row stands for ``n_pairs`` tests."""
    each = tests.groupBy("p_value").agg(F.sum("n_pairs").alias("n"))
    ranked = running(each, [], "p_value", {"rank": ("sum", "n")})
    total = each.agg(F.sum("n").alias("total"))
    ranked = ranked.crossJoin(total).select(
        "p_value", (-F.col("p_value")).alias("from_end"),
        (F.col("p_value") * F.col("total") / F.col("rank")).alias("q"))
    return running(ranked, [], "from_end", {"q_value": ("min", "q")}).select(
        "p_value", F.least("q_value", F.lit(1.0)).alias("q_value"))


def co_mutated_genes(variants: DataFrame, impacts: tuple[str, ...] = ("HIGH", "MODERATE")) -> DataFrame:
    """Every pair of mutated genes, with how often and how surprisingly they occur together.

    A gene counts as mutated in a sample with a passing variant of one of the ``impacts``.
    ``p_value`` is Fisher's exact test, two-sided; ``q_value`` corrects it for the number of
    pairs. The pairs of a sample with very many mutated genes are formed in blocks that
    different tasks take on. Equal counts are tested once.
    """
    mutated = stage(variants.filter((F.col("filter") == PASS) & F.col("impact").isin(*impacts)
                                    & F.col("gene").isNotNull()).select("sample_id", "gene").distinct(),
                    "mutated-genes")
    genes = stage(mutated.groupBy("gene").agg(F.count(F.lit(1)).alias("n")), "genes")
    size = F.lit(GENES_AT_ONCE)
    per_sample = mutated.groupBy("sample_id").agg(F.sort_array(F.collect_list("gene")).alias("genes"))
    starts = F.sequence(F.lit(0), F.size("genes") - 1, size)
    blocks = (per_sample.select("genes", F.explode(starts).alias("i"))
              .select("genes", "i", F.explode(F.filter(starts, lambda j: j >= F.col("i"))).alias("j"))
              .select(F.slice("genes", F.col("i") + 1, size).alias("a"),
                      F.slice("genes", F.col("j") + 1, size).alias("b")))
    both = (blocks.repartition("a", "b").select(F.explode("a").alias("gene_a"), "b")
            .select("gene_a", F.explode("b").alias("gene_b")).filter("gene_a < gene_b")
            .groupBy("gene_a", "gene_b").agg(F.count(F.lit(1)).alias("n_both")))
    # The genes of a genome fit in one row; each gene is paired with those after it.
    listed = genes.agg(F.sort_array(F.collect_list(F.struct("gene", "n"))).alias("all"))
    n_samples = variants.agg(F.count_distinct("sample_id").alias("n_samples"))
    pairs = (genes.repartition("gene").crossJoin(listed).select(
        F.col("gene").alias("gene_a"), F.col("n").alias("n_a"),
        F.explode(F.filter("all", lambda g: g["gene"] > F.col("gene"))).alias("other"))
        .select("gene_a", F.col("other.gene").alias("gene_b"), "n_a", F.col("other.n").alias("n_b"))
        .join(both, ["gene_a", "gene_b"], "left").fillna(0, ["n_both"]).crossJoin(n_samples))
    pairs = stage(pairs, "gene-pairs")
    counts = ["n_samples", "n_a", "n_b", "n_both"]
    tests = stage(_p_values(pairs.groupBy(*counts).agg(F.count(F.lit(1)).alias("n_pairs"))), "tests")
    return (pairs.join(tests.join(corrected(tests), "p_value"), counts)
            .select("gene_a", "gene_b", *counts,
                    (F.col("n_a") * F.col("n_b") / F.col("n_samples")).alias("expected"),
                    "p_value", "q_value"))


def _matrix(row_no: np.ndarray, sites: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
    """Ones where a specimen has one of ``columns``, which are in ascending order."""
    found = np.minimum(np.searchsorted(columns, sites), len(columns) - 1)
    has = columns[found] == sites
    ones = np.zeros((n_rows, len(columns)), np.float32)
    ones[row_no[has], found[has]] = 1
    return ones


def _common_matches(specimens: DataFrame, min_similarity: float) -> DataFrame:
    """(a, b, n_shared): pairs of specimens that are similar by their common sites alone.

    ``specimens`` (id, n, common) have n sites, of which ``common`` are the common ones. Blocks of
    them are compared by matrix products, so pairs that don't match take neither memory nor disk.
    Blocks hold specimens with alike numbers of sites; those with too many to match are left out.
    """
    least = min_similarity / (1 + min_similarity)
    place = F.monotonically_increasing_id()  # counts from 0 in each task, with its number above bit 33
    able = specimens.filter(F.size("common") >= F.greatest(F.col("n") * F.lit(min_similarity) - 1e-9, F.lit(1)))
    blocks = stage(able.repartitionByRange("n", "id").sortWithinPartitions("n", "id")
                   .withColumn("block", F.floor(place / SPECIMENS_AT_ONCE)).groupBy("block").agg(
        F.collect_list(F.struct("id", "n", "common")).alias("rows"), F.min("n").alias("n"),
        F.max(F.size("common")).alias("most")), "specimen-blocks")
    a = blocks.select(*[F.col(c).alias(c + "_a") for c in blocks.columns])
    b = blocks.select(*[F.col(c).alias(c + "_b") for c in blocks.columns])
    may_match = (F.col("block_a") <= F.col("block_b")) & (
        F.least("most_a", "most_b") >= (F.col("n_a") + F.col("n_b")) * F.lit(least) - 1e-9)
    n_pairs = a.drop("rows_a").crossJoin(b.drop("rows_b")).filter(may_match).count()

    def compare(batches):
        for batch in batches:
            for left, right in zip(batch.column("rows_a"), batch.column("rows_b")):
                yield from compare_blocks(left.values, right.values)

    def compare_blocks(left, right):
        (id_a, n_a, no_a, sites_a), (id_b, n_b, no_b, sites_b) = [
            (x.field("id").to_numpy(), x.field("n").to_numpy(),
             np.repeat(np.arange(len(x)), x.field("common").value_lengths().to_numpy()),
             x.field("common").flatten().to_numpy()) for x in (left, right)]
        shared = np.intersect1d(sites_a, sites_b)
        for start in range(0, len(id_a), 1024):
            rows = slice(start, start + 1024)
            own = (no_a >= start) & (no_a < start + 1024)
            overlap = np.zeros((len(id_a[rows]), len(id_b)), np.float32)
            for i in range(0, len(shared), 1024):
                columns = shared[i:i + 1024]
                overlap += _matrix(no_a[own] - start, sites_a[own], columns, len(overlap)) @ _matrix(
                    no_b, sites_b, columns, len(id_b)).T
            enough = (n_a[rows] * least - 0.01).astype(np.float32)[:, None] + (n_b * least).astype(np.float32)
            i, j = np.nonzero((overlap >= enough) & (overlap > 0))
            n, first, second = overlap[i, j].astype(np.int64), id_a[rows][i], id_b[j]
            similar = n / (n_a[rows][i] + n_b[j] - n) >= min_similarity
            # Within a block each pair comes up in both orders.
            similar &= (first < second) | ((id_a[0] != id_b[0]) & (first != second))
            yield pa.RecordBatch.from_arrays([pa.array(c[similar]) for c in (
                np.minimum(first, second), np.maximum(first, second), n)], names=["a", "b", "n_shared"])

    return a.crossJoin(b).filter(may_match).select("rows_a", "rows_b").repartition(max(n_pairs, 1)).mapInArrow(
        compare, "a long, b long, n_shared long")


def sample_matches(samples: DataFrame, variants: DataFrame, min_similarity: float = 0.1) -> DataFrame:
    """Specimens of different patients whose passing sites overlap by ``min_similarity`` or more.

    Similarity is the number of shared sites over that of all sites of both. Specimens that
    have a patient in common are left out; one without a known patient is compared with all.

    Specimens that share a site which few have are paired through it. Sites of more than
    ``COMMON`` specimens would pair nearly all with each other: they are compared in blocks,
    and add to the count of the pairs found through other sites.
    """
    found = stage(_carriers(variants).filter("sample_id is not null"), "carriers")
    sites = stage(found.groupBy(*SITE).agg(F.count(F.lit(1)).alias("n_samples"))
                  .filter("n_samples > 1").withColumn("site", F.monotonically_increasing_id()), "shared-sites")
    shared = stage(found.join(sites, SITE).select("sample_id", "site", (F.col("n_samples") > COMMON).alias("is_common")),
                   "shared")
    sizes = found.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n"))
    common = shared.filter("is_common").groupBy("sample_id").agg(F.collect_list("site").alias("common"))
    patients = samples.groupBy("sample_id").agg(F.collect_set("patient_id").alias("patients"))
    # Numbers in the order of sample ids stand for them.
    specimens = stage(sizes.join(common, "sample_id", "left").join(patients, "sample_id", "left")
                      .withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
                      .repartitionByRange("sample_id").sortWithinPartitions("sample_id")
                      .withColumn("id", F.monotonically_increasing_id()), "specimens")

    def similar(n_shared: Column) -> Column:
        return n_shared / (F.col("n_a") + F.col("n_b") - n_shared) >= F.lit(min_similarity)

    rare = stage(shared.filter("not is_common").join(specimens.select(
        "sample_id", "id", "n", F.size("common").alias("most")), "sample_id").drop("sample_id", "is_common"), "rare")
    a = rare.select("site", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("most").alias("most_a"))
    b = rare.select("site", F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("most").alias("most_b"))
    near = (a.join(b, "site").filter(
        (F.col("a") < F.col("b"))
        & (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * F.lit(min_similarity) - 1e-9))
        .groupBy("a", "b", "n_a", "n_b", "most_a", "most_b").agg(F.count(F.lit(1)).alias("n_rare"))
        .filter(similar(F.col("n_rare") + F.least("most_a", "most_b"))).select("a", "b", "n_rare"))
    left, right = [specimens.select(F.col("id").alias(x), F.col("sample_id").alias(f"sample_{x}"), F.col("n").alias(
        f"n_{x}"), F.col("common").alias(f"common_{x}"), F.col("patients").alias(f"patients_{x}")) for x in "ab"]
    near = near.join(left.select("a", "common_a"), "a").join(right.select("b", "common_b"), "b").select(
        "a", "b", (F.col("n_rare") + F.size(F.array_intersect("common_a", "common_b"))).alias("n_shared"))
    # A pair that is found both ways has all its sites in the larger count.
    pairs = near.union(_common_matches(specimens.select("id", "n", "common"), min_similarity)).groupBy(
        "a", "b").agg(F.max("n_shared").alias("n_shared"))
    related = F.coalesce(F.arrays_overlap("patients_a", "patients_b"), F.lit(False))
    return (pairs.join(left.drop("common_a"), "a").join(right.drop("common_b"), "b")
            .filter(similar(F.col("n_shared")) & ~related)
            .withColumn("similarity", F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared")))
            .select("sample_a", "sample_b", "n_a", "n_b", "n_shared", "similarity"))
