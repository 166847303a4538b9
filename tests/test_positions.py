"""Places on the genome, on a few rows whose results are stated by hand; all records are made up."""

import random

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import positions as P
from cohortlake.operators.running import running
from cohortlake.schemas import SAMPLES, VARIANTS
from tests.test_cohort_findings import rows_of, table

REGIONS = "sample_id string, batch_id string, chrom string, start_pos bigint, end_pos bigint"


def calls(spark, rows):
    return table(spark, VARIANTS, "sample_id batch_id chrom pos ref alt filter", rows)


@pytest.mark.parametrize("partitions", [1, 7])
def test_running_totals_carry_over_between_tasks(spark, partitions):
    rng = random.Random(1)
    rows = [(g, i, rng.choice([None, rng.randrange(-9, 9)])) for g, n in (("a", 300), ("b", 1), ("c", 40))
            for i in range(n)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, i long, v long")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = {"total": ("sum", "v"), "least": ("min", "v"), "most": ("max", "v")}
        for before in (False, True):
            got = {tuple(r) for r in running(df, ["g"], "i", totals, before).collect()}
            expected = set()
            for g, i, v in rows:
                seen = [x for h, j, x in rows if h == g and (j < i or j == i and not before) and x is not None]
                expected.add((g, i, v, *((sum(seen), min(seen), max(seen)) if seen else (None,) * 3)))
            assert got == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_callable_depth_joins_stretches_of_equal_depth(spark):
    regions = spark.createDataFrame([
        ("S-1", "b1", "chr1", 0, 100), ("S-1", "b2", "1", 50, 150),  # one sample, twice
        ("S-2", "b1", "chr1", 100, 200), ("S-3", "b1", "chr1", 150, 200),
        ("S-2", "b1", "chr1", 300, 300), ("S-2", "b1", "chr1", 400, 390),  # empty
        ("S-4", "b1", "chr2", 5, 10), ("S-5", "b1", "chr2", 10, 12)], REGIONS)
    assert sorted(rows_of(P.cohort_callable_depth(regions))) == [
        ("chr1", 0, 100, 1), ("chr1", 100, 200, 2), ("chr2", 5, 12, 1)]


def test_callability_of_recurrent_sites(spark, monkeypatch):
    samples = table(spark, SAMPLES, "sample_id batch_id", [(f"S-{i}", "b1") for i in range(1, 8)]
                    + [("S-1", "b2")])
    variants = calls(spark, [
        ("S-1", "b1", "chr1", 100, "A", "T", "PASS"), ("S-2", "b1", "1", 100, "A", "T", "PASS"),
        ("S-3", "b1", "chr1", 100, "A", "T", "LOWQ"), ("S-4", "b1", "chr9", 1, "A", "T", "PASS"),
        ("S-5", "b1", "chr9", 2, "A", "T", "PASS"), ("S-6", "b2", "chr9", 3, "A", "T", "PASS"),
        ("S-99", "b1", "chr9", 1, "A", "T", "PASS")])  # not in the cohort
    regions = spark.createDataFrame([
        ("S-1", "b1", "chr1", 0, 500),     # a carrier is never callable as well
        ("S-3", "b1", "chr1", 99, 100),    # its last position
        ("S-4", "b1", "1", 100, 200),      # begins just after the site
        ("S-5", "b1", "chr1", 90, 99),     # ends just before it
        ("S-6", "b1", "chr1", 0, 500),     # other batch than its variants
        ("S-7", "b1", "chr1", 0, 500),     # no variants at all
        ("S-99", "b1", "chr1", 0, 500)], REGIONS)
    for bits in (20, 3):
        monkeypatch.setattr(P, "BIN_BITS", bits)
        assert rows_of(P.hotspot_callability(samples, variants, regions)) == [
            ("chr1", 100, "A", "T", 2, 1, 4, pytest.approx(2 / 3))]


def test_clusters_end_where_a_gap_is_too_long(spark):
    at = [("chr1", 5), ("1", 1005), ("chr1", 1005), ("chr1", 2006), ("chr1", 3000), ("chr1", 3001),
          ("chr2", 3002), ("chr2", 9000)]
    rows = [("S-1", "b1", c, p, "A", "T", "PASS") for c, p in at]
    rows += [("S-1", "b1", "chr1", 3001, "A", "G", "PASS"), ("S-1", "b1", "chr2", 9001, "A", "G", "LOWQ"),
             ("S-1", "b2", "chr1", 6, "A", "T", "PASS"), ("S-2", "b1", "chr1", 7, "A", "T", "PASS")]
    assert sorted(rows_of(P.mutation_clusters(calls(spark, rows)))) == [
        ("S-1", "b1", "chr1", 5, 1005, 2, 2, 1000.0), ("S-1", "b1", "chr1", 2006, 3001, 3, 4, 497.5)]


def test_nearest_recurrent_site_on_either_side(spark):
    twice = [(s, "b1", c, p, "A", "T", "PASS") for s in ("S-1", "S-2") for c, p in
             [("chr1", 100), ("chr1", 200), ("chr2", 50)]]
    once = [("S-3", "b1", "1", p, "C", "G", "LOWQ") for p in (1, 149, 150, 151, 200, 10 ** 9)]
    once += [("S-3", "b1", "chr3", 5, "C", "G", "PASS"), ("S-3", "b1", "chr2", 50, "C", "G", None)]
    got = {(r.chrom, r.pos): (r.nearest_pos, r.distance)
           for r in P.nearest_recurrent_site(calls(spark, twice + once)).collect() if r.sample_id == "S-3"}
    assert got == {("1", 1): (100, 99), ("1", 149): (100, -49), ("1", 150): (100, -50), ("1", 151): (200, 49),
                   ("1", 200): (200, 0), ("1", 10 ** 9): (200, 200 - 10 ** 9), ("chr3", 5): (None, None),
                   ("chr2", 50): (50, 0)}


@pytest.mark.parametrize("ref,alt,expected", [
    ("A", "T", [(1, 100, "A", "T")]),
    ("CAG", "CG", [(1, 100, "CA", "C")]),
    ("TCAG", "TCG", [(1, 101, "CA", "C")]),             # the same deletion, padded at the start
    ("CAGTT", "CGTT", [(1, 100, "CA", "C")]),           # and at the end
    ("aa", "a", [(1, 100, "AA", "A")]),
    ("AAAA", "AA", [(1, 100, "AAA", "A")]),
    ("G", "T,,*,GA", [(1, 100, "G", "T"), (3, 100, "G", "*"), (4, 100, "G", "GA")]),
    ("ac", "<DEL>,T", [(1, 100, "ac", "<DEL>"), (2, 100, "AC", "T")]),
    ("A" * 300 + "C", "A" * 300 + "G", [(1, 400, "C", "G")]),
    ("AT\n", "AT", [(1, 100, "AT\n", "AT")])])
def test_alleles_in_their_shortest_form(spark, ref, alt, expected):
    got = P.normalized_variants(calls(spark, [("S-1", "b1", "chr1", 100, ref, alt, None)]))
    assert sorted(rows_of(got.select("allele_no", "norm_pos", "norm_ref", "norm_alt"))) == expected


def test_empty_tables(spark):
    none, regions = calls(spark, []), spark.createDataFrame([], REGIONS)
    samples = table(spark, SAMPLES, "sample_id", [])
    for found in (P.cohort_callable_depth(regions), P.hotspot_callability(samples, none, regions),
                  P.mutation_clusters(none), P.nearest_recurrent_site(none), P.normalized_variants(none)):
        assert found.count() == 0
