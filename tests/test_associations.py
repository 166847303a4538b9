"""Genes and specimens that go together, against plain calculations; all records are made up."""

import random
from fractions import Fraction
from itertools import combinations
from math import comb

import pytest

from cohortlake.operators import associations as A
from cohortlake.operators import cohort as C
from cohortlake.schemas import SAMPLES, VARIANTS
from tests.test_cohort_findings import rows_of, table


def exact_p(n, a, b, k):
    """Fisher's test in fractions."""
    ways = {i: Fraction(comb(a, i) * comb(n - a, b - i), comb(n, b))
            for i in range(max(0, a + b - n), min(a, b) + 1)}
    return float(sum(p for p in ways.values() if p <= ways[k]))


@pytest.mark.parametrize("n,a,b,k", [(20, 5, 8, 5), (20, 5, 8, 0), (20, 5, 8, 2), (10, 10, 4, 4), (7, 1, 1, 1),
                                     (1000, 300, 400, 40), (50, 25, 25, 12), (9, 6, 7, 4)])
def test_fisher(n, a, b, k):
    assert A.fisher_p(n, a, b, k) == pytest.approx(exact_p(n, a, b, k), rel=1e-9)


@pytest.mark.parametrize("at_once", [1000, 2])
def test_gene_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(A, "GENES_AT_ONCE", at_once)
    rng = random.Random(4)
    has = {g: {s for s in range(30) if rng.random() < p} for g, p in
           {"A": 0.5, "B": 0.5, "C": 0.1, "D": 0.9, "É": 0.3}.items()}
    has["B"] |= has["A"]
    has["lone"] = {29}
    for genes in has.values():
        genes.add(0)  # one sample has them all
    rows = [(f"S-{s}", b, g, "PASS", "HIGH") for g, found in has.items() for s in found for b in ("b1", "b2")]
    rows += [("S-30", "b1", "A", "LOWQ", "HIGH"), ("S-31", "b1", "A", "PASS", "LOW"),
             ("S-32", "b1", None, "PASS", "HIGH")]
    variants = table(spark, VARIANTS, "sample_id batch_id gene filter impact", rows)
    n = len({r[0] for r in rows})
    expected = {(a, b): (n, len(has[a]), len(has[b]), len(has[a] & has[b])) for a, b in
                combinations(sorted(has, key=str.encode), 2)}
    p = {k: exact_p(*v) for k, v in expected.items()}
    ordered = sorted(p.values())
    got = {(r.gene_a, r.gene_b): r for r in A.co_mutated_genes(variants).collect()}
    assert got.keys() == expected.keys()
    for k, r in got.items():
        assert (r.n_samples, r.n_a, r.n_b, r.n_both) == expected[k]
        assert r.expected == pytest.approx(r.n_a * r.n_b / n) and r.p_value == pytest.approx(p[k])
        assert r.q_value == pytest.approx(min(1, *[q * len(p) / (i + 1) for i, q in enumerate(ordered)
                                                   if q >= p[k] * (1 - 1e-9)], 1))


@pytest.mark.parametrize("least", [0.1, 0.5])
def test_matches_equal_comparing_all(spark, least):
    rng = random.Random(6)
    sites = {f"S-{i:02}": {rng.randrange(400) for _ in range(rng.choice([1, 3, 30, 60]))}
             | {s for s in range(400, 404) if rng.random() < 0.8} for i in range(40)}
    sites["S-01"] = set(list(sites["S-00"])[::-1][:20]) | {500}
    sites["S-41"], sites["S-42"] = set(range(600, 609)) | {700}, {700}  # similarity of 0.1 exactly
    patients = {s: [f"P-{i // 2}"] if i % 5 else [None] for i, s in enumerate(sites)}
    patients["S-03"] = ["P-1", "P-9"]
    rows = [(s, "b1", "chr1" if p % 2 else "1", p, "A", "T", "PASS") for s, own in sites.items() for p in own]
    rows += [(s, "b2", "chr1", p, "A", "T", "PASS") for s, *_, p in [r[:4] for r in rows[:50]]]
    variants = table(spark, VARIANTS, "sample_id batch_id chrom pos ref alt filter", rows)
    samples = table(spark, SAMPLES, "sample_id batch_id patient_id",
                    [(s, f"b{i}", p) for s, own in patients.items() for i, p in enumerate(own) if s != "S-07"])
    patients["S-07"] = [None]
    expected = {}
    for a, b in combinations(sorted(sites), 2):
        both, either = len(sites[a] & sites[b]), len(sites[a] | sites[b])
        if both / either >= least and not (set(patients[a]) & set(patients[b])) - {None}:
            expected[a, b] = (len(sites[a]), len(sites[b]), both, pytest.approx(both / either))
    got = {(r.sample_a, r.sample_b): tuple(r)[2:] for r in A.sample_matches(samples, variants, least).collect()}
    assert got == expected and (least > 0.1 or ("S-41", "S-42") in got)


def test_common_sites_match_without_pairing_all_that_have_them(spark, monkeypatch):
    monkeypatch.setattr(A, "COMMON", 5)
    monkeypatch.setattr(A, "SPECIMENS_AT_ONCE", 16)
    rng = random.Random(3)
    sites = {f"S-{i:02}": {s for s in range(12) if rng.random() < 0.5} | {rng.randrange(20, 90) for _ in range(9)}
             for i in range(60)}
    rows = [(s, "b1", "chr1", p, "A", "T", "PASS") for s, own in sites.items() for p in own]
    variants = table(spark, VARIANTS, "sample_id batch_id chrom pos ref alt filter", rows)
    expected = {(a, b): len(sites[a] & sites[b]) for a, b in combinations(sites, 2)
                if len(sites[a] & sites[b]) / len(sites[a] | sites[b]) >= 0.3}
    got = A.sample_matches(table(spark, SAMPLES, "sample_id", []), variants, 0.3).collect()
    assert {(r.sample_a, r.sample_b): r.n_shared for r in got} == expected and len(got) == len(expected) > 20


def test_rollup_tells_subtotals_from_missing_values(spark):
    samples = table(spark, SAMPLES, "sample_id batch_id patient_id disease_group tissue", [
        ("S-1", "b1", "P-1", "x", "lung"), ("S-1", "b2", "P-1", "x", None), ("S-2", "b1", None, None, None),
        ("S-3", "b1", "P-1", "x", "lung")])
    variants = table(spark, VARIANTS, "sample_id batch_id gene filter", [
        ("S-1", "b1", "KRAS", "PASS"), ("S-3", "b1", "KRAS", "PASS"), ("S-3", "b1", None, "PASS"),
        ("S-1", "b2", "KRAS", "LOWQ"), ("S-2", "b9", "KRAS", "PASS")])
    got = rows_of(C.cohort_rollup(samples, variants))
    assert sorted(got, key=str) == sorted([
        ("cohort", None, None, None, 3, 1), ("disease_group", "x", None, None, 2, 1),
        ("disease_group", None, None, None, 1, 0), ("tissue", "x", "lung", None, 2, 1),
        ("tissue", "x", None, None, 1, 1), ("tissue", None, None, None, 1, 0),
        ("gene", "x", "lung", "KRAS", 2, 1), ("gene", "x", "lung", None, 1, 1)], key=str)
    assert C.cohort_rollup(samples.limit(0), variants).count() == 0
