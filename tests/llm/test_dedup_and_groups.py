"""Exact and near copies: small cases by hand, groups against brute force."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cohortlake.llm import exact_dedup as E
from cohortlake.llm import ngram_join as J
from cohortlake.llm.tables import stage_with_row_ids
from tests.compare import compare, duck


def test_longest_row_of_equal_texts_stays(spark, documents):
    docs = documents((3, "a b"), (1, "ab"), (2, "a\tb"), (None, "a  b "), (5, None), (4, " "), (5, None))
    rows = stage_with_row_ids(docs.drop("row_id").select(
        "doc_id", E.text_digest(F.col("text")).alias("digest"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars")), "rows")
    index = E.new_index(spark)
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in E.deduplicate(rows, index).collect()}
    assert got == {(3, None, 4, False), (1, None, 4, False), (2, None, 4, False),
                   (None, None, 4, True), (5, 4, 3, False), (4, 4, 3, True)}
    again = E.deduplicate(rows, E.DigestIndex(spark, index.name, index.path))
    assert again.filter("kept").count() == 0 and index.rows().count() == 2


def test_a_delivery_can_be_run_again(spark, documents):
    index = E.new_index(spark)
    first, second = documents((1, "a"), (2, "b"), (3, "a")), documents((4, "b"), (5, "c"), (6, "c"))
    for _ in range(2):  # as if the kept documents of the first run had been lost
        assert sorted(r.doc_id for r in E.drop_exact_copies(first, index, "one").collect()) == [1, 2]
    for _ in range(2):
        assert [r.doc_id for r in E.drop_exact_copies(second, index, "two").collect()] == [5]
    assert E.drop_exact_copies(first, index, "three").count() == 0 and index.rows().count() == 3


def test_bands_follow_from_the_threshold(spark, documents):
    assert J.bands_for(85) <= J.bands_for(80) <= 32 < J.bands_for(50)
    rng = random.Random(2)
    texts = []
    for i in range(0, 400, 2):  # pairs at a similarity just above 0.5
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(60)]
        texts += [" ".join(words), " ".join(words[:41] + [f"v{i}x{j}" for j in range(19)])]
    kept = J.drop_near_copies(documents(*enumerate(texts)).repartition(5), width=1, percent=50)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 400, 2))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_duplicates_match_sql(spark, data_root, folder):
    tables = str(data_root / folder)
    assert compare(E.exact_duplicates(spark, tables), duck(tables), E.EXACT_DUPLICATES_SQL) is None


def test_dropping_copies_keeps_columns_and_one_of_each(spark, documents):
    docs = documents((1, "x y"), (1, "x y"), (2, "xy "), (3, ""), (4, None), (5, "z"))
    kept = E.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5]
    assert E.drop_exact_copies(docs.limit(0)).count() == 0


def brute_force(texts, width, percent):
    """Least index that links lead to, for each text."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        n = max(len(w) - width + 1, min(len(w), 1))
        sets.append({tuple(w[i:i + width]) for i in range(n)})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((group[i], group[j]))
                group = [x if g == y else g for g in group]
    return group, [len(s) for s in sets]


def test_groups_equal_brute_force(spark, workdir):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One", "one", "one two", "ONE  two", "É a b c d", "é a b c d"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([4, 30, 120]))]
        for _ in range(rng.choice([1, 4, 12])):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    for width, percent in ((4, 85), (5, 80)):
        rows = J.similar_groups(docs, ["n"], width, percent).orderBy("n").collect()
        want, sizes = brute_force(texts, width, percent)
        assert [r.n_shingles for r in rows] == sizes
        first = {}
        assert [first.setdefault(r.group, r.n) for r in rows] == want


def test_dropping_near_copies(spark, documents):
    text = " ".join(f"word{i}" for i in range(100))
    docs = documents((1, text), (2, text + " more"), (3, "other text"), (3, "other text"), (4, None), (5, None))
    kept = J.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect())[1:] == [3, 4, 5]
    assert J.drop_near_copies(docs.limit(0)).count() == 0
