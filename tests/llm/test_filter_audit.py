"""The filter audit against a plain count; all documents are made up for the tests."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from cohortlake.llm.filter_audit import FilterAudit, filter_interactions, filter_orders

DOCUMENTS = "doc_id long, text string, source string, n int, marks string, part string"
LABELS = "doc_id long, quality int, toxic int"
PLAIN = " ".join(f"word{i}" for i in range(60))


def brute_force(docs, labels):
    """(part, order, step) -> the figures, by applying every order to every document."""
    failed, original = {}, {}
    for i, (doc_id, text, source) in enumerate(docs):
        key = float("inf") if doc_id is None else doc_id
        original[text or ""] = min(key, original.get(text or "", key))
    for i, (doc_id, text, source) in enumerate(docs):
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        key = float("inf") if doc_id is None else doc_id
        failed[i] = {f for f, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
            "D": any(c in t for c in "#$%&*|"), "E": key > original[t]}.items() if bad}
    out, shapley = defaultdict(Counter), Counter()
    for i, (doc_id, _, source) in enumerate(docs):
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, f in enumerate(order, 1):
                c = out[source or "", order, step]
                here = f in failed[i] and not gone
                c["kept"] += not gone and not here
                c["removed"] += here
                c["redundant"] += f in failed[i] and gone
                c["unique_fails"] += failed[i] == {f}
                c["good_lost"] += here and (doc_id, "quality") in labels
                c["toxic_lost"] += here and (doc_id, "toxic") in labels
                shapley[source or "", f] += here
                gone |= here
    for (part, order, step), c in out.items():
        c["shapley"] = shapley[part, order[step - 1]]
    return {k: {n: c[n] for n in ("kept", "removed", "redundant", "unique_fails", "good_lost",
                                  "toxic_lost", "shapley")} for k, c in out.items()}


def rows_of(df):
    return {(r.part, r.filter_order, r.step): {k: v for k, v in r.asDict().items()
                                               if k not in ("part", "filter_order", "step")}
            for r in df.collect()}


def write(spark, path, docs):
    rows = [(i, t, s, 7, "x", "y") for i, t, s in docs]
    spark.createDataFrame(rows, DOCUMENTS).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture()
def labels(spark):
    return spark.createDataFrame(
        [(1, 1, 0), (2, 0, 1), (3, 1, 1), (9, 1, None), (9, 0, 1), (50, 1, 1)], LABELS)


KNOWN = {(1, "quality"), (3, "quality"), (9, "quality"), (50, "quality"),
         (2, "toxic"), (3, "toxic"), (9, "toxic"), (50, "toxic")}


def test_originals_that_arrive_after_their_copies(spark, workdir, labels):
    deliveries = [
        [(9, PLAIN, "a"), (8, PLAIN, "b"), (7, None, "a"), (12, "SHOUT " * 80, "b")],
        [(3, PLAIN, "a"), (11, PLAIN, None), (2, "", "a"), (12, "SHOUT " * 80, "b")],
        [(5, PLAIN, "a"), (1, PLAIN + " #", "c"), (None, PLAIN, "c"), (None, "alone", "c")],
        [(2, PLAIN, "b"), (10, " \t\n", "a"), (50, "x" * 1_000_000 + "ß\U0001F600 A", "a")]]
    path, docs = f"{workdir}/documents", []
    audit = FilterAudit(spark, f"{workdir}/audit")
    for delivery in deliveries:
        docs += delivery
        write(spark, path, delivery)
        audit.take_in(path, labels)
        assert rows_of(filter_orders(audit.counters())) == brute_force(docs, KNOWN)
    audit.take_in(path, labels)  # nothing new
    assert rows_of(filter_orders(audit.counters())) == brute_force(docs, KNOWN)


def test_job_over_a_table_of_several_files(spark, workdir, labels):
    docs = [(i, f"{PLAIN} {i % 7}" if i % 3 else PLAIN, f"s{i % 2}") for i in range(40, 0, -1)]
    for i in range(0, 40, 10):
        write(spark, f"{workdir}/documents.parquet", docs[i:i + 10])
    labels.write.parquet(f"{workdir}/labels.parquet")
    assert rows_of(filter_interactions(spark, workdir)) == brute_force(docs, KNOWN)


def test_empty_table(spark, workdir, labels):
    write(spark, f"{workdir}/documents.parquet", [])
    labels.limit(0).write.parquet(f"{workdir}/labels.parquet")
    assert filter_interactions(spark, workdir).count() == 0


def test_a_repeated_micro_batch_counts_once(spark, workdir):
    audit = FilterAudit(spark, f"{workdir}/audit")
    rows = spark.createDataFrame([(b"t", "a", 5, 0), (b"t", "a", 6, 0)],
                                 "digest binary, part string, doc_id long, marks int")
    for number in (0, 0, 1, 1):
        audit._take_batch(rows.withColumn("doc_id", rows.doc_id - number), number)
    assert {tuple(r) for r in audit.counters().collect()} == {("a", 0, 1), ("a", 16, 3)}
