"""Divergence of sources against a plain calculation; all documents are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cohortlake.llm import source_divergence as D

DOCUMENTS = "doc_id long, text string, lang string, source string, n int, term string, id string"


def brute_force(docs, min_docs=3, top=200):
    terms = [(lang or "", source or "", re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        for text, lang, source in docs]
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, words in terms:
        groups[lang].add(source)
        held[lang].update(set(words))
        counts[lang, source].update(words)
        counts[lang, None].update(words)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(source):
            own = counts[lang, source]
            total = sum(own[t] for t in kept)
            return {t: 1 + 10 ** 9 * (own[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(s) for s in [*sources, None]}
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o)
                     for o in sources - {s}]
            own = [((p[s][t] - p[None][t]) ** 2 // p[None][t], t) for t in kept
                   if counts[lang, s][t] and p[s][t] > p[None][t]]
            for part, found, limit in (("pair", pairs, None), ("term", own, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, i)
                        for i, (value, item) in enumerate(found[:limit], 1)}
    return out


def documents(spark, docs):
    return spark.createDataFrame([(1, *d, 7, "x", "y") for d in docs], DOCUMENTS)


@pytest.fixture()
def docs():
    rng = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)] + ["Straße", "ÉTÉ", "été", "語", "don't"]
    docs = [(" ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(60))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "é", None]))
            for _ in range(150)]
    return docs + [(None, "en", "silent"), ("...1 2", "de", "digits"), ("only once", "xx", "one"),
                   ("rare", "yy", "a"), ("words", "yy", "b"), ("the " * 500, "en", "a")]


def test_equals_brute_force(spark, docs):
    assert {tuple(r) for r in D.source_divergence(documents(spark, docs)).collect()} == (
        brute_force(docs))


def test_small_blocks_and_few_ranks(spark, docs, monkeypatch):
    monkeypatch.setattr(D, "_PIECE", 16)
    runs = D.index_blocks(documents(spark, docs).fillna("").repartition(3), max_postings=10)
    whole = D.index_blocks(documents(spark, docs).fillna("").coalesce(1))
    assert runs.count() > whole.count()
    assert set(map(tuple, D.term_frequencies(runs).collect())) == set(
        map(tuple, D.term_frequencies(whole).collect()))
    got = D.source_divergence(documents(spark, docs), min_docs=1, top_terms=4)
    assert {tuple(r) for r in got.collect()} == brute_force(docs, 1, 4)


def test_long_text_is_counted_in_pieces():
    text = ("Ab c1 " * 600_000).encode()
    pieces = list(D._term_lists(text))
    assert len(pieces) > 2
    assert sum(map(len, pieces)) == 1_200_000 and {t for p in pieces for t in p} == {b"ab", b"c"}


def test_empty_table(spark):
    assert D.source_divergence(documents(spark, [])).count() == 0
