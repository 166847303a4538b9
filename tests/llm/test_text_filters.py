"""Benchmark items, licences, pseudonyms, addresses and dialogues on hand-made rows."""

import textwrap

import numpy as np
import pyarrow as pa
import pytest

from cohortlake.llm import chat_perspectives as Chat
from cohortlake.llm import decontamination as D
from cohortlake.llm import license_scan as Lic
from cohortlake.llm import pseudonyms as P
from cohortlake.llm import url_filter as U


def test_documents_with_benchmark_items(spark, documents):
    words = [f"term{i}" for i in range(300)]
    items = [(k, " ".join(words[k * 20:k * 20 + 20]) + ". Answer is number " + str(k) + ".")
             for k in range(10)] + [(None, "x"), (11, None), (12, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    filler = " ".join(words[200:] * 3)
    docs = documents((1, filler + " " + items[3][1].upper() + " " + filler), (2, filler), (3, None),
                     (4, ""), (5, items[0][1] + " " + items[9][1]), (6, " ".join(words[:10])))
    found = {r.doc_id: r["items"] for r in D.find_items(docs, D.split_answers(benchmark)).collect()}
    assert found == {1: [3], 2: [], 3: [], 4: [], 5: [0, 9], 6: []}
    kept = D.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, 6}
    assert D.drop_contaminated(docs, benchmark.limit(0)).count() == 6


def test_search_equals_scoring_every_item():
    rng = np.random.default_rng(1)
    items = [(i, " ".join(f"t{w}" for w in rng.zipf(1.4, 15) % 90), "") for i in range(60)]
    index = D.ItemIndex.build(items)
    for _ in range(50):
        words, _ = D.hashed_words(pa.array([" ".join(f"t{w}" for w in rng.zipf(1.3, 40) % 90)]))
        terms = np.flatnonzero(np.isin(index.vocabulary, words))
        score = np.zeros(len(items))
        for t in terms:
            at, weight = index.postings[t]
            score[at] += weight
        assert sorted(index.search(terms, 0.5)) == np.flatnonzero(score >= 0.5).tolist()


def test_licences(documents):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this "
           "software and associated documentation files (the \"Software\"), to deal\nin the Software "
           "without restriction, including without limitation the rights\nto use, copy, modify, "
           "merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to "
           "permit persons to whom the Software is\nfurnished to do so, subject to the following "
           "conditions:\n\nThe above copyright notice and this permission notice shall be included "
           "in all\ncopies or substantial portions of the Software.")
    docs = documents((1, "text\nLicensed under the Apache License, Version 2.0.\nmore"), (2, mit),
                     (3, mit[:60]), (4, None), (5, ""), (6, "A licence to bake. Released under the MIT License."),
                     (7, "This is free software; you can redistribute it and/or modify\nit under the terms "
                         "of the GNU General Public License as published by\nthe Free Software Foundation; "
                         "either version 2 of the License, or\n(at your option) any later version."))
    got = {r.doc_id: r.licenses for r in Lic.scan_licenses(docs).collect()}
    assert got == {1: ["Apache-2.0"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["MIT"],
                   7: ["GPL-2.0-or-later"]}


def test_pseudonyms_keep_format_and_links(documents):
    # All values are made up for the test.
    values = ["jo.smith7@mail.example.com", "4111 1111 1111 1111", "(017) 555-7713", "10.2.30.4",
              "2026-01-31", "123-45-6789", "0123456789abcdef0123456789abcdef"]
    docs = documents((1, "; ".join(values)), (2, "again " + values[1] + " not 4111111111111112"), (3, None), (4, ""))
    got = {r.doc_id: r for r in P.pseudonymize(docs, b"k" * 32).collect()}
    new = [got[1].text[s.start:s.start + s.length] for s in got[1].replaced]
    assert len(new) == 7 and not any(v in got[1].text for v in values)
    assert P.passes_luhn([int(c) for c in new[1] if c.isdigit()])
    assert got[2].text == f"again {new[1]} not 4111111111111112"
    assert got[3].text is None and got[4].text == ""
    with pytest.raises(ValueError):
        P.pseudonymize(docs, b"short")


def test_permutation_is_one_to_one():
    for sizes in ([7], [3, 4], [10, 10, 5]):
        every = [tuple(map(int, i)) for i in np.ndindex(*sizes)]
        assert sorted(tuple(P.permute(list(e), sizes, b"k")) for e in every) == every


def test_addresses(spark):
    urls = ["http://A.Example.NET/en/x?u=://b", "http://example.net/de/1", "https://x.org/fr/2#t",
            "x://a.example.com/de/", "http://a.example.com/de", "nothing", None, "http://notexample.com/de/1",
            "http://bad.io/p/1", "http://bad.io/q/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in U.judge_urls(pages).collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[1] == ("example.net", "/de/1", "net/", "block")
    assert got[2] == ("x.org", "/fr/2", "org/fr/", "allow")
    assert got[3] == ("a.example.com", "/de/", "example.com/de/", "block")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7][2] is None and len(got) == 10

    many = spark.range(100).selectExpr(
        "id AS page_id", "concat('http://h.io/', if(id % 2 = 0, 'spam', 'news'), '/', id) AS url",
        "if(id < 60, int(id % 2 = 0), NULL) AS bad")
    judged = U.judge_urls(many, rules=[], label=many["bad"]).collect()
    assert all((r.verdict == "block") == (r.page_id % 2 == 0) for r in judged)


def test_similar_branches_share_their_labels(spark):
    # Ten places with one blocked address each, and one with thirty allowed ones.
    pages = spark.range(40).selectExpr(
        "id AS page_id", "concat('http://h.io/t/', if(id < 10, char(97 + id), 'fine')) AS url",
        "int(id < 10) AS bad")
    judged = U.judge_urls(pages, rules=[], label=pages["bad"], threshold=0.75).collect()
    assert all((r.verdict == "block") == (r.page_id < 10) for r in judged)


def test_perspectives(spark):
    # An invented dialogue.
    turns = spark.createDataFrame(
        [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 2, "bob", None),
         (1, 3, None, "psst"), (2, 0, "system", "alone"), (None, 5, "eve", "yo")],
        "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.speaker): r for r in Chat.rotate_perspectives(turns).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (None, "eve")}
    ann = got[1, "ann"]
    assert ann.text == ("<|system|>\nrules<|end|>\n<|assistant|>\nhi<|end|>\n<|user bob|>\n<|end|>\n"
                        "<|user unknown|>\npsst<|end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.learn] == ["hi<|end|>\n"]


def test_dates_with_the_month_first_and_names_with_any_letter():
    # All values are made up for the test.
    dates = [f"{m:02}/{d}/1999" for m in range(1, 13) for d in range(13, 29)]
    new = [P.replace_values(f"on {v}.", b"k" * 32)[0][3:-1] for v in dates]
    assert len(set(new)) == len(dates) and all(a != b for a, b in zip(new, dates))
    assert all(int(v[:2]) <= 12 < int(v[3:5]) for v in new)
    for name in ("müller", "mu\u0308ller", "李雷", "Жанна.7", "हिन्दी"):
        text, found = P.replace_values(f"to {name}@firma.de, jo@müller.de", b"k" * 32)
        assert [f["kind"] for f in found] == ["email"] * 2 and found[0]["length"] == len(name)
        assert text.endswith("@müller.de") and "@firma.de" in text
        assert not any(a == b == "ü" for a, b in zip(name, text[3:])) and text[3:3 + len(name)] != name


def test_later_parts_begin_with_the_system_message_in_force(spark):
    # An invented dialogue.
    said = {0: ("system", "old"), 1: ("ann", "a"), 2: ("bob", "b"), 3: ("system", "new"),
            4: ("ann", "c"), 6: ("ann", "d"), 8: ("system", "last"), 9: ("bob", "e")}
    turns = spark.createDataFrame([(c, t, *s) for c in (1, None) for t, s in said.items()],
                                  "conv_id long, turn long, role string, text string")
    rows = Chat.rotate_perspectives(turns, 2).collect()
    got = {(r.part, r.speaker): r.text for r in rows if r.conv_id == 1}
    assert len(rows) == 2 * len(got)
    begins = {k: t.split("<|end|>")[0].removeprefix("<|system|>\n") for k, t in got.items()}
    assert begins == {(p, s): said for p, said in enumerate(["old", "old", "new", "last"])
                      for s in ("ann", "bob")}
    assert [got[p, "bob"].count("<|system|>") for p in range(4)] == [1, 2, 1, 1]


@pytest.mark.parametrize("length", [10, 11, 15, 20, 25, 30])
def test_items_with_one_word_changed_are_found(spark, documents, length):
    words = [f"term{i}" for i in range(length)]
    benchmark = spark.createDataFrame([(1, " ".join(words) + ". It is number seven.")],
                                      "item_id long, text string")
    filler = " ".join(f"other{i}" for i in range(50))
    docs = documents(*[(k, " ".join([filler, *words[:k], "changed", *words[k + 1:],
                                     "It is number seven", filler])) for k in range(length)],
                     (length, " ".join([filler, *words[::-1], "It is number seven", filler])))
    assert [r.doc_id for r in D.drop_contaminated(docs, benchmark).collect()] == [length]


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// ", "dnl ", "REM "])
def test_licences_in_wrapped_comments(documents, mark):
    texts = {
        "BSD-2-Clause": "Copyright (c) 2020, A. Holder. All rights reserved. " + ". ".join(
            Lic.SENTENCES[i] for i in ("bsd-grant", "bsd-source")),
        "ISC": Lic.SENTENCES["isc-grant"] + ".",
        "MIT": Lic.SENTENCES["mit-grant"] + ": " + Lic.SENTENCES["mit-condition"],
        "GPL-3.0-or-later": "This is free software: " + Lic.SENTENCES["gpl-redistribute"],
        "LGPL-2.1-or-later": "This library is free software; " + Lic.SENTENCES["lgpl-terms"] + "; "
                             + Lic.SENTENCES["version-2.1-or-later"] + ".",
        "MPL-2.0": Lic.SENTENCES["mpl2-notice"] + ". If a copy of the MPL was not distributed",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright and "
                   "related or neighboring rights to this work.",
        "Unlicense": Lic.SENTENCES["unlicense-notice"] + ".",
        "LicenseRef-All-Rights-Reserved": "Copyright 2020 A. Holder, all rights reserved.",
    }
    rows = [(i, "\n".join(mark + line for line in textwrap.wrap(t, width)))
            for i, (t, width) in enumerate((t, w) for t in texts.values() for w in (30, 47, 72))]
    got = {r.doc_id: r.licenses for r in Lic.scan_licenses(documents(*rows)).collect()}
    assert got == {i: [list(texts)[i // 3]] for i in range(len(rows))}


def test_a_denied_licence_is_none(documents):
    docs = documents((1, "This part is not licensed under the MIT License."),
                     (2, "All rights reserved."))
    got = {r.doc_id: r.licenses for r in Lic.scan_licenses(docs).collect()}
    assert got == {1: [], 2: ["LicenseRef-All-Rights-Reserved"]}


def test_pages_without_labels_are_not_rejected(spark):
    # Nine in ten labelled addresses are blocked; nothing is known of the last host.
    pages = spark.range(110).selectExpr(
        "id AS page_id", "concat('http://', if(id < 90, 'a.net/x', if(id < 100, 'b.org/fr/x', "
        "'clean.io/x'))) AS url")
    judged = {(r.host, r.verdict) for r in U.judge_urls(pages).collect()}
    assert judged == {("a.net", "block"), ("b.org", "allow"), ("clean.io", "allow")}
