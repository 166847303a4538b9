"""Line quality: its arithmetic against enumeration, its accuracy on held-out texts made up here."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlake.llm import line_quality as Q
from cohortlake.llm.text_arrays import utf8

TEXTS = ["ab\ncd e!!\n", "", "\n\n", "x" * 50 + "\nÄö 12 12 12", "a b a b | c", "One line."]


def lines_of(texts):
    return Q.split_lines(*utf8(pa.array(texts)))


def test_lines_and_their_features():
    lines = lines_of(TEXTS)
    assert [bytes(lines.data[a:b]).decode() for a, b in zip(lines.starts, lines.ends)] == [
        line for t in TEXTS for line in t.split("\n")]
    features = Q.line_features(lines)
    weights = np.random.default_rng(1).normal(size=(Q.WIDTH, 3))
    assert np.allclose(features @ weights, Q._line_scores(lines, weights), atol=1e-5)
    for i, text in enumerate(t for t in TEXTS if t):  # a text's features don't depend on others
        own = Q.line_features(lines_of([text]))
        at = lines.first[TEXTS.index(text)]
        assert np.allclose(own, features[at:at + len(own)])
    repeats = Q.line_features(lines_of(["He he he\tyou", "a b a b", ""]))[:, -2:]
    assert np.allclose(repeats, [[0.5, 0.5], [0, 0.5], [0, 0]])


def test_marginals_equal_enumeration(monkeypatch):
    rng = np.random.default_rng(2)
    first = np.array([0, 1, 6, 8, 12])
    scores, start, steps = rng.normal(0, 2, 12), 0.7, rng.normal(0, 1, (2, 2))
    expected = np.zeros(12)
    for a, b in zip(first[:-1], first[1:]):
        total = 0.0
        for kinds in product((0, 1), repeat=b - a):
            e = start * kinds[0] + scores[a:b] @ kinds + sum(
                steps[y, z] for y, z in zip(kinds, kinds[1:]))
            total += np.exp(e)
            expected[a:b] += np.exp(e) * np.array(kinds)
        expected[a:b] /= total
    for stretch in (1 << 15, 3, 1):
        monkeypatch.setattr(Q, "_STRETCH", stretch)
        assert np.allclose(Q.forward_backward(scores, first, start, steps)[0], expected)


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose is good; shouted, tabular and repetitive texts are bad, some after a line of prose."""
    rng = random.Random(3)
    words = [w for n in range(2, 9) for w in ("lorem ipsum dolor sit amet consetetur sadipscing elitr".split())]
    rows = []
    for i in range(400):
        prose = lambda n: " ".join(rng.choice(words) + rng.choice("abcdefgh") for _ in range(n)) + "."
        bad = i % 4 == 0
        lines = [prose(rng.randrange(8, 30)) for _ in range(rng.randrange(1, 6))]
        if bad:
            lines = [rng.choice([prose(20).upper() + "!!", " | ".join(prose(20).split()),
                                 f"{rng.choice(words)} " * 30]) for _ in lines]
            if i % 8 == 0:
                lines.insert(0, prose(6))
        rows.append((i, "\n".join(lines), int(not bad), 0.0, "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, score double, good string")


def test_held_out_accuracy(corpus):
    model = Q.fit_line_model(corpus, corpus.filter("doc_id % 5 != 0"), max_documents=1000)
    held = Q.score_quality(corpus.filter("doc_id % 5 = 0"), model)
    assert held.columns == ["doc_id", "text", "quality", "good", "score"]
    right = held.filter((F.col("score") >= 0.3) == (F.col("quality") == 1)).count()
    assert right >= 0.95 * held.count()


def test_odd_texts(spark, corpus):
    model = Q.fit_line_model(corpus, corpus, max_documents=50, max_lines=2)
    odd = spark.createDataFrame(
        [(None, None), (1, ""), (1, ""), (2, "\n" * 100_000), (3, "word " * 600_000),
         (4, "語" * 10), (5, "\x00")], "doc_id long, text string")
    scores = [r.score for r in Q.score_quality(odd, model).collect()]
    assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] == scores[2]


def test_no_labels_and_no_documents(spark, corpus, workdir):
    none = corpus.limit(0)
    assert {r.score for r in Q.score_quality(corpus, Q.fit_line_model(corpus, none)).collect()} == {0.5}
    for name in ("documents", "labels"):
        none.write.parquet(f"{workdir}/{name}.parquet")
    got = Q.document_quality(spark, workdir)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"] and got.count() == 0
