"""Languages, token ids, token counts and packing, against held-out labels and the tokenizers."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from cohortlake.llm import language_id as L
from cohortlake.llm import packing as P
from cohortlake.llm import token_counts as C
from cohortlake.llm.byte_bpe import ByteBPE

ODD = ["", " ", "\n\n x", "don't we'll ''s 'tis", "a  b\t c\r\n", "<|endoftext|>", "é\U0001f600 ½³ 12a",
       "\x00a\x1cb\x85c", "x" * 3000, "'re'd 're",
       "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "|>"]


def test_held_out_languages(spark, data_root):
    rows = L.document_languages(spark, str(data_root / "sf0.01")).join(
        spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "lang"),
        "doc_id").filter("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark, documents):
    docs = documents((1, "the cat and the dog"), (2, "the house"), lang="en").union(
        documents((3, "der Hund und die Katze"), (4, "das Haus"), lang="de")).union(
        documents((5, None), (6, ""), (7, "12 %!"), (8, "the dog")))
    model = L.fit_language_model(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in L.identify_language(docs, model).collect()}
    assert got[5] == got[6] == got[7] == ("und", 0.0) and got[8][0] == "en" and got[3][0] == "de"
    kept = L.keep_identified(docs)
    assert kept.columns == docs.columns and kept.filter("doc_id in (5, 6, 7)").count() == 0
    nothing = L.fit_language_model(docs.limit(0))
    assert L.identify_language(docs, nothing).filter("lang_pred != 'und'").count() == 0


def test_without_labels_all_texts_with_letters_stay(documents):
    docs = documents((1, "the cat"), (2, "é"), (3, "12 %!"), (4, ""), (5, None))
    assert {r.doc_id for r in L.keep_identified(docs).collect()} == {1, 2}


def test_neighbours_do_not_change_a_score():
    model = L.LanguageModel(["a", "b"], np.log(np.random.default_rng(1).dirichlet(
        np.ones(L.BUCKETS), 2)))
    texts = ["abc", "", "x yz ", "12", "é"]
    _, together = L.score_texts(model, texts)
    assert np.allclose(together, [L.score_texts(model, [t])[1][0] for t in texts])


def test_ids_equal_the_tokenizers():
    path = P.tokenizer_path()
    reference = Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice("'strelvd \n\t1,é") for _ in range(rng.randrange(12)))
                   for _ in range(5000)]
    with open(path, encoding="utf-8") as f:
        ids, bounds = ByteBPE(f.read()).encode(texts)
    for i, e in enumerate(reference.encode_batch(texts, add_special_tokens=False)):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == e.ids, texts[i]


def test_token_counts_equal_a_unigram_tokenizer():
    scores = C.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    reference = Tokenizer(models.Unigram([("<unk>", -100.0), *scores.items()], 0, False))
    words = sorted({"a", "ab", "abc", "inter", "international", "internationally", "zzzz", "straße"})
    want = [len(reference.encode(C.MARK + w).ids) for w in words]
    assert C.count_pieces(words, C.piece_endings(scores)).tolist() == want
    assert C.count_pieces(["\U0001f9ff"], C.piece_endings({C.MARK: -1.0})).tolist() == [5]


def test_sequences_restore_every_document(spark, documents):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["the", "of", "Zug", "été"]) for _ in range(rng.randrange(60))))
            for i in range(60)] + [(60, None), (61, ""), (61, ""), (None, "x " * 70)]
    pieces = P.token_pieces(documents(*rows), P.tokenizer_path(), capacity=32)
    placed = P.place_pieces(pieces, 32)
    found = {}
    for r in placed.collect():
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length <= 128
        found.setdefault(r.sequence_id, []).append((r.offset, r.length, bytes(r.ids)))
    for parts in found.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= 32
    built = {r.sequence_id: bytes(r.ids) for r in P.build_sequences(placed).collect()}
    assert built == {k: b"".join(p[2] for p in v) for k, v in found.items()}
    total = sum(p[1] for v in found.values() for p in v)
    assert len(found) <= total / 32 * 1.1 + 1
    assert P.place_pieces(pieces.limit(0), 32).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_each_piece_once(seed):
    rng = random.Random(seed)
    counts = {rng.randrange(1, 65): rng.randrange(1, 40) for _ in range(rng.randrange(1, 30))}
    filled, ranks = {}, {n: [] for n in counts}
    for length, first, count, each, sequence, offset in P.plan_packing(counts, 64):
        ranks[length] += range(first, first + count)
        for k in range(count):
            at = offset + k % each * length
            filled.setdefault(sequence + k // each, []).extend(range(at, at + length))
    assert all(sorted(r) == list(range(counts[n])) for n, r in ranks.items())
    assert all(sorted(f) == list(range(len(f))) and len(f) <= 64 for f in filled.values())
