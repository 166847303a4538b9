"""Counting the tokens that a unigram language model cuts texts into.

A unigram model cuts a word into the pieces whose log-probabilities have the
greatest sum. Texts repeat words, and words repeat beginnings, so the distinct
words of a block of texts form a trie: walking it in sorted order, the best sum
and its number of pieces are computed once for each shared beginning and read
off where a word ends.

Words are what white space separates; each begins with a mark for the space. A
character that no piece covers costs one token per UTF-8 byte. Null and empty
texts have no tokens.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlake.llm.tables import share, table
from cohortlake.llm.text_arrays import blocks

MARK = "▁"
# Added for a character without a piece, so that it is never taken where pieces fit.
UNKNOWN = -40.0


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probability of each piece of a vocabulary file, by Zipf's law from its rank."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (vocabulary.is_control, vocabulary.is_unknown, vocabulary.is_byte)
    ids = [i for i in range(vocabulary.get_piece_size()) if not any(f(i) for f in special)]
    # Single characters come last in such files but are the most frequent pieces.
    ids.sort(key=lambda i: (len(vocabulary.id_to_piece(i)) > 1, i))
    total = math.log(sum(1 / (r + 3) for r in range(len(ids))))
    return {vocabulary.id_to_piece(i): -math.log(r + 3) - total for r, i in enumerate(ids)}


def piece_endings(scores: dict[str, float]) -> dict[str, float | None]:
    """The score of each piece, and None for every other string that a piece ends with."""
    endings: dict[str, float | None] = {p[i:]: None for p in scores for i in range(1, len(p))}
    return endings | scores


def count_pieces(words: list[str], endings: dict[str, float | None]) -> np.ndarray:
    """Number of tokens of each of the sorted, distinct ``words``."""
    best, tokens = [0.0], [0]  # by length of the beginning that the last word and this one share
    out = np.zeros(len(words), np.int64)
    before = ""
    for k, word in enumerate(words):
        word = MARK + word
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, start = -math.inf, end - 1
            for at in range(end - 1, -1, -1):
                score = endings.get(word[at:end], False)
                if score is False:
                    break
                if score is not None and best[at] + score > top:
                    top, start = best[at] + score, at
            if top == -math.inf or (start < end - 1 and endings.get(word[end - 1]) is None
                                    and best[end - 1] + UNKNOWN > top):
                best.append(best[end - 1] + UNKNOWN)
                tokens.append(tokens[end - 1] + len(word[end - 1].encode("utf-8", "replace")))
            else:
                best.append(top)
                tokens.append(tokens[start] + 1)
        out[k] = tokens[-1]
        before = word
    return out


def count_tokens(docs: DataFrame, scores: dict[str, float], text: str = "text",
                 count: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in a column ``count``.

    It takes the place of any column so named.
    """
    docs = docs.drop(count)
    shared = share(docs.sparkSession, piece_endings(scores))

    def tally(batches):
        for batch in batches:
            texts = batch.column(text).to_pylist()
            sums = []
            for a, b in blocks(np.array([len(t or "") for t in texts], np.int64), 1 << 23):
                words = [(t or "").split() for t in texts[a:b]]
                bounds = np.concatenate([[0], np.cumsum([len(w) for w in words])])
                which, distinct = pd.factorize(
                    np.array([w for ws in words for w in ws], object), sort=True)
                counts = count_pieces(distinct.tolist(), shared.value)[which]
                running = np.concatenate([[0], np.cumsum(counts)])
                sums.append(np.diff(running[bounds]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(sums) if sums else [], pa.int64())],
                names=[*batch.schema.names, count])

    return docs.mapInArrow(tally, T.StructType([*docs.schema.fields,
                                                T.StructField(count, T.LongType())]))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document under a 32,000-piece unigram vocabulary."""
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(table(spark, tables_dir, "documents").select("doc_id", "text"),
                        scores).drop("text")
