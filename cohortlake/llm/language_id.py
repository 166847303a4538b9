"""Language identification: naive Bayes over hashed character n-grams.

Letters are lower-cased and everything else counts as a space, so digits and
markup say nothing about the language. A model is a matrix of log-probabilities,
one row per language and one column per hash bucket, broadcast to the tasks;
a block of texts is scored as a sparse matrix of n-gram buckets times it.

Texts that are null or have no letter get the language ``und`` and score 0. So
does every text when the model was fitted on no labelled row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.llm.tables import free_name, share, table
from cohortlake.llm.text_arrays import blocks

UNDETERMINED = "und"
BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
_SPACE = 32
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For each code point: its lower-case letter, or a space if it is no letter."""
    if not _letters:
        out = np.full(0x110000, _SPACE, np.uint32)
        for cp in range(0x110000):
            c = chr(cp)
            if c.isalpha():
                low = c.lower()
                out[cp] = ord(low) if len(low) == 1 else cp
        _letters.append(out)
    return _letters[0]


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every n-gram of every text, number of n-grams before each text).

    Runs of non-letters count as one space. Spaces between the texts keep the
    n-grams of one from reaching into another.
    """
    pad = max(ORDERS)
    joined = " " * pad + "".join((t or "") + " " * pad for t in texts)
    code = _letter_table()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    begins = np.cumsum([pad - 1, *(len(t or "") + pad for t in texts)])  # the space before each
    keep = code != _SPACE
    keep[1:] |= keep[:-1]
    for k in range(pad):
        keep[begins - k] = True
    place = np.cumsum(keep) - 1
    code = code[keep].astype(np.uint64)
    bounds = place[begins] * len(ORDERS)
    grams = []
    h = np.zeros(len(code), np.uint64)
    for n in ORDERS:  # h covers the n code points that end at each place
        h = h * np.uint64(0x100000001B3) + code
        mixed = (h + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        grams.append((mixed >> np.uint64(48)).astype(np.int64))
        h = np.concatenate([h[:1] * np.uint64(0), h[:-1]])
    return np.stack(grams, axis=1).reshape(-1)[:bounds[-1]], bounds


@dataclass
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # languages x BUCKETS


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang",
                       max_documents: int = 20_000) -> LanguageModel:
    """Fit on a random sample of about ``max_documents`` rows with a text and a language.

    N-grams are counted in the tasks; the driver receives one number per language
    and bucket that occurs.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).filter(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    total = rows.select("lang").count()
    if total > max_documents:
        rows = rows.sample(fraction=max_documents / total, seed=11)

    shared = share(labelled.sparkSession, BUCKETS)

    def count(batches):
        buckets = shared.value
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            for a, b in blocks(np.array([len(t) for t in texts])):
                grams, bounds = ngram_buckets(texts[a:b])
                for i, lang in enumerate(langs[a:b]):
                    own = np.bincount(grams[bounds[i]:bounds[i + 1]], minlength=buckets)
                    sums[lang] = sums.get(lang, 0) + own
        for lang, n in sums.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "bucket": at,
                                              "n": n[at]})

    counts = (rows.mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    matrix = np.full((len(languages), BUCKETS), 0.5)
    for i, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        matrix[i, own["bucket"].to_numpy()] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=1, keepdims=True)))


def score_texts(model: LanguageModel, texts: list[str], evidence: int = 300
                ) -> tuple[list[str], np.ndarray]:
    """(language, score) of each text; the score is the language's posterior probability.

    N-grams of one text depend on each other, so their mean counts as that of at
    most ``evidence`` independent ones; scores then tell clear texts from mixed ones.
    """
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    grams, bounds = ngram_buckets(texts)
    sums = np.stack([np.add.reduceat(row[grams], bounds[:-1])
                     for row in model.log_probabilities], axis=1)
    n = np.diff(bounds)[:, None]
    scaled = sums / n * np.minimum(n / len(ORDERS), evidence)
    p = np.exp(scaled - scaled.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    best = p.argmax(axis=1)
    letters = n[:, 0] > len(ORDERS) * max(ORDERS)  # more than the spaces around it
    langs = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
    return langs, np.where(letters, p[np.arange(len(p)), best], 0.0)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                      language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the columns ``language`` and ``score``, in place of any so named.

    Whole texts are read.
    """
    docs = docs.drop(language, score)
    shared = share(docs.sparkSession, model)

    def predict(batches):
        for batch in batches:
            texts = batch.column(text).to_pylist()
            langs, scores = [], []
            for a, b in blocks(np.array([len(t or "") for t in texts], dtype=np.int64)):
                names, p = score_texts(shared.value, texts[a:b])
                langs += names
                scores.append(p)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()),
                 pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=[*batch.schema.names, language, score])

    schema = T.StructType([*docs.schema.fields, T.StructField(language, T.StringType()),
                           T.StructField(score, T.DoubleType())])
    return docs.mapInArrow(predict, schema)


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that its own labels teach.

    Texts without letters, and texts that no language explains better than all
    others together, go. If no row has both a text and a label, nothing can be told apart
    and all texts with letters stay.
    """
    lang, score = free_name(docs, "lang_pred"), free_name(docs, "lang_score")
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model, language=lang, score=score)
    return found.filter((F.col(lang) != UNDETERMINED) & (F.col(score) >= min_score)).drop(
        lang, score)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labels.

    ``held_out`` marks the third whose labels the model never saw, for measuring it.
    """
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_language_model(docs.filter(~F.coalesce(held_out, F.lit(False))))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_language(rows, model).select("doc_id", "held_out", "lang_pred", "score")
