"""Quality of documents from the quality of their lines: a linear-chain random field.

Each line is good or bad. What speaks for either is the make-up of its characters (how
often a character of one class follows one of another), how often its words repeat, its
length, the same of the lines before and after it, and what the neighbouring lines are. The
forward-backward algorithm turns this into each line's probability to be good; a document's
score is their mean, weighted by length.

Labels are known for whole documents only, so in training every line has its document's.
Weights of characters add up over a line, so texts are scored from one table lookup a
character, in pieces, and a model is a few kilobytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.llm.tables import share, table
from cohortlake.llm.text_arrays import BLOCK_SIZE, SPACED_WORDS, blocks, mix, utf8, word_hashes

_NEWLINE = 10
# Characters that count alike, beside a-z, A-Z, digits, white space and those beyond ASCII.
_GROUPS = [".", ",", "!", "?", ";:", "'\"`", "-_", "()[]{}<>", "/\\|", "#$%&*+=@^~"]
_CLASSES = 5 + len(_GROUPS)
_PAIRS = _CLASSES ** 2
_LENGTHS = 12  # lines of 0, 1, 2-3, 4-7, ... bytes
_REPEATS = 2  # shares of words that equal the word before, and that are new to the line
WIDTH = _PAIRS + _LENGTHS + _REPEATS
_STRETCH = 1 << 15  # lines that are worked on together


def _byte_classes() -> np.ndarray:
    kind = np.zeros(256, np.int32)  # white space and control characters
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = 1, 2, 3, 4
    for i, group in enumerate(_GROUPS):
        kind[list(group.encode())] = 5 + i
    return kind


_KIND = _byte_classes()


@dataclass
class Lines:
    """Lines of a block of texts; an empty text has one line."""
    data: np.ndarray    # bytes of all texts
    starts: np.ndarray  # where each line starts
    ends: np.ndarray    # where it ends, without its line break
    first: np.ndarray   # number of lines before each text

    @property
    def sizes(self) -> np.ndarray:
        return self.ends - self.starts


def split_lines(data: np.ndarray, bounds: np.ndarray) -> Lines:
    """``bounds`` are the texts' offsets into ``data``."""
    breaks = np.flatnonzero(data[bounds[0]:bounds[-1]] == _NEWLINE) + bounds[0]
    first = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    own = np.ones(first[-1], bool)
    own[first[:-1]] = False  # lines that start after a line break
    starts[first[:-1]], starts[own] = bounds[:-1], breaks + 1
    own = np.ones(first[-1], bool)
    own[first[1:] - 1] = False
    ends[first[1:] - 1], ends[own] = bounds[1:], breaks
    return Lines(data, starts, ends, first)


def _pieces(lines: Lines):
    """(range of lines, place of the first byte, codes of the bytes), a megabyte at a time.

    A byte's code tells its class and that of the byte before it in the line.
    """
    for a, b in blocks(lines.sizes + 1):
        for at in range(lines.starts[a], max(lines.ends[b - 1], lines.starts[a] + 1), BLOCK_SIZE):
            data = lines.data[at:min(at + BLOCK_SIZE, lines.ends[b - 1])]
            kind = _KIND[data]
            before = np.zeros_like(kind)
            before[1:] = kind[:-1]
            begins = lines.starts[a:b] - at
            before[begins[(begins > 0) & (begins < len(data))]] = 0
            yield a, b, at, np.where(data == _NEWLINE, _PAIRS, before * _CLASSES + kind)


def _line_shapes(lines: Lines) -> np.ndarray:
    """The features that follow those of the characters: length class, then repeated words.

    In a line of over a megabyte, words are compared within each megabyte.
    """
    out = np.zeros((len(lines.starts), _LENGTHS + _REPEATS), np.float32)
    counts = np.zeros((len(lines.starts), 1 + _REPEATS))
    for a, b, at, code in _pieces(lines):
        bounds = np.clip(np.append(lines.starts[a:b], lines.ends[b - 1]) - at, 0, len(code))
        words, before = word_hashes(lines.data[at:at + len(code)], bounds, SPACED_WORDS)
        line = np.repeat(np.arange(b - a), np.diff(before))
        same = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
        new = np.unique(words ^ mix(line.astype(np.uint64)), return_index=True)[1]
        for k, found in enumerate((line, line[1:][same], line[new])):
            counts[a:b, k] += np.bincount(found, minlength=b - a)
    size = np.ceil(np.log2(lines.sizes + 1)).astype(np.int64)
    out[np.arange(len(out)), np.minimum(size, _LENGTHS - 1)] = 1
    out[:, _LENGTHS:] = counts[:, 1:] / np.maximum(counts[:, :1], 1)
    return out


def line_features(lines: Lines) -> np.ndarray:
    """One row per line: the share of each pair of classes, then the line's shape."""
    out = np.zeros((len(lines.starts), _PAIRS), np.float32)
    for a, b, at, code in _pieces(lines):
        line = np.searchsorted(lines.starts[a:b], np.arange(at, at + len(code)), "right") - 1
        out[a:b] += np.bincount(line * (_PAIRS + 1) + code, minlength=(b - a) * (_PAIRS + 1)
                                ).reshape(b - a, _PAIRS + 1)[:, :_PAIRS]
    out /= np.maximum(lines.sizes, 1).astype(np.float32)[:, None]
    return np.hstack([out, _line_shapes(lines)])


def _line_scores(lines: Lines, weights: np.ndarray) -> np.ndarray:
    """``line_features(lines) @ weights``, without the features of the characters."""
    out = np.zeros((len(lines.starts), weights.shape[1]))
    of_code = np.vstack([weights[:_PAIRS], np.zeros(weights.shape[1])])
    for a, b, at, code in _pieces(lines):
        edges = np.clip(np.append(lines.starts[a:b], lines.ends[b - 1]) - at, 0, len(code))
        for k in range(weights.shape[1]):
            sums = np.concatenate([[0], np.cumsum(of_code[code, k])])
            out[a:b, k] += np.diff(sums[edges])
    return out / np.maximum(lines.sizes, 1)[:, None] + _line_shapes(lines) @ weights[_PAIRS:]


@dataclass
class LineModel:
    """Log-weights for good over bad lines; without training all of them are 0."""
    weights: np.ndarray       # of a line's features for itself, the next line and the one before
    start: float = 0.0        # for a good first line
    steps: np.ndarray = None  # steps[y, z] for a line of kind z after one of kind y


def _with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum up what each line says of itself, of the next line and of the one before."""
    total = own[:, 0].copy()
    total[1:] += own[:-1, 1]
    total[first[1:-1]] -= own[first[1:-1] - 1, 1]  # the next text's first line
    total[:-1] += own[1:, 2]
    total[first[1:-1] - 1] -= own[first[1:-1], 2]
    return total


def _running_products(m: np.ndarray, longest: int) -> np.ndarray:
    """Products of the first 1, 2, 3, ... of 2x2 matrices, each scaled to a sum of 1.

    Those further back than ``longest`` may be left out.
    """
    step = 1
    while step < min(len(m), longest):
        head, tail = m[:-step], m[step:]
        m = np.concatenate([m[:step], np.stack([
            head[:, :, 0] * tail[:, 0, :1] + head[:, :, 1] * tail[:, 1, :1],
            head[:, :, 0] * tail[:, 0, 1:] + head[:, :, 1] * tail[:, 1, 1:]], axis=2)])
        m /= m.sum(axis=(1, 2), keepdims=True)
        step *= 2
    return m


def _messages(m: np.ndarray, longest: int) -> np.ndarray:
    """What the steps up to each line say of it: row vectors, carried from stretch to stretch."""
    out, carry = np.empty(m.shape[:2]), np.array([0.5, 0.5])
    for at in range(0, len(m), _STRETCH):
        part = carry @ _running_products(m[at:at + _STRETCH], longest)
        out[at:at + len(part)] = part / part.sum(axis=1, keepdims=True)
        carry = out[at + len(part) - 1]
    return out


def forward_backward(scores: np.ndarray, first: np.ndarray, start: float, steps: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
    """(probability of each line to be good, of each pair of kinds for it and the line before).

    All texts go through together: a text's first line does not depend on the line before,
    which ends what earlier texts have to say.
    """
    m = np.repeat(steps[None], len(scores), axis=0)
    m[first[:-1]] = [0.0, start]
    m[:, :, 1] += scores[:, None]
    m = np.exp(m - m.max(axis=(1, 2), keepdims=True))
    m = np.maximum(m, 1e-30)
    longest = int(np.diff(first).max()) + 1
    ahead = _messages(m, longest)
    back = np.ones_like(ahead)
    back[:-1] = _messages(m[:0:-1].transpose(0, 2, 1), longest)[::-1]
    good = ahead * back
    before = np.concatenate([[[0.5, 0.5]], ahead[:-1]])
    pairs = before[:, :, None] * m * back[:, None, :]
    return good[:, 1] / good.sum(axis=1), pairs / pairs.sum(axis=(1, 2), keepdims=True)


def fit_lines(features: np.ndarray, first: np.ndarray, good: np.ndarray, rounds: int = 100,
              rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Fit to texts whose lines are all good or all bad, by gradient steps of adaptive size."""
    n = len(features)
    scale = features.std(axis=0) + 0.01
    features = features / scale
    label = np.repeat(good.astype(float), np.diff(first))
    opens = np.zeros(n, bool)
    opens[first[:-1]] = True
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[~opens].astype(int),) * 2, 1)
    theta = np.zeros(3 * WIDTH + 5)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, rounds + 1):
        weights = theta[:-5].reshape(WIDTH, 3)
        scores = _with_neighbours(features @ weights.astype(np.float32), first)
        p, pairs = forward_backward(scores, first, theta[-5], theta[-4:].reshape(2, 2))
        off = (label - p).astype(np.float32)
        for_next, for_last = np.zeros_like(off), np.zeros_like(off)
        for_next[:-1], for_last[1:] = np.where(opens[1:], 0, off[1:]), np.where(opens[1:], 0, off[:-1])
        slope = np.concatenate([(features.T @ np.stack([off, for_next, for_last], axis=1)).ravel(),
                                [off[opens].sum()], (seen - pairs[~opens].sum(axis=0)).ravel()]) / n
        slope -= decay * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta += rate * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return LineModel(theta[:-5].reshape(WIDTH, 3) / scale[:, None], theta[-5],
                     theta[-4:].reshape(2, 2))


def fit_line_model(docs: DataFrame, labels: DataFrame, max_documents: int = 3_000,
                   max_lines: int = 32) -> LineModel:
    """Fit on up to ``max_documents`` rows of ``labels`` (doc_id, quality), drawn by hash.

    Of a longer text, a stretch of ``max_lines`` lines is used. Labels other than 0 and 1
    are ignored. The driver receives the features of these lines, at most 100 MB.
    """
    drawn = (labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_documents))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("quality", "text")
    shared = share(docs.sparkSession, max_lines)

    def features(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, good in enumerate(batch.column("quality").to_pylist()):
                lines = split_lines(data, offsets[i:i + 2])
                a = max(0, len(lines.starts) - shared.value) * (int(offsets[i + 1]) % 97) // 97
                b = min(a + shared.value, len(lines.starts))
                own = line_features(Lines(data, lines.starts[a:b], lines.ends[a:b],
                                          np.array([0, b - a])))
                yield pa.RecordBatch.from_pydict({"good": [good], "features": [own.tobytes()]})

    found = rows.mapInArrow(features, "good long, features binary").toArrow()
    if not len(found):
        return LineModel(np.zeros((WIDTH, 3)), 0.0, np.zeros((2, 2)))
    each = [np.frombuffer(x, np.float32).reshape(-1, WIDTH)
            for x in found.column("features").to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(x) for x in each])])
    return fit_lines(np.concatenate(each), first, np.array(found.column("good").to_pylist()))


def score_lines(model: LineModel, lines: Lines) -> np.ndarray:
    """Each line's probability to be good."""
    scores = _with_neighbours(_line_scores(lines, model.weights), lines.first)
    return forward_backward(scores, lines.first, model.start, model.steps)[0]


def score_texts(model: LineModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's score: the mean of its lines' probabilities, weighted by length."""
    lines = split_lines(data, bounds)
    weight = lines.sizes + 1.0
    good = score_lines(model, lines) * weight
    return np.add.reduceat(good, lines.first[:-1]) / np.add.reduceat(weight, lines.first[:-1])


def score_quality(docs: DataFrame, model: LineModel, text: str = "text", score: str = "score"
                  ) -> DataFrame:
    """``docs`` with the column ``score`` from 0 to 1, in place of any so named.

    Whole texts are read. Null counts as empty, and an empty text as one empty line. A model
    fitted to no label gives 0.5 to all.
    """
    docs = docs.drop(score)
    shared = share(docs.sparkSession, model)

    def predict(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(text))
            out = [score_texts(shared.value, data, offsets[a:b + 1])
                   for a, b in blocks(np.diff(offsets))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(out) if out else [], pa.float64())],
                names=[*batch.schema.names, score])

    return docs.mapInArrow(predict, T.StructType(
        [*docs.schema.fields, T.StructField(score, T.DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labels.

    ``held_out`` marks the fifth whose labels the model never saw, for measuring it.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model = fit_line_model(docs, table(spark, tables_dir, "labels").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
