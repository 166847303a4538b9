"""Finding benchmark items in training documents with a BM25 index of the items.

Every document is read in overlapping passages, each long enough to hold any item
whole. A passage is a query against an inverted index of the items, whose
postings are cut into blocks that know their greatest weight. Scores are shares
of what an item scores on its own text, so one threshold serves all items.
Passages that cannot reach it in any block are dropped with array operations; the
rest go through block-max WAND, which returns every item at or above it. An item
counts as found when the passage also repeats its question and its answer.

Words are runs of letters and digits, compared in lower case; in scripts that write no
spaces, each character counts as a word. Null and empty texts
hold no items, and an item without words is never found.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.llm.tables import free_name, share, table
from cohortlake.llm.text_arrays import PLAIN_WORDS, blocks, shingle_hashes, utf8, word_hashes

ITEMS_PER_INDEX = 2_000
# Characters of scripts without spaces, and punctuation beyond ASCII.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
FOREIGN_MARKS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF00}-\x{FF0F}\x{FF1A}-\x{FF20}]"
BLOCK = 4
K1, B = 1.2, 0.75


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, number of words before each text)."""
    column = pc.utf8_lower(column.cast(pa.large_string()))
    if pc.any(pc.match_substring_regex(column, f"{UNSPACED}|{FOREIGN_MARKS}")).as_py():
        column = pc.replace_substring_regex(column, FOREIGN_MARKS, " ")
        column = pc.replace_substring_regex(column, f"({UNSPACED})", r" \1 ")
    data, offsets = utf8(column)
    return word_hashes(data[offsets[0]:offsets[-1]], offsets - offsets[0], PLAIN_WORDS)


def fewest_edits(words: np.ndarray, passage: np.ndarray) -> int:
    """Words to change, add or drop until some stretch of ``passage`` equals ``words``."""
    place = np.arange(len(passage) + 1)
    edits = np.zeros(len(place), np.int64)
    for i, word in enumerate(words, 1):
        ends = np.minimum(edits[1:] + 1, edits[:-1] + (passage != word))
        edits = np.minimum.accumulate(np.concatenate([[i], ends]) - place) + place
    return int(edits.min())


@dataclass
class ItemIndex:
    """Postings of up to ITEMS_PER_INDEX items; weights are shares of the item's own score."""

    items: list[int]
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray  # sorted word hashes; a term is a place in it
    postings: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    block_max: np.ndarray | None = None  # terms x blocks of items
    longest: int = 1

    @classmethod
    def build(cls, rows: list) -> ItemIndex:
        """From rows (item_id, question, answer) that have at least one word."""
        parts = [[w[a:b] for a, b in zip(f[:-1], f[1:])] for w, f in (
            hashed_words(pa.array([r[i] for r in rows], pa.string())) for i in (1, 2))]
        full = [i for i, (q, a) in enumerate(zip(*parts)) if len(q) + len(a)]
        questions, answers = ([p[i] for i in full] for p in parts)
        words = [np.concatenate(x) for x in zip(questions, answers)]
        lengths = np.array([len(w) for w in words])
        index = cls([rows[i][0] for i in full], questions, answers,
                    np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64))
        terms = [np.unique(np.searchsorted(index.vocabulary, w), return_counts=True)
                 for w in words]
        df = np.bincount(np.concatenate([t for t, _ in terms]) if terms else [],
                         minlength=len(index.vocabulary))
        idf = np.log1p((len(words) - df + 0.5) / (df + 0.5))
        index.block_max = np.zeros((len(df), len(words) // BLOCK + 1), np.float32)
        found: dict[int, list] = {}
        for i, (t, tf) in enumerate(terms):
            weight = idf[t] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[i] / lengths.mean()))
            weight /= weight.sum()
            index.block_max[t, i // BLOCK] = np.maximum(index.block_max[t, i // BLOCK], weight)
            for term, w in zip(t.tolist(), weight.tolist()):
                found.setdefault(term, []).append((i, w))
        index.postings = {t: tuple(map(np.array, zip(*p))) for t, p in found.items()}
        index.longest = int(lengths.max(initial=1))
        return index

    def search(self, terms: np.ndarray, threshold: float) -> list[int]:
        """Block-max WAND: places of all items that score ``threshold`` or more on ``terms``."""
        lists = [(*self.postings[t], self.block_max[t]) for t in terms.tolist()]
        most = [w.max() for _, w, _ in lists]
        at = [0] * len(lists)
        out = []
        while True:
            alive = sorted((lists[k][0][at[k]], k) for k in range(len(lists))
                           if at[k] < len(lists[k][0]))
            bound, pivot = 0.0, None
            for item, k in alive:
                bound += most[k]
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                return out
            ahead = [k for item, k in alive if item <= pivot]
            if sum(lists[k][2][pivot // BLOCK] for k in ahead) < threshold - 1e-6:
                later = [item for item, _ in alive if item > pivot]
                target = min([(pivot // BLOCK + 1) * BLOCK, *later[:1]])
            else:
                target = pivot + 1
                score = 0.0
                for k in ahead:
                    items, weights, _ = lists[k]
                    at[k] = p = at[k] + int(np.searchsorted(items[at[k]:], pivot))
                    if p < len(items) and items[p] == pivot:
                        score += weights[p]
                if score >= threshold - 1e-9:
                    out.append(int(pivot))
            for k in ahead:
                at[k] += int(np.searchsorted(lists[k][0][at[k]:], target))

    def repeats(self, item: int, passage: np.ndarray, min_question: float, min_answer: float
                ) -> bool:
        """Whether the passage has the item's question and its answer's words.

        It has the question if it repeats ``min_question`` of its runs of 5 words, or if some
        stretch becomes the question by changing, adding or dropping no more words than that
        share leaves, as one changed word breaks 5 runs.
        """
        question, answer = self.questions[item], self.answers[item]
        if len(question):
            width = min(5, len(question))
            own, seen = (np.unique(shingle_hashes(w, np.array([0, len(w)]), width)[0])
                         for w in (question, passage))
            if (np.isin(own, seen).sum() < min_question * len(own)
                    and len(question) - fewest_edits(question, passage)
                    < min_question * len(question)):
                return False
        own = np.unique(answer)
        return np.isin(own, passage).sum() >= min_answer * len(own)


def passages_in_reach(index: ItemIndex, words: np.ndarray, first: np.ndarray, threshold: float
                      ) -> list[tuple[int, int, int, np.ndarray]]:
    """(text, first word, end, terms) of the passages that some block of items can satisfy.

    Passages are twice the longest item and begin every such length.
    """
    step = index.longest
    counts = np.diff(first)
    passages = np.maximum(-(-counts // step) - 1, 1)
    before = np.concatenate([[0], np.cumsum(passages)])
    place = np.minimum(np.searchsorted(index.vocabulary, words), len(index.vocabulary) - 1)
    known = np.flatnonzero(index.vocabulary[place] == words)
    if not len(known):
        return []
    text = np.searchsorted(first, known, side="right") - 1
    own = (known - first[text]) // step
    keys = []
    for passage in (own, own - 1):  # a word lies in the passage begun last and in the one before
        ok = (passage >= 0) & (passage < passages[text])
        keys.append((before[text] + passage)[ok] * len(index.vocabulary) + place[known][ok])
    keys = np.sort(np.concatenate(keys))
    passage, term = np.divmod(keys[np.diff(keys, prepend=-1) > 0], len(index.vocabulary))
    starts = np.flatnonzero(np.diff(passage, prepend=-1))
    bounds = np.zeros(len(starts))
    for block in index.block_max.T:
        np.maximum(bounds, np.add.reduceat(block[term], starts), out=bounds)
    ends = np.append(starts[1:], len(term))
    out = []
    for k in np.flatnonzero(bounds >= threshold - 1e-5).tolist():
        t = int(np.searchsorted(before, passage[starts[k]], side="right") - 1)
        a = int(first[t] + (passage[starts[k]] - before[t]) * step)
        out.append((t, a, min(a + 2 * step, int(first[t + 1])), term[starts[k]:ends[k]]))
    return out


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", found: str = "items",
               threshold: float = 0.7, min_question: float = 0.8, min_answer: float = 0.5
               ) -> DataFrame:
    """``docs`` with a column ``found``: the ids of all items that a text contains, in order.

    ``items`` has item_id, question and answer. It is indexed in parts of about
    ITEMS_PER_INDEX items, each small enough to broadcast, and every document is read
    once and held against each part in turn. ``found`` takes the place of any column so named.
    """
    items = items.select("item_id", "question", "answer").filter("item_id IS NOT NULL").distinct()
    parts = items.count() // ITEMS_PER_INDEX + 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    docs = docs.drop(found).withColumn(found, F.array().cast("array<long>"))
    indexes = []
    for k in range(parts):
        index = ItemIndex.build(items.filter(part == k).orderBy("item_id").collect())
        if index.items:
            indexes.append(share(docs.sparkSession, index))
    return _find_in_indexes(docs, indexes, text, found, (threshold, min_question, min_answer)
                            ) if indexes else docs


def _find_in_indexes(docs: DataFrame, indexes: list, text: str, found: str,
                     limits: tuple[float, float, float]) -> DataFrame:
    def search(batches):
        for batch in batches:
            column, hits = batch.column(text), batch.column(found).to_pylist()
            for a, b in blocks(np.diff(utf8(column)[1])):
                words, first = hashed_words(column.slice(a, b - a))
                for index in (shared.value for shared in indexes):
                    for t, lo, hi, terms in passages_in_reach(index, words, first, limits[0]):
                        for item in index.search(terms, limits[0]):
                            if index.repeats(item, words[lo:hi], *limits[1:]):
                                hits[a + t] = sorted({*hits[a + t], index.items[item]})
            at = batch.schema.get_field_index(found)
            yield batch.set_column(at, batch.schema.field(at).name,
                                   pa.array(hits, pa.list_(pa.int64())))

    return docs.mapInArrow(search, T.StructType(docs.schema.fields))


def split_answers(benchmark: DataFrame) -> DataFrame:
    """item_id, question, answer: the answer is the last sentence of ``text``, if it has several."""
    pattern = r"(?s)^(.*(?:[.!?](?=\s)|[\u3002\uFF01\uFF1F]))\s*(\S.*)$"
    answer = F.regexp_extract("text", pattern, 2)
    return benchmark.select("item_id", F.when(answer == "", F.col("text")).otherwise(
        F.regexp_extract("text", pattern, 1)).alias("question"), answer.alias("answer"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no item of ``benchmark`` (item_id, text)."""
    found = free_name(docs, "items")
    return find_items(docs, split_answers(benchmark), found=found).filter(
        F.size(found) == 0).drop(found)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the benchmark items it contains."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_items(docs, split_answers(table(spark, tables_dir, "benchmark")))
    return found.select("doc_id", (F.size("items") > 0).alias("contaminated"),
                        F.col("items").alias("item_ids"))
