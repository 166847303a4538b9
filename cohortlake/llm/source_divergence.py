"""How far the word use of each source lies from the other sources of its language.

Terms are runs of ASCII letters and of characters beyond ASCII, with A-Z lower-cased.
Each task indexes its documents in memory, block by block: when a block holds
``max_postings`` pairs of source and term, it leaves as one run a source, sorted by term. Spark
deals the runs to shards by a hash of the term and merges them there into frequencies.

Sources are compared by smoothed shares p and q of every term, in units of 1e-9, as the
sum of (p - q)^2 / q. Most terms are missing from most sources, where a share depends
on the source alone. So each pair of sources starts from the value it would have if both
had no term at all, and is corrected for the terms that one has and for those both have.
All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.tables import share, stage, table
from cohortlake.llm.text_arrays import blocks

# For each byte of a text in UTF-8, the byte it counts as; those between terms are spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_PIECE = 1 << 20
PAIRS_AT_ONCE = 1 << 20


def _term_lists(text: bytes):
    """The terms of a text in lists, one for each megabyte or so."""
    text, at = text.translate(_FOLD), 0
    while len(text) - at > _PIECE:
        cut = text.find(b" ", at + _PIECE)
        if cut < 0:
            break
        yield text[at:cut].split()
        at = cut
    yield text[at:].split()


def index_blocks(docs: DataFrame, max_postings: int = 500_000) -> DataFrame:
    """(lang, source, term, n, docs): runs of a source's term counts, each sorted by term.

    ``docs`` has text, lang and source, none of them null. A term's counts in a source
    are the sums over all runs; ``docs`` counts the documents that hold it.
    """
    limit = share(docs.sparkSession, max_postings)

    def run(index):
        columns = ([], [], [], [], [])
        for (lang, source), (counts, seen) in index.items():
            terms = sorted(counts)
            for column, values in zip(columns, ([lang] * len(terms), [source] * len(terms), terms,
                                                map(counts.get, terms), map(seen.get, terms))):
                column.extend(values)
        lang, source, term, n, held = columns
        run = pa.RecordBatch.from_pydict({
            "lang": pa.array(lang, pa.string()), "source": pa.array(source, pa.string()),
            "term": pa.array(term, pa.binary()).cast(pa.string()),
            "n": pa.array(n, pa.int64()), "docs": pa.array(held, pa.int64())})
        for at in range(0, len(run), 50_000):
            yield run.slice(at, 50_000)

    def count(batches):
        index, size = {}, 0
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(),
                                          batch.column("source").to_pylist(),
                                          batch.column("text").cast(pa.large_binary())):
                counts, seen = index.setdefault((lang, source), (Counter(), Counter()))
                before, own = len(counts), set()
                for terms in _term_lists(text.as_py()):
                    counts.update(terms)
                    own.update(terms)
                seen.update(own)
                size += len(counts) - before
                if size >= limit.value:
                    yield from run(index)
                    index, size = {}, 0
        yield from run(index)

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n long, docs long")


def term_frequencies(runs: DataFrame, min_docs: int = 3) -> DataFrame:
    """(lang, source, term, n, lang_n) of terms in at least ``min_docs`` documents of a language.

    All runs of a term meet in one shard, where they are merged in order of the term.
    """
    term = Window.partitionBy("lang", "term")
    return (runs.repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumn("lang_n", F.sum("n").over(term))
            .withColumn("lang_docs", F.sum("docs").over(term))
            .filter(F.col("lang_docs") >= min_docs).select("lang", "source", "term", "n", "lang_n"))


def _share(n: str, total: str) -> Column:
    """1 + floor(1e9 * (n + 1) / (total + terms)), exact for any counts."""
    return F.expr(f"1 + (1000000000BD * ({n} + 1)) div ({total} + terms)")


def _gap(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)"""
    return F.call_function("div", (p - q) * (p - q), q)


def _common_terms(found: DataFrame) -> DataFrame:
    """(a, b, v): the correction of each pair of sources for the terms that both have.

    ``found`` has a row per term with the sources that have it, their shares and what their
    shares would be without it. Pairs are formed in blocks and summed at once.
    """
    def gap(p, q):
        return (p - q) ** 2 // q

    def correct(batches):
        for batch in batches:
            each = batch.column("found")
            sizes = np.asarray(each.value_lengths(), np.int64)
            values = each.flatten()
            own, p, bare = (np.asarray(values.field(c)) for c in ("id", "p", "bare"))
            ids, own = np.unique(own, return_inverse=True)
            size = np.repeat(sizes, sizes)
            first = np.repeat(np.cumsum(sizes) - sizes, sizes)
            for i, j in blocks(size, PAIRS_AT_ONCE):
                n = size[i:j]
                a = np.repeat(np.arange(i, j), n)
                b = np.arange(len(a)) + np.repeat(first[i:j] - np.cumsum(n) + n, n)
                a, b = a[a != b], b[a != b]
                v = (gap(p[a], p[b]) - gap(p[a], bare[b]) - gap(bare[a], p[b])
                     + gap(bare[a], bare[b]))
                pair = own[a] * len(ids) + own[b]
                order = np.argsort(pair, kind="stable")
                pair = pair[order]
                starts = np.flatnonzero(np.diff(pair, prepend=-1))
                if len(starts):
                    yield pa.RecordBatch.from_pydict({
                        "a": ids[pair[starts] // len(ids)], "b": ids[pair[starts] % len(ids)],
                        "v": np.add.reduceat(v[order], starts)})

    return found.mapInArrow(correct, "a long, b long, v long")


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source within its language.

    Part ``pair`` compares it with each other source of the language, farthest first. Part
    ``term`` gives the ``top_terms`` terms it uses more than the language as a whole.
    Null text, lang and source count as empty. Ties are ordered by the item's UTF-8 bytes.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stage(term_frequencies(index_blocks(docs), min_docs), "term-frequencies")
    langs = counts.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(langs, "lang", "left")
              .join(totals, ["lang", "source"], "left")
              .fillna(0, ["terms", "lang_total", "total"])
              .withColumn("bare", F.when(F.col("terms") > 0, _share("0", "total")).otherwise(1))
              .withColumn("id", F.monotonically_increasing_id()))
    groups = stage(groups, "sources")

    found = counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))
    q = _share("lang_n", "lang_total")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (found.withColumn("q", q).filter("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _gap(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_terms))

    other = groups.select("lang", F.col("id").alias("b"), F.col("bare").alias("q"))
    bare, p, q = F.col("bare"), F.col("p"), F.col("q")
    neither = groups.withColumnRenamed("id", "a").join(other, "lang").filter("a != b").select(
        "a", "b", (F.col("terms") * _gap(bare, q)).alias("v"))
    one = (found.groupBy("lang", F.col("id").alias("a"), "bare", "p").agg(F.count("*").alias("m"))
           .join(other, "lang").filter("a != b")
           .select(F.inline(F.array(
               F.struct("a", "b", (F.col("m") * (_gap(p, q) - _gap(bare, q))).alias("v")),
               F.struct(F.col("b").alias("a"), F.col("a").alias("b"),
                        (F.col("m") * (_gap(q, p) - _gap(q, bare))).alias("v"))))))
    both = _common_terms(found.groupBy("lang", "term").agg(
        F.collect_list(F.struct("id", "p", "bare")).alias("found")).filter(
        F.size("found") > 1).select("found"))
    values = neither.union(one).union(both).groupBy("a", "b").agg(
        F.sum(F.col("v").cast("decimal(38,0)")).cast("bigint").alias("value"))
    names = groups.select("id", "lang", "source")
    pairs = (values.join(names.withColumnRenamed("id", "a"), "a")
             .join(names.select(F.col("id").alias("b"), F.col("source").alias("item")), "b")
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(best)))
    return pairs.union(terms)


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence of every source of ``documents``."""
    return source_divergence(table(spark, tables_dir, "documents"))
