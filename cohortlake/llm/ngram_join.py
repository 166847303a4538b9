"""Jaccard self-join of documents on word shingles, and the groups its links form.

Two documents link when their sets of shingles have a Jaccard similarity of at
least the threshold. The join is done on groups of similar documents:

1. Equal sets are represented by one of them. Sets whose min-hash values agree in
   four places, in one of the bands, share a bucket. There are as many bands as it
   takes for linked sets to share two buckets or more: the chance that they don't is
   at most two in a million at the threshold and far less above it.
2. A shingle found in one set only is no part of any overlap. Sets left with too few
   others to reach the threshold are done.
3. Within each bucket, sets are compared with the one that has the largest share of
   common shingles, so a bucket of n sets costs n comparisons. Sets linked so far
   form groups.
4. A matrix of groups and shingles holds each group's union. A set that shares a
   bucket with another group is held against that union first; only groups that
   pass are opened, and the set is compared with their members.

Links are decided on the exact sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.llm.components import connected_components
from cohortlake.llm.tables import Scratch, identified, share, stage, stage_with_row_ids, table
from cohortlake.llm.text_arrays import (
    SPACED_WORDS, blocks, mix, run_hashes, shingle_hashes, utf8, word_hashes,
)

ROWS_PER_BAND = 4
MISSED = 2e-6


def bands_for(percent: int) -> int:
    """Bands that let no more than MISSED of the pairs at the threshold share fewer than two."""
    p, bands = (percent / 100) ** ROWS_PER_BAND, 2
    while (1 - p) ** bands + bands * p * (1 - p) ** (bands - 1) > MISSED:
        bands += 1
    return bands


def band_factors(bands: int, seed: int = 3) -> np.ndarray:
    """Odd numbers; multiplying by each gives another random order of hashes."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, 1 << 63, bands * ROWS_PER_BAND, dtype=np.uint64) * np.uint64(2) \
        + np.uint64(1)


def text_shingles(column: pa.Array, width: int):
    """Blocks (first row, hashes of all shingles, number of shingles before each text)."""
    data, offsets = utf8(column)
    for a, b in blocks(np.diff(offsets)):
        words, first = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a],
                                   SPACED_WORDS)
        yield a, *shingle_hashes(words, first, width)


def shingle_bands(texts: DataFrame, key: list[str], width: int, bands_wanted: int) -> DataFrame:
    """For rows of ``key`` and text: key, n_shingles, digest of the set, and its bands."""

    shared = share(texts.sparkSession, band_factors(bands_wanted))

    def sketch(batches):
        factors = shared.value
        n_bands = len(factors) // ROWS_PER_BAND
        for batch in batches:
            for a, hashes, bounds in text_shingles(batch.column("text"), width):
                rows = len(bounds) - 1
                distinct = [np.unique(hashes[x:y]) for x, y in zip(bounds[:-1], bounds[1:])]
                digests = [np.array([len(d), d.sum(), mix(d).sum()], np.uint64).tobytes()
                           for d in distinct]
                full = np.flatnonzero(np.diff(bounds))
                least = np.zeros((rows, len(factors)), np.uint64)
                if len(full):
                    for k, factor in enumerate(factors):
                        least[full, k] = np.minimum.reduceat(hashes * factor, bounds[:-1][full])
                ends = np.arange(rows * n_bands + 1) * ROWS_PER_BAND
                bands = run_hashes(least.reshape(-1), ends[:-1], ends[1:]).reshape(rows, n_bands)
                bands = mix(bands + np.arange(n_bands, dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    *[batch.column(k).slice(a, rows) for k in key],
                    pa.array([len(d) for d in distinct], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(list(bands), pa.list_(pa.int64())),
                ], names=[*key, "n_shingles", "digest", "bands"])

    rows = texts.select(*key, "text")
    return rows.mapInArrow(sketch, T.StructType([*rows.schema.fields[:-1], *T.StructType.fromDDL(
        "n_shingles long, digest binary, bands array<long>").fields]))


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """For rows (row_id, text): row_id and the sorted hashes of its distinct shingles."""

    def sets(batches):
        for batch in batches:
            for a, hashes, bounds in text_shingles(batch.column("text"), width):
                distinct = [np.unique(hashes[x:y]).view(np.int64)
                            for x, y in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_id").slice(a, len(distinct)),
                     pa.array(distinct, pa.list_(pa.int64()))], names=["row_id", "shingles"])

    return texts.select("row_id", "text").mapInArrow(sets, "row_id long, shingles array<long>")


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough."""
    both = (pairs.join(sets.select(F.col("row_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("row_id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.filter(_reaches(shared, F.size("x"), F.size("y"), percent)).select("a", "b")


def _reaches(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes a and b that share so many elements have the similarity."""
    return 100 * shared >= percent * (a + b - shared)


def similar_groups(texts: DataFrame, key: list[str], width: int = 5, percent: int = 80
                   ) -> DataFrame:
    """Groups of documents that links join: key, row_id, n_shingles, group.

    ``texts`` has a ``text`` and the columns ``key``, which identify a row. A set
    holds the distinct runs of ``width`` words, in which A-Z count as lower case;
    fewer words make one run. Two texts link when the shared shingles are at least
    ``percent`` of all shingles of both. ``group`` is the least row_id, a number
    given to each row here, that links lead to; texts without words, or null, link
    to nothing.
    """
    texts = texts.select(*key, "text")
    every = stage_with_row_ids(shingle_bands(texts, key, width, bands_for(percent)), "shingle-bands")
    with Scratch(texts.sparkSession) as scratch:
        first = scratch.stage(every.filter("n_shingles > 0").groupBy("digest").agg(
            F.min("row_id").alias("rep")))
        candidates, sets = _candidates(every, first, texts, key, width, percent, scratch)
        best = F.max(F.struct((F.col("common") / F.col("n")).alias("share"), "row_id"))
        central = candidates.groupBy("band").agg(best.alias("best")).select(
            "band", F.col("best.row_id").alias("b"))
        pairs = candidates.join(central, "band").select(F.col("row_id").alias("a"), "b").filter(
            "a != b").distinct()
        links = scratch.stage(linked(pairs, sets, percent))
        grouped = connected_components(links, scratch)
        more = scratch.stage(_open_groups(candidates, grouped, sets, percent, scratch))
        links = links.union(linked(more, sets, percent))
        groups = connected_components(links, scratch).withColumnRenamed("node", "rep")
        return stage(every.drop("bands").join(first, "digest", "left").join(groups, "rep", "left")
                     .select(*key, "row_id", "n_shingles",
                             F.coalesce("component", "rep", "row_id").alias("group")), "groups")


def _candidates(every: DataFrame, first: DataFrame, texts: DataFrame, key: list[str], width: int,
                percent: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """(row_id, band, n, common) of sets that may link, and the shingles of those sets."""
    bands = scratch.stage(every.join(first.select(F.col("rep").alias("row_id")), "row_id", "left_semi")
                          .select("row_id", F.explode("bands").alias("band")))
    full = bands.groupBy("band").agg(F.count("*").alias("sets")).filter("sets > 1").select("band")
    bands = scratch.stage(bands.join(full, "band", "left_semi"))
    several = bands.groupBy("row_id").agg(F.count("*").alias("bands")).filter("bands > 1")
    wanted = every.join(several, "row_id", "left_semi").select("row_id", *key)
    sets = scratch.stage(shingle_sets(texts.join(wanted.hint("merge"), key), width))

    shingles = sets.select("row_id", F.explode("shingles").alias("shingle"))
    repeated = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    common = shingles.join(repeated, "shingle", "left_semi").groupBy("row_id").agg(
        F.count("*").alias("common"))
    sizes = sets.select("row_id", F.size("shingles").alias("n")).join(common, "row_id").filter(
        F.col("common") * 100 >= F.col("n") * percent)
    return scratch.stage(bands.join(sizes, "row_id")), sets


def _open_groups(candidates: DataFrame, grouped: DataFrame, sets: DataFrame, percent: int,
                 scratch: Scratch) -> DataFrame:
    """Pairs (a, b) still to compare: sets and members of other groups that may link to them.

    Of two groups that share a bucket, the sets of the smaller are tried on the larger.
    """
    sizes = grouped.groupBy("component").agg(F.count("*").alias("members"))
    groups = grouped.join(sizes, "component").withColumnRenamed("node", "row_id")
    rows = candidates.join(groups, "row_id", "left").select(
        "band", "row_id", "n", "common", F.coalesce("component", "row_id").alias("grp"),
        F.coalesce("members", F.lit(1)).alias("members"))
    mixed = rows.groupBy("band").agg(F.min("grp").alias("x"), F.max("grp").alias("y")).filter(
        "x != y").select("band")
    rows = scratch.stage(rows.join(mixed, "band", "left_semi"))
    # Of each group in a bucket: its sizes and the most shingles that any member has in common.
    present = rows.groupBy("band", F.col("grp").alias("other")).agg(
        F.max("members").alias("other_members"), F.min("n").alias("least_n"),
        F.max("common").alias("most_common"))
    shared = F.least("common", "most_common")
    tries = scratch.stage(rows.join(present, "band").filter(
        (F.struct("other_members", "other") > F.struct("members", "grp"))
        & _reaches(shared, F.col("n"), F.greatest(F.col("least_n"), shared), percent))
        .select("row_id", "other", "n", "other_members").distinct())
    single = tries.filter("other_members = 1").select(F.col("row_id").alias("a"),
                                                      F.col("other").alias("b"))
    tries = tries.filter("other_members > 1").drop("other_members")

    members = rows.select(F.col("grp").alias("other"), F.col("row_id").alias("b"), F.col("n").alias(
        "member_n")).distinct().join(tries.select("other").distinct(), "other", "left_semi")
    members = scratch.stage(members)
    union = members.join(sets.withColumnRenamed("row_id", "b"), "b").select(
        "other", F.explode("shingles").alias("shingle")).distinct()
    overlap = (tries.join(sets, "row_id").select("row_id", "other", F.explode("shingles").alias("shingle"))
               .join(union, ["other", "shingle"]).groupBy("row_id", "other")
               .agg(F.count("*").alias("overlap")))
    shared = F.least("overlap", "member_n")
    opened = tries.join(overlap, ["row_id", "other"]).join(members, "other").filter(
        _reaches(shared, F.col("n"), F.col("member_n"), percent))
    return single.union(opened.select(F.col("row_id").alias("a"), "b"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that of the smallest doc_id."""
    docs, key = identified(docs, "rows")
    groups = similar_groups(docs, key, width, percent)
    several = groups.filter(F.col("row_id") != F.col("group")).select("group").distinct()
    groups = groups.join(several, "group", "left_semi").join(
        docs.select(*key, F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", *key).alias("place")), key)
    first = groups.groupBy("group").agg(F.min("place").alias("first"))
    copies = groups.join(first, "group").filter("place != first").select(*key)
    return docs.join(copies.hint("merge"), key, "left_anti").drop(*key)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents joined by links of 0.85 or more on runs of four words.

    ``component_id`` is the smallest doc_id of the group.
    """
    docs, key = identified(table(spark, tables_dir, "documents"), "rows")
    groups = similar_groups(docs, key, 4, 85).join(docs.select(*key, "doc_id"), key)
    least = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return groups.join(least, "group").select("doc_id", "n_shingles", "component_id")
