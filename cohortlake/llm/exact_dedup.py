"""Exact deduplication against a persistent index of text digests.

Texts are equal when they are identical after their white space is removed. The
index is a table with one row per distinct text, bucketed and sorted by digest,
so new digests are matched with it by a sort-merge anti join that never shuffles
what is already there; unknown ones are appended. All of it uses built-in functions.

Each digest is stored with the delivery that brought it. A delivery that is run again,
because its documents could not be written, finds its own digests and keeps the same
documents as before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.tables import identified, stage, stage_with_row_ids, table
from cohortlake.session import new_run_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
_INDEX_COLUMNS = "digest STRING, keep_id BIGINT, group_size BIGINT, delivery STRING"
TEXTS_PER_BUCKET = 1_000_000


# What ``exact_duplicates`` returns, in DuckDB's SQL over the table of documents.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept, text_sha256
FROM texts WINDOW best AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)
"""


def text_digest(text: Column) -> Column:
    """SHA-256, in lower-case hex, of the text in UTF-8 without white space; null is empty."""
    bare = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE,
                  F.coalesce(text, F.lit("")))
    return F.sha2(bare.cast("binary"), 256)


class DigestIndex:
    """Distinct texts seen so far, in the bucketed table ``name`` with its files at ``path``.

    ``path`` outlives the session; opening it again, with as many texts expected, finds what
    earlier runs added.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, expected_texts: int = 64_000_000):
        buckets = max(64, -(-expected_texts // TEXTS_PER_BUCKET))
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_INDEX_COLUMNS}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, groups: DataFrame) -> None:
        """Append the rows of ``groups`` whose digest the index lacks; digests must be distinct."""
        known = self.rows().select("digest")
        new = groups.join(known.hint("merge"), "digest", "left_anti").select(self.rows().columns)
        (new.write.mode("append").format("parquet").option("path", self.path)
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))


def deduplicate(rows: DataFrame, index: DigestIndex, delivery: str | None = None) -> DataFrame:
    """``rows`` with keep_id, group_size and kept, after adding their texts to ``index``.

    ``rows`` holds row_id (distinct), doc_id, digest and n_chars. Of equal new texts
    the one with the most characters stays, then the smallest doc_id (null last),
    then the smallest row_id. A text that the index held before keeps its first
    document, so no new row of it is kept. Every row is returned.

    Name the ``delivery`` to be able to run it again: what it added itself does not count as
    held before.
    """
    delivery = delivery or uuid.uuid4().hex
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("null"),
                          "doc_id", "row_id"))
    groups = rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
    groups = stage(groups.select("digest", F.col("best.doc_id").alias("keep_id"),
                                 F.col("best.row_id").alias("keep_row"), "group_size"), "digests")
    held = index.rows().filter(F.col("delivery") != delivery)
    seen = groups.join(held.select("digest", F.col("keep_id").alias("first_id"),
                                           F.lit(True).alias("seen")).hint("merge"),
                       "digest", "left")
    seen = stage(seen.select(
        "digest", F.when(F.col("seen"), F.col("first_id")).otherwise(F.col("keep_id"))
        .alias("keep_id"), F.when(F.col("seen").isNull(), F.col("keep_row")).alias("keep_row"),
        "group_size"), "decisions")
    index.add(groups.withColumn("delivery", F.lit(delivery)))
    return rows.join(seen, "digest").withColumn(
        "kept", F.coalesce(F.col("row_id") == F.col("keep_row"), F.lit(False))).drop("keep_row")


def new_index(spark: SparkSession, expected_texts: int = 0) -> DigestIndex:
    """An empty index under the session's checkpoint folder."""
    path = new_run_folder(spark, "digest-index")
    return DigestIndex(spark, path.rsplit("/", 1)[1].replace("-", "_"), path, expected_texts)


def drop_exact_copies(docs: DataFrame, index: DigestIndex | None = None, delivery: str | None = None
                      ) -> DataFrame:
    """``docs`` with one row of each distinct text, none of those ``index`` already holds.

    ``delivery`` names these documents, so that they can be run again, see ``deduplicate``.
    """
    docs, key = identified(docs, "rows")
    rows = stage_with_row_ids(docs.select(*[F.col(k).alias(f"key_{i}") for i, k in enumerate(key)], "doc_id",
                                          text_digest(F.col("text")).alias("digest"),
                                          F.length(F.coalesce("text", F.lit(""))).alias("n_chars")),
                              "row-digests")
    found = deduplicate(rows, index or new_index(docs.sparkSession, rows.count()), delivery)
    copies = found.filter(~F.col("kept")).select(
        *[F.col(f"key_{i}").alias(k) for i, k in enumerate(key)])
    return docs.join(copies.hint("merge"), key, "left_anti").drop(*key)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays of all with the same text."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", text_digest(F.col("text")).alias("digest"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"))
    rows = stage_with_row_ids(docs, "row-digests")
    found = deduplicate(rows, new_index(spark, rows.count()))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.col("digest").alias("text_sha256"))
