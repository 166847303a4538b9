"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps with
all their columns; the last returns the pieces of the packed sequences. ``run``
writes what a stage returns as Parquet and hands the next one the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.llm.decontamination import drop_contaminated
from cohortlake.llm.exact_dedup import drop_exact_copies
from cohortlake.llm.language_id import keep_identified
from cohortlake.llm.ngram_join import drop_near_copies
from cohortlake.llm.packing import pack_documents
from cohortlake.llm.tables import stage, table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token pieces, each with its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_copies),
    ("near-copy removal", drop_similar),
    ("benchmark decontamination", decontaminate),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all ``documents`` that pass every stage."""
    docs = table(spark, tables_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
