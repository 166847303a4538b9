"""What each column of a table holds: gaps, distinct values and ranges, for a data dictionary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.session import stage


def _as_text(field: T.StructField) -> Column:
    """A text that is the same for equal values of the column, and only for those."""
    value = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = value + F.lit(0).cast(field.dataType)  # -0.0 becomes 0.0
    elif isinstance(field.dataType, T.TimestampType):
        value = F.unix_micros(value)
    return value.cast("string")


def _number(field: T.StructField) -> Column:
    if not isinstance(field.dataType, T.NumericType):
        return F.lit(None).cast("double")
    value = F.col(field.name).cast("double")
    return F.when(~F.isnan(value), value)


def profile_table(rows: DataFrame, name: str, most_values: int = 20) -> DataFrame:
    """One row per column of ``rows``, which has a ``batch_id``.

    ``text_values`` lists the values of text columns that have no more than ``most_values``,
    and ``empty_batches`` the batches that never fill the column. Distinct values are counted
    exactly: each is sent on once per task, and none are gathered in one place.
    """
    fields = rows.schema.fields
    measures = F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), F.count(f.name).alias("filled"),
        F.min(_number(f)).alias("low"), F.max(_number(f)).alias("high")) for f in fields])
    batches = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), measures.alias("m")).select(
        "batch_id", "n", F.inline("m"))
    totals = batches.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.col("n") - F.col("filled")).alias("n_null"),
        F.min("low").alias("min_number"), F.max("high").alias("max_number"),
        F.array_sort(F.collect_list(F.when(F.col("filled") == 0, F.col("batch_id")))).alias("empty_batches"))

    values = stage(rows.select(F.inline(F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in fields]))
    ).filter("value IS NOT NULL").distinct(), "column-values")
    counts = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    few = counts.filter(F.col("column_name").isin(text) & (F.col("n_distinct") <= most_values))
    listed = values.join(F.broadcast(few.select("column_name")), "column_name").groupBy("column_name").agg(
        F.array_sort(F.collect_list("value")).alias("text_values"))

    columns = rows.sparkSession.createDataFrame([(f.name, f.name in text) for f in fields],
                                                "column_name string, is_text boolean")
    none, zero = F.array().cast("array<string>"), F.lit(0).cast("bigint")
    found = columns.join(totals, "column_name", "left").join(counts, "column_name", "left").join(
        listed, "column_name", "left")
    return found.select(
        F.lit(name).alias("table_name"), "column_name", F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_null", zero).alias("n_null"), F.coalesce("n_distinct", zero).alias("n_distinct"),
        "min_number", "max_number",
        F.coalesce("text_values", F.when(F.col("is_text") & F.col("n_distinct").isNull(), none)).alias("text_values"),
        F.coalesce("empty_batches", none).alias("empty_batches"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``profile_table`` of several tables, by name."""
    return reduce(DataFrame.unionByName, [profile_table(rows, name) for name, rows in tables.items()])
