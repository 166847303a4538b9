"""The curated store: ``samples`` and ``variants`` Parquet tables with insert-if-absent loads.

Plain Parquet has no keys or MERGE, so loading is an anti join against the
stored keys followed by an append. Nothing stored is ever updated or deleted:
the first write of a key wins, and re-running a load inserts nothing. The
store has a single-writer contract; a load that stopped part way is completed
by running it again.

Layout: ``<root>/samples`` (unpartitioned, since a blank batch id is a valid key
value) and ``<root>/variants`` (partitioned by ``batch_id``, so a load reads the
stored keys of its own batches only).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.operators.joins import broadcast_if_small
from cohortlake.operators.vcf import CSQ_FIELDS, consequence_entries
from cohortlake.schemas import (
    MANIFEST_FIELDS, SAMPLE_COLUMNS, SAMPLE_KEY, SAMPLES, VARIANT_COLUMNS, VARIANT_KEY,
    VARIANT_VALUE_COLUMNS, VARIANTS,
)
from cohortlake.session import stage

# Hashes of repeated keys that are joined by broadcast, each a single number.
MAX_HASHES = 4_000_000


def conform_to_schema(rows: DataFrame, schema: T.StructType, ingested_at: datetime) -> DataFrame:
    """Rows projected onto a table layout: missing columns NULL, extras dropped, load time stamped.

    String key columns of the samples layout are never NULL ('' is a value).
    """
    have = set(rows.columns)
    cols = []
    for f in schema.fields:
        if f.name == "ingested_at":
            c = F.lit(ingested_at).cast(T.TimestampType())
        elif f.name in have:
            c = F.col(f.name).cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if f.name in SAMPLE_KEY and schema is SAMPLES:
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(f.name))
    return rows.select(*cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class CuratedStore:
    """The two curated tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.samples_path = f"{self.root}/samples"
        self.variants_path = f"{self.root}/variants"

    # -- reads -------------------------------------------------------------
    def samples(self) -> DataFrame:
        if not path_exists(self.spark, self.samples_path):
            return self.spark.createDataFrame([], SAMPLES)
        return self.spark.read.schema(SAMPLES).parquet(self.samples_path).select(*SAMPLE_COLUMNS)

    def variants(self) -> DataFrame:
        if not path_exists(self.spark, self.variants_path):
            return self.spark.createDataFrame([], VARIANTS)
        return read_partitioned_variants(self.spark, self.variants_path)

    def register_views(self, samples: str = "samples", variants: str = "variants") -> None:
        """Expose both tables to ``spark.sql`` under their names."""
        self.samples().createOrReplaceTempView(samples)
        self.variants().createOrReplaceTempView(variants)

    # -- writes ------------------------------------------------------------
    def append_samples(self, rows: DataFrame) -> None:
        (rows.select(*SAMPLE_COLUMNS).hint("rebalance")
         .write.mode("append").parquet(self.samples_path))

    def append_variants(self, rows: DataFrame) -> None:
        (rows.select(*VARIANT_COLUMNS).hint("rebalance", "batch_id")
         .write.mode("append").partitionBy("batch_id").parquet(self.variants_path))

    def append_report(self, table: str, counts: DataFrame, run_time: datetime) -> None:
        """Keep a load's counts of rows offered and inserted beside the tables."""
        (counts.withColumn("loaded_at", F.lit(run_time).cast("timestamp"))
         .write.mode("append").parquet(f"{self.root}/reports/{table}"))

    def reports(self, table: str) -> DataFrame:
        """Counts of all loads into ``table`` (samples or variants)."""
        return self.spark.read.parquet(f"{self.root}/reports/{table}")

    def seed(self, samples: DataFrame | None = None, variants: DataFrame | None = None
             ) -> "CuratedStore":
        """Start an empty store from existing curated tables, rows kept exactly as stored."""
        if path_exists(self.spark, self.samples_path) or path_exists(self.spark, self.variants_path):
            raise ValueError(f"store at {self.root} already holds tables")
        if samples is not None:
            self.append_samples(samples.select(*[F.col(f.name).cast(f.dataType)
                                                 for f in SAMPLES.fields]))
        if variants is not None:
            self.append_variants(variants.select(*[F.col(f.name).cast(f.dataType)
                                                   for f in VARIANTS.fields]))
        return self


# --- load planning ---------------------------------------------------------------

def first_offer_per_sample(offered: DataFrame) -> DataFrame:
    """Cleaned manifest rows, one per sample key: the one from the first directory by name."""
    rest = [c for c in MANIFEST_FIELDS if c not in SAMPLE_KEY]
    first = (offered.groupBy(*SAMPLE_KEY)
             .agg(F.min(F.struct("landing_dir", *rest)).alias("r")))
    return first.select(*SAMPLE_KEY, "r.landing_dir", *[F.col("r." + c).alias(c) for c in rest])


def new_samples(existing: DataFrame, offered: DataFrame) -> DataFrame:
    """Offered sample rows whose key is not stored, with the offering landing_dir."""
    return first_offer_per_sample(offered).join(
        existing.select(*SAMPLE_KEY), SAMPLE_KEY, "left_anti")


def first_offer_per_variant(decoded: DataFrame) -> DataFrame:
    """Decoded rows, one per variant key: smallest file name, then smallest line number.

    Aggregated before and after the shuffle: a key repeated on many lines sends one
    row per task. ``n_lines`` counts the rows carrying the key.
    """
    rest = [c for c in VARIANT_VALUE_COLUMNS if c not in VARIANT_KEY]
    agg = (decoded.groupBy(*VARIANT_KEY)
           .agg(F.count(F.lit(1)).alias("n_lines"),
                F.min(F.struct("file_name", "line_no", *rest)).alias("r")))
    return agg.select(*VARIANT_KEY, "n_lines", "r.file_name", "r.line_no",
                      *[F.col("r." + c).alias(c) for c in rest])


def stored_variant_keys(existing: DataFrame, batches: list[str] | None) -> DataFrame:
    """Stored keys of the given batches only; the batch filter prunes partitions."""
    if batches is not None:
        existing = existing.filter(F.col("batch_id").isin(batches))
    return existing.select(*VARIANT_KEY)


def new_variants(existing: DataFrame, decoded: DataFrame, batches: list[str] | None) -> DataFrame:
    """First-offered decoded rows whose six-column key is not stored.

    Most keys come once. Those that may not, by a hash of the key, are found first, so that
    only their rows are joined and grouped; the others are taken as they are.
    """
    stored = stored_variant_keys(existing, batches)
    key = F.xxhash64(*VARIANT_KEY).alias("key_hash")
    repeated = broadcast_if_small(stage(
        decoded.select(key).union(stored.select(key)).groupBy("key_hash").count().filter("count > 1")
        .select("key_hash"), "repeated-keys"), MAX_HASHES)
    hashed = decoded.withColumn("key_hash", key)
    once = hashed.join(repeated, "key_hash", "left_anti").withColumn("n_lines", F.lit(1).cast("bigint"))
    others = first_offer_per_variant(hashed.join(repeated, "key_hash", "left_semi").join(
        stored, VARIANT_KEY, "left_anti"))
    return once.select(*others.columns).union(others)


def load_samples(store: CuratedStore, offered: DataFrame, run_time: datetime) -> DataFrame:
    """Append new sample keys; returns per landing_dir the rows offered and inserted.

    Inserted rows are counted from the table afterwards by their load time,
    which is unique to the run, so the anti join runs once.
    """
    new = new_samples(store.samples(), offered)
    store.append_samples(conform_to_schema(new, SAMPLES, run_time))
    inserted = (store.samples().filter(F.col("ingested_at") == F.lit(run_time))
                .select(*SAMPLE_KEY)
                .join(first_offer_per_sample(offered).select(*SAMPLE_KEY, "landing_dir"),
                      SAMPLE_KEY)
                .groupBy("landing_dir").agg(F.count(F.lit(1)).alias("samples_inserted")))
    offered_n = offered.groupBy("landing_dir").agg(F.count(F.lit(1)).alias("sample_rows"))
    counts = stage(offered_n.join(inserted, "landing_dir", "left").select(
        "landing_dir", "sample_rows",
        F.coalesce("samples_inserted", F.lit(0).cast("bigint")).alias("samples_inserted")),
        "load-counts")
    store.append_report("samples", counts, run_time)
    return counts


def load_variants(store: CuratedStore, decoded: DataFrame, batches: list[str],
                  run_time: datetime) -> DataFrame:
    """Append new variant keys of ``batches``; returns rows offered and inserted per batch_id."""
    new = new_variants(store.variants(), decoded, batches)
    store.append_variants(conform_to_schema(new, VARIANTS, run_time))
    inserted = (store.variants().filter(F.col("batch_id").isin(batches)
                                        & (F.col("ingested_at") == F.lit(run_time)))
                .groupBy("batch_id").agg(F.count(F.lit(1)).alias("variants_inserted")))
    offered = decoded.groupBy("batch_id").agg(F.count(F.lit(1)).alias("variants_offered"))
    counts = stage(offered.join(inserted, "batch_id", "left").select(
        "batch_id", "variants_offered",
        F.coalesce("variants_inserted", F.lit(0).cast("bigint")).alias("variants_inserted")),
        "load-counts")
    store.append_report("variants", counts, run_time)
    return counts


def variant_consequences(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """Every annotated consequence of every variant after a load of ``offered`` into ``stored``.

    Variants that touch several genes or transcripts have an entry for each. Stored variants
    keep the one entry their columns hold; new ones have all entries of the line that is loaded.
    """
    kept = (offered.join(stored.select(*VARIANT_KEY), VARIANT_KEY, "left_anti").groupBy(*VARIANT_KEY)
            .agg(F.min(F.struct("file_name", "line_no", "filter", "vaf", "csq")).alias("r"))
            .select(*VARIANT_KEY, "r.filter", "r.vaf", "r.csq"))
    columns = [*VARIANT_KEY, "entry_no", *CSQ_FIELDS, "filter", "vaf"]
    first = stored.filter(F.coalesce(*CSQ_FIELDS).isNotNull()).withColumn("entry_no", F.lit(1))
    return first.select(*columns).unionByName(consequence_entries(kept).select(*columns))


def merge_batch_layouts(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Stored and freshly decoded variants in one 26-column layout, tagged by origin.

    Columns bind by name; a layout lacking a column carries NULL there. No row
    is deduplicated, dropped or changed.
    """
    cols = [f for f in VARIANTS.fields if f.name != "ingested_at"]

    def shape(df: DataFrame, origin: str) -> DataFrame:
        have = set(df.columns)
        return df.select(*[(F.col(f.name) if f.name in have else F.lit(None))
                           .cast(f.dataType).alias(f.name) for f in cols],
                         F.lit(origin).alias("origin"))
    return shape(stored, "store").unionByName(shape(decoded, "landing"))


def write_partitioned_variants(variants: DataFrame, path: str) -> DataFrame:
    """Write variants partitioned by batch_id, then chrom; return the rows read back.

    A partition value of '' is stored as the default partition and reads back as
    NULL; both columns are key columns and never NULL, so NULL is turned back
    into ''. The explicit schema keeps values such as '1' as strings.
    """
    spark = variants.sparkSession
    (variants.select(*VARIANT_COLUMNS).hint("rebalance", "batch_id", "chrom")
     .write.mode("errorifexists").partitionBy("batch_id", "chrom").parquet(path))
    return read_partitioned_variants(spark, path)


def read_partitioned_variants(spark: SparkSession, path: str) -> DataFrame:
    back = spark.read.schema(VARIANTS).parquet(path)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in ("batch_id", "chrom")
                         else F.col(c) for c in VARIANT_COLUMNS])
