"""Gene counts of the cohort that stay current as batches are added."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators.cohort import PASS
from cohortlake.operators.store import path_exists

# 2^14 registers: distinct counts are off by about 0.7 %, whatever was merged.
SKETCH_BITS = 14
_SUMMARY = "gene string, samples binary, n_variants bigint, vaf_sum double, n_vaf bigint"


class GeneCounts:
    """A summary per gene after each batch, kept under ``root`` on shared storage.

    Distinct samples are kept as sketches, which can be merged, so adding a batch reads only
    its variants and the summary before it. A sample in several batches counts once. There is
    one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def batches(self) -> list[str]:
        """The batches counted so far, in the order in which they were added."""
        path = f"{self.root}/batches"
        if not path_exists(self.spark, path):
            return []
        rows = self.spark.read.schema("number int, batch_id string").parquet(path).collect()
        return [r.batch_id for r in sorted(rows)]

    def _after(self, number: int) -> DataFrame:
        return self.spark.read.schema(_SUMMARY).parquet(f"{self.root}/after/{number}")

    def add(self, batch_id: str, variants: DataFrame) -> None:
        """Count the passing ``variants`` of a batch; one that was added before changes nothing.

        A batch is entered in the list last, so one that failed part way is simply added again.
        """
        known = self.batches()
        if batch_id in known:
            return
        new = variants.filter((F.col("batch_id") == batch_id) & (F.col("filter") == PASS)).groupBy("gene").agg(
            F.hll_sketch_agg("sample_id", SKETCH_BITS).alias("samples"), F.count(F.lit(1)).alias("n_variants"),
            F.sum(F.col("vaf").cast("double")).alias("vaf_sum"), F.count("vaf").alias("n_vaf"))
        if known:
            new = new.unionByName(self._after(len(known) - 1)).groupBy("gene").agg(
                F.hll_union_agg("samples").alias("samples"),
                *[F.sum(c).alias(c) for c in ("n_variants", "vaf_sum", "n_vaf")])
        new.write.mode("overwrite").parquet(f"{self.root}/after/{len(known)}")
        self.spark.createDataFrame([(len(known), batch_id)], "number int, batch_id string").coalesce(
            1).write.mode("append").parquet(f"{self.root}/batches")

    def summary(self, number: int = -1) -> DataFrame:
        """(batch_id, gene, n_samples_approx, n_variants, mean_vaf) after the last or another batch."""
        known = self.batches()
        number %= len(known)
        samples: Column = F.greatest(F.hll_sketch_estimate("samples"), F.lit(1).cast("bigint"))
        return self._after(number).select(
            F.lit(known[number]).alias("batch_id"), "gene", samples.alias("n_samples_approx"), "n_variants",
            F.when(F.col("n_vaf") > 0, F.col("vaf_sum") / F.col("n_vaf")).alias("mean_vaf"))

    def history(self) -> DataFrame:
        """The summaries after every batch."""
        return reduce(DataFrame.union, [self.summary(i) for i in range(len(self.batches()))])
