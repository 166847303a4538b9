"""How text filters overlap: what each removes in every order, kept current as files arrive.

A document's outcome under any order of the filters follows from the set of
filters it fails. So the audit keeps one counter per part of the corpus and set of
failed filters, and derives all orders from these few counters.

Four filters look at a text alone. The fifth removes copies: texts that a document
with a smaller id holds too. A copy may arrive before its original, so files are
taken in as micro-batches against a table of texts seen so far, with the smallest
id of each. When a smaller id arrives, the document that stood for the text until
then is taken out of its counter and counted again as a copy. Micro-batches write
under their own number, so one that is repeated after a failure counts once, and
running the audit again takes in new files only.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.tables import table
from cohortlake.session import new_run_folder

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
GOOD, TOXIC = 1 << 5, 1 << 6  # what is known of a document, beside the filters it fails

WHITE_SPACE = " \t-\r"
_NO_ID = (1 << 63) - 1  # documents without an id come after all others
_SEEN = ("digest binary, part string, marks int, doc_id bigint, n_first bigint, n bigint, "
         "change string")


def failed_filters(text: Column) -> Column:
    """Bits of the filters that a text fails by itself; null counts as empty.

    A: under 50 words. B: fewer than 65 % of its words are distinct. C: over 5 % of its
    characters are capitals A-Z. D: it holds one of ``#$%&*|``. Words are separated by
    ASCII white space and compared as written.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")
    n_words = F.size(words)
    fails = [n_words < 50,
             100 * F.size(F.array_distinct(words)).cast("bigint") < 65 * n_words.cast("bigint"),
             100 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint")
             > 5 * F.length(text).cast("bigint"),
             text.rlike("[#$%&*|]")]
    return reduce(Column.bitwiseOR, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)])


def _one_label(labels: DataFrame) -> DataFrame:
    """One row per document with the bits of its labels; a document labelled twice has both."""
    bit = {"quality": GOOD, "toxic": TOXIC}
    return labels.groupBy("doc_id").agg(
        reduce(Column.__add__, [F.max(F.when(F.col(c) == 1, b).otherwise(0))
                                for c, b in bit.items()]).alias("known"))


class FilterAudit:
    """The counters at ``path``, a folder on shared storage that outlives the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def take_in(self, documents: str, labels: DataFrame, batches: int = 4) -> None:
        """Count the files of the Parquet table at ``documents`` that were not taken in before.

        They are dealt to about ``batches`` micro-batches. Columns used are doc_id, text and
        source (the part); ``labels`` has doc_id, quality and toxic.
        """
        stored = self.spark.read.parquet(documents)
        files = max(1, -(-len(stored.inputFiles()) // batches))
        # A table of one file is found through its folder: a stream reads folders or patterns.
        pattern = documents if documents.endswith("/") else f"{documents[:-1]}[{documents[-1]}]"
        rows = (self.spark.readStream.schema(stored.select("doc_id", "text", "source").schema)
                .option("maxFilesPerTrigger", files).parquet(pattern)
                .select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), "doc_id",
                        F.coalesce("source", F.lit("")).alias("part"),
                        failed_filters(F.col("text")).alias("marks"))
                .join(_one_label(labels), "doc_id", "left")
                .select(F.unhex("digest").alias("digest"), "part",
                        F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"),
                        (F.col("marks") + F.coalesce("known", F.lit(0))).alias("marks")))
        stream = (rows.writeStream.foreachBatch(self._take_batch)
                  .option("checkpointLocation", f"{self.path}/checkpoint")
                  .trigger(availableNow=True).start())
        stream.awaitTermination()

    def _read(self, name: str, schema: str, before: int) -> DataFrame:
        """What micro-batches with a number below ``before`` wrote."""
        if not before:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path}/{name}/{i}" for i in range(before)]
        return self.spark.read.schema(schema).parquet(*paths)

    def _take_batch(self, rows: DataFrame, number: int) -> None:
        """Count new rows, and count documents again that turn out to be copies.

        Rows are summed per text, part and marks first, so a text that fills a third of the
        corpus is a few rows from there on.
        """
        text = Window.partitionBy("digest")
        new = (rows.groupBy("digest", "part", "marks", "doc_id").agg(F.count("*").alias("n"))
               .groupBy("digest", "part", "marks")
               .agg(F.min(F.struct("doc_id", "n")).alias("first"), F.sum("n").alias("n"))
               .select("digest", "part", "marks", "first.doc_id", F.col("first.n").alias("n_first"),
                       "n", F.lit("new").alias("change")))
        seen = self._read("texts", _SEEN, number).filter("change = 'first'").withColumn(
            "change", F.lit("seen"))
        is_new, least = F.col("change") == "new", F.col("doc_id") == F.col("least")
        found = (new.unionByName(seen)
                 .withColumn("least", F.min("doc_id").over(text))
                 .withColumn("stood", F.min(F.when(~is_new, F.col("doc_id"))).over(text))
                 .withColumn("change", F.when(is_new & least, "first").when(is_new, "copies")
                             .when((F.col("doc_id") == F.col("stood")) & ~least, "replaced"))
                 .filter("change is not null").drop("least", "stood"))
        found.write.mode("overwrite").parquet(f"{self.path}/texts/{number}")

        counted = self._read("texts", _SEEN, number + 1) if not number else (
            self.spark.read.schema(_SEEN).parquet(f"{self.path}/texts/{number}"))
        first, copies = F.col("n_first"), F.col("n") - F.col("n_first")
        moves = F.when(F.col("change") == "first", F.array(_count(0, first), _count(COPY, copies))
                       ).when(F.col("change") == "copies", F.array(_count(COPY, F.col("n")))
                              ).otherwise(F.array(_count(0, -first), _count(COPY, first)))
        (counted.select("part", F.inline(moves)).groupBy("part", "marks")
         .agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{self.path}/counters/{number}"))

    def counters(self) -> DataFrame:
        """(part, marks, n): documents per part and set of marks."""
        return (self.spark.read.schema("part string, marks int, n bigint")
                .parquet(f"{self.path}/counters/*").groupBy("part", "marks")
                .agg(F.sum("n").alias("n")).filter("n != 0"))


def _count(copy: int, n: Column) -> Column:
    return F.struct(F.col("marks").bitwiseOR(F.lit(copy)).alias("marks"), n.alias("n"))


def filter_orders(counters: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: what the step's filter removes there.

    A step's figures depend only on its filter and on which filters came before, so they
    are summed once for each such pair and then looked up for every order. ``shapley`` is
    what the filter removes over all orders; divided by their number it is its fair share.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    steps = [(order, i + 1, bit[f], sum(bit[b] for b in order[:i]))
             for order in orders for i, f in enumerate(order)]
    pairs = sorted({s[2:] for s in steps})
    step = F.explode(F.array(*[F.struct(F.lit(f).alias("own"), F.lit(b).alias("before"))
                               for f, b in pairs]))
    marks = F.col("marks")
    fails = marks.bitwiseAND(F.col("own")) != 0
    gone = marks.bitwiseAND(F.col("before")) != 0
    failed = marks.bitwiseAND(F.lit(sum(bit.values())))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0).cast("bigint")))

    sums = counters.select("part", "marks", "n", step.alias("step")).select(
        "part", "marks", "n", "step.*").groupBy("part", "own", "before").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(failed == F.col("own")).alias("unique_fails"),
        total(fails & ~gone & (marks.bitwiseAND(F.lit(GOOD)) != 0)).alias("good_lost"),
        total(fails & ~gone & (marks.bitwiseAND(F.lit(TOXIC)) != 0)).alias("toxic_lost"))
    places = counters.sparkSession.createDataFrame(
        steps, "filter_order string, step int, own int, before int")
    return sums.join(F.broadcast(places), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all ``documents``, with each source as a part."""
    audit = FilterAudit(spark, new_run_folder(spark, "filter-audit"))
    audit.take_in(f"{tables_dir.rstrip('/')}/documents.parquet", table(spark, tables_dir, "labels"))
    return filter_orders(audit.counters())
