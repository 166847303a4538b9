"""Judging web addresses by rules and, where none fits, by the template of their path.

Per host, paths form a tree of templates: segments that vary (numbers, dates, long
identifiers, and names of which a place has many) become wildcards, and sibling
branches whose rates of blocked labels differ by no more than chance are merged. A
template is rejected when its share of blocked labels, smoothed towards the share
over all labelled addresses, reaches a threshold. A template without a labelled
address is never rejected. All of it uses built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.tables import stage, table

# Host and beginning of the path, and whether addresses there may be used.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

LEVELS_AT_ONCE = 6  # levels of the tree that are worked out before the templates are stored
MANY = 20  # a place with more names than this is variable
SMOOTHING = 5.0
DEVIATIONS = 2.0  # standard deviations by which a branch may differ from its siblings by chance
WILDCARD = "*"


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(rest, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct<rule, verdict>, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for h, p, _ in ordered]
    choice = [F.when(fit, F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
              for fit, (h, p, v) in zip(fits, ordered)]
    return F.coalesce(*choice)


def _segments(path: Column) -> Column:
    """Path segments with plain variable ones already generalised."""
    variable = r"^[\d._-]+(\.\w+)?$|^(?=.*\d)[\w-]{16,}$|^[0-9a-fA-F-]{8,}$"
    parts = F.split(F.regexp_replace(path, "^/|/$", ""), "/")
    return F.transform(parts, lambda s: F.when(s.rlike(variable), F.lit(WILDCARD)).otherwise(s))


def path_templates(urls: DataFrame) -> DataFrame:
    """Templates of the paths per host: host, segments, template, labelled, blocked.

    ``urls`` has host, segments and label (1 blocked, 0 allowed, null unknown). The
    tree is built on one row per host and distinct path shape. From the root down,
    a place with more than MANY names turns them into a wildcard.
    """
    shapes = urls.groupBy("host", "segments").agg(F.count("label").alias("labelled"),
                                                  F.coalesce(F.sum("label"), F.lit(0)).alias("blocked"))
    shapes = shapes.withColumn("template", F.lit(""))
    deepest = urls.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(deepest):
        if level and level % LEVELS_AT_ONCE == 0:
            shapes = stage(shapes, "path-templates")
        name = F.get("segments", F.lit(level))
        shapes = shapes.withColumn("name", name)
        places = shapes.groupBy("host", "template", "name").agg(F.lit(1).alias("one")).groupBy(
            "host", "template").agg(F.count("name").alias("names"))
        wide = places.filter(F.col("names") > MANY).select("host", "template",
                                                          F.lit(True).alias("wide"))
        shapes = shapes.join(wide, ["host", "template"], "left").withColumn(
            "template", F.when(F.col("name").isNull(), F.col("template")).otherwise(
                F.concat("template", F.lit("/"), F.when(F.col("wide"), F.lit(WILDCARD))
                         .otherwise(F.col("name"))))).drop("wide", "name")
    return stage(shapes, "path-templates")


def judge_templates(shapes: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(host, template, purity, rejected) of every template of ``path_templates``.

    Siblings share a beginning and differ in the last segment; a place has few of
    them, as more become a wildcard. Those whose rate of blocked labels is within
    DEVIATIONS of that of all siblings share their labels, the others keep to their own.
    The purity of a template without labels says only how common blocked addresses are
    elsewhere, so it rejects nothing.
    """
    total = shapes.agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b")).first()
    prior = (total["b"] or 0) / total["n"] if total["n"] else 0.0
    own = shapes.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"),
                                                 F.sum("blocked").alias("blocked"))
    siblings = Window.partitionBy("host", "branch")
    alike = Window.partitionBy("host", "branch", "alike")
    rate = F.try_divide("blocked", "labelled")
    common = F.try_divide(F.sum("blocked").over(siblings), F.sum("labelled").over(siblings))
    chance = F.sqrt(F.try_divide(F.col("common") * (1 - F.col("common")), F.col("labelled")))
    own = (own.withColumn("branch", F.regexp_replace("template", "/[^/]*$", ""))
           .withColumn("common", common)
           .withColumn("alike", F.abs(rate - F.col("common")) <= DEVIATIONS * chance))
    n, b = (F.when(F.col("alike"), F.sum(c).over(alike)).otherwise(F.col(c))
            for c in ("labelled", "blocked"))
    purity = (b + SMOOTHING * prior) / (n + SMOOTHING)
    return own.select("host", "template", purity.alias("purity"),
                      ((F.col("labelled") > 0) & (purity >= threshold)).alias("rejected"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None,
               label: Column | None = None, threshold: float = 0.8) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity of every page's ``url``.

    ``label`` (1 blocked, 0 allowed, null unknown) teaches the templates; by default
    the verdicts of the rules do, which say little about hosts that no rule names, so
    give labels that cover those too. A url without ``://`` has an empty host and path.
    """
    rules = RULES if rules is None else rules
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"),
                        path_of(F.col("url")).alias("path"),
                        *([label.cast("int").alias("label")] if label is not None else []))
    rows = rows.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)
                           if rules else F.lit(None).cast("struct<rule:string,verdict:string>"))
    if label is None:
        rows = rows.withColumn("label", (F.col("fit.verdict") == "block").cast("int"))
    rows = rows.withColumn("segments", _segments(F.col("path")))
    shapes = path_templates(rows)
    judged = judge_templates(shapes, threshold)
    templates = shapes.select("host", "segments", "template").join(judged, ["host", "template"])
    found = rows.join(templates, ["host", "segments"], "left")
    method = F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))
    return found.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                        F.coalesce("fit.verdict", method).alias("verdict"), "template", "purity")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    return judge_urls(table(spark, tables_dir, "pages"))
