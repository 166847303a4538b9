"""Rendering a dialogue once from the perspective of each participant.

A dialogue among several speakers yields as many training examples: in each, one
participant's turns are the assistant's, all others are users with their names,
and a mask says which characters the model should learn to write. System messages
are context for everyone and nobody's perspective. Texts and names that contain the
marks of a turn's beginning or end get a blank in them, so that nobody speaks for others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.tables import table
from cohortlake.operators.running import running

UNNAMED = "unknown"


def _system_messages_in_force(rows: DataFrame) -> DataFrame:
    """For parts that begin without a system message, the last one before: conv_id, part, said."""
    system = F.col("said.speaker") == "system"
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(
        F.max(F.when(system, F.col("said"))).alias("system"),
        F.min(F.struct("said.turn", "said.speaker"))["speaker"].alias("first"))
    return parts.select("conv_id", "part", "first", F.last("system", True).over(before).alias(
        "said")).filter(F.col("said").isNotNull() & ~F.col("first").eqNullSafe("system")).select(
        "conv_id", "part", "said")


def rotate_perspectives(turns: DataFrame, turns_per_example: int = 512) -> DataFrame:
    """One row per dialogue, part and participant: conv_id, part, speaker, text, learn.

    ``turns`` has conv_id, turn, role (who speaks) and text. Turns go in order of
    their numbers (null first), equal numbers in order of role and text; a row that
    repeats another counts once. ``part`` numbers the stretches of
    ``turns_per_example`` turns into which long dialogues fall, so that no
    dialogue has to fit a task whole. Turns are counted, whatever their numbers are. A part that does not begin with a system message
    gets the last one before it as its beginning. ``learn`` lists the assistant's stretches of
    ``text``, as start and end in characters, each with its closing mark.

    A turn without a role is that of a user named "unknown" and has no perspective
    of its own; a null text is an empty message. A dialogue in which only the system
    speaks, or only speakers without a role, has no participant and yields no row.
    Every participant gets every part; where they are silent, ``learn`` is empty.
    """
    def plain(c):
        return F.replace(c, F.lit("<|"), F.lit("< |"))

    rows = turns.select("conv_id", F.struct(
        "turn", plain(F.col("role")).alias("speaker"), plain(F.coalesce("text", F.lit(""))).alias("text")
    ).alias("said"), F.lit(1).alias("one")).distinct()
    rows = running(rows, ["conv_id"], "said", {"place": ("sum", "one")}).select(
        "conv_id", F.floor((F.col("place") - 1) / turns_per_example).alias("part"), "said")
    parts = rows.union(_system_messages_in_force(rows)).groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("said")).alias("said"))
    participants = rows.select(F.col("conv_id").alias("of"), "said.speaker").filter(
        "speaker != 'system'").distinct()
    views = parts.join(participants, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")

    def head(said):
        name = F.coalesce(said["speaker"], F.lit(UNNAMED))
        return (F.when(name == "system", F.lit("<|system|>\n"))
                .when(said["speaker"] == F.col("speaker"), F.lit("<|assistant|>\n"))
                .otherwise(F.concat(F.lit("<|user "), name, F.lit("|>\n"))))

    messages = F.transform("said", lambda s: F.struct(
        head(s).alias("head"), F.concat(s["text"], F.lit("<|end|>\n")).alias("body"),
        F.coalesce(s["speaker"] == F.col("speaker"), F.lit(False)).alias("own")))
    empty = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("learn"))

    def advance(state, m):
        start = state["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["own"], F.concat(state["learn"], span))
                        .otherwise(state["learn"]).alias("learn"))

    return (views.withColumn("messages", messages)
            .select("conv_id", "part", "speaker",
                    F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])),
                                 "").alias("text"),
                    F.aggregate("messages", empty, advance, lambda s: s["learn"]).alias("learn")))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered for each of its participants."""
    return rotate_perspectives(table(spark, tables_dir, "conversations"))
