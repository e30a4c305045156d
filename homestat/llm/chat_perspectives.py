"""Render a dialogue once from each participant's point of view.

In each view one speaker is the assistant to be trained on; everyone else
becomes a user with a name, and system messages stay as they are. A view is a
series of rendered messages with their places in the whole text and a mask, one
row each, so a very long dialogue never has to fit into one row: concatenating
the rows of a view in order gives its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.llm.tables import read_table

SYSTEM_ROLE = "system"
UNNAMED = "unknown"
TURNS_PER_BLOCK = 1024


def escape_markers(text: Column) -> Column:
    """Put a backslash between ``<`` and ``|`` so that text cannot open or close a message; further backslashes make it reversible."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row per message of ``turns`` (conv_id, turn, role, text) and participant of its dialogue.

    Returns conv_id, perspective (the speaker rendered as assistant), turn,
    speaker, rendered, start and end (characters of the message in the whole
    rendering), and train_start and train_end (the part to learn from: the
    assistant's words and the closing marker; NULL elsewhere).

    A NULL role is the participant "unknown", NULL text is empty, a NULL turn
    comes first, and rows with a NULL conv_id form one dialogue. Messages of
    the same turn are ordered by speaker and text; repeated rows stay. A
    dialogue with only system messages has no participant and no rows.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    people = said.where(F.col("speaker") != SYSTEM_ROLE).select(F.col("conv_id").alias("conv"), F.col("speaker").alias("perspective")).distinct()
    views = said.join(people, F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv")

    own = F.col("speaker") == F.col("perspective")
    name = escape_markers(F.regexp_replace("speaker", r"\s", "_"))
    head = (F.when(own, F.lit("<|im_start|>assistant\n"))
            .when(F.col("speaker") == SYSTEM_ROLE, F.lit("<|im_start|>system\n"))
            .otherwise(F.concat(F.lit("<|im_start|>user name="), name, F.lit("\n"))))
    views = views.select("conv_id", "perspective", "turn", "speaker", "text", F.length(head).alias("head"), own.alias("own"),
                         F.concat(head, escape_markers(F.col("text")), F.lit("<|im_end|>\n")).alias("rendered"),
                         F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_PER_BLOCK).alias("block"))

    # Places are added up inside blocks of turns, then across the blocks, so that a long dialogue is spread over tasks.
    view = ["conv_id", "perspective"]
    totals = views.groupBy(*view, "block").agg(F.sum(F.length("rendered")).alias("size"))
    before = totals.select(F.col("conv_id").alias("conv"), F.col("perspective").alias("by"), F.col("block").alias("part"), (
        F.sum("size").over(Window.partitionBy(*view).orderBy("block")) - F.col("size")).alias("offset"))
    inside = Window.partitionBy(*view, "block").orderBy("turn", "speaker", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = views.withColumn("upto", F.sum(F.length("rendered")).over(inside)).join(
        before, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("perspective") == F.col("by")) & (F.col("block") == F.col("part")))
    end = F.col("offset") + F.col("upto")
    start = end - F.length("rendered")
    return placed.select(*view, "turn", "speaker", "rendered", start.alias("start"), end.alias("end"),
                         F.when(F.col("own"), start + F.col("head")).alias("train_start"),
                         F.when(F.col("own"), end - 1).alias("train_end"))


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return rotate_perspectives(read_table(spark, root, "conversations"))
