"""Chat formatting from every speaker's side.

A conversation between several parties gives one training text for each of
them: that speaker's messages become the assistant's, all others come from
users named after their speakers, and the mask marks the assistant's words.
Only column expressions are used, so Spark plans and compiles all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Message text in which the turn markers are ordinary characters."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text", shared_speakers: tuple[str, ...] = ("system",),
                        part_turns: int = 256) -> DataFrame:
    """(conversation, perspective, part, messages, text, mask) for every speaker of every conversation.

    ``text`` holds a conversation's messages by turn (ties by speaker, then
    text), and ``mask`` the (start, length) of each stretch of characters to
    train on: the assistant's words and the end marker after them. Messages of
    ``shared_speakers`` stay system messages and get no perspective of their
    own. A conversation's turn numbers are cut into parts of ``part_turns``, so
    that the longest one is many texts and not one huge row; a speaker gets a
    text for each part, with an empty mask where they are silent. Each part after
    the first begins with the last shared message before it, so that the
    instructions in force are always there; ``messages`` counts it too.

    A row that repeats another one in all four columns is the same message and
    counts once. A null text is an empty message, a null speaker is called
    'unknown', and a null turn comes last, in a part of its own (null). Rows
    with a null conversation form one conversation. An empty table gives no
    rows, and extra columns are ignored.
    """
    speaker = F.coalesce(F.regexp_replace(F.col(speaker_col).cast("string"), r"\s+", " "), F.lit("unknown"))
    said = turns.select(
        F.col(conversation_col).alias("conversation"), F.floor(F.col(turn_col) / part_turns).cast("long").alias("part"),
        F.col(turn_col).alias("turn"), _plain(speaker).alias("speaker"),
        _plain(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("content")).distinct()
    shared = F.col("speaker").isin(*shared_speakers)
    speakers = (said.where(~shared).groupBy("conversation", "speaker").agg(F.lit(1).alias("_"))
                .select(F.col("conversation").alias("_of"), F.col("speaker").alias("perspective")))
    message = F.struct("turn", "speaker", "content", shared.alias("shared"))
    # The shared message in force at the start of each part, from one small row a part.
    before = Window.partitionBy("conversation").orderBy(F.col("part").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    in_turn = F.struct(F.col("turn").isNull(), "turn", "speaker", "content")
    in_force = (said.groupBy("conversation", "part").agg(F.max_by(F.when(shared, message), F.when(shared, in_turn)).alias("_last"))
                .select(F.col("conversation").alias("_conversation"), F.col("part").alias("_part"),
                        F.last("_last", ignorenulls=True).over(before).alias("_in_force")).where("_in_force IS NOT NULL"))
    parts = said.groupBy("conversation", "part").agg(F.array_sort(F.collect_list(message)).alias("said"))
    parts = (parts.join(in_force, parts["conversation"].eqNullSafe(in_force["_conversation"])
                        & parts["part"].eqNullSafe(in_force["_part"]), "left")
             .select("conversation", "part", F.when(F.col("_in_force").isNull(), F.col("said")).otherwise(
                 F.concat(F.array("_in_force"), "said")).alias("said")))
    rotated = parts.join(speakers, parts["conversation"].eqNullSafe(speakers["_of"]))

    def render(m: Column) -> Column:
        own = ~m["shared"] & (m["speaker"] == F.col("perspective"))
        head = F.when(m["shared"], F.lit("system")).when(own, F.lit("assistant")).otherwise(
            F.concat(F.lit("user name="), m["speaker"]))
        head = F.concat(F.lit(START), head, F.lit("\n"))
        body = F.concat(m["content"], F.lit(END))
        return F.struct(own.alias("own"), F.length(head).cast("long").alias("head"), F.length(body).cast("long").alias("body"),
                        F.concat(head, body, F.lit("\n")).alias("text"))

    size = lambda m: m["head"] + m["body"] + 1
    before = lambda i: F.aggregate(F.slice("rendered", F.lit(1), i), F.lit(0).cast("long"), lambda n, m: n + size(m))
    spans = F.transform("rendered", lambda m, i: F.when(m["own"], F.struct(
        (before(i) + m["head"]).alias("start"), m["body"].alias("length"))))
    return (rotated.withColumn("rendered", F.transform("said", render))
            .select(F.col("conversation").alias(conversation_col), "perspective", "part",
                    F.size("said").alias("messages"),
                    F.array_join(F.transform("rendered", lambda m: m["text"]), "").alias("text"),
                    F.filter(spans, lambda s: s.isNotNull()).alias("mask")))
