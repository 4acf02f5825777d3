"""Conversations as training dialogues, one for every participant.

For each participant the dialogue is rendered with that speaker as the assistant
and all others as named users.  Only the assistant's words are to be learned.

Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TURNS = 64  # messages in one part of a dialogue
SLICE_BITS = 10  # of a turn number, for messages that are numbered together
SYSTEM = "system"
UNKNOWN = "unknown"


def _render(speaker: Column, messages: Column) -> Column:
    """The dialogue as text, and where in it the speaker's own words lie."""

    def add(so_far: Column, m: Column) -> Column:
        own = m["role"] == speaker
        name = F.when(m["role"] == SYSTEM, SYSTEM).when(own, "assistant").otherwise(F.concat(F.lit("user name="), m["role"]))
        head = F.concat(F.lit("<|im_start|>"), name, F.lit("\n"))
        start = so_far["length"] + F.char_length(head)
        end = start + F.char_length(m["text"]) + len("<|im_end|>")
        mask = F.when(own, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(
            F.array().cast("array<struct<start:int,end:int>>")
        )
        return F.struct(
            (end + 1).alias("length"),
            F.concat(so_far["pieces"], F.array(F.concat(head, m["text"], F.lit("<|im_end|>\n")))).alias("pieces"),
            F.concat(so_far["mask"], mask).alias("mask"),
        )

    start = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<string>").alias("pieces"),
        F.array().cast("array<struct<start:int,end:int>>").alias("mask"),
    )
    done = lambda a: F.struct(F.array_join(a["pieces"], "").alias("dialogue"), a["mask"].alias("learned"))
    return F.aggregate(messages, start, add, done)


def _in_parts(messages: DataFrame, turns: int) -> DataFrame:
    """Adds ``place``, the message's position in its conversation ``of``, and ``part``, that divided by ``turns``.

    Messages are numbered within slices of turn numbers, and the slices' sizes summed
    up, so that no task sorts the texts of a whole long conversation.
    """
    # messages without a turn are the first slice
    slice_of = F.coalesce(F.shiftright(F.col("turn").cast("long"), SLICE_BITS), F.lit(-(1 << 62)))
    messages = messages.withColumn("slice", slice_of)
    sizes = messages.groupBy("of", "slice").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("of", "slice", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("of", "slice").orderBy("turn", "role", "text")) - 1
    placed = messages.withColumn("place", place).join(sizes, ["of", "slice"]).withColumn("place", F.col("before") + F.col("place"))
    return placed.withColumn("part", F.floor(F.col("place") / turns)).drop("slice", "before")


def _openings(messages: DataFrame) -> DataFrame:
    """The system messages that open each conversation, once for every later part of it."""
    said = F.when(F.col("role") != SYSTEM, F.col("place"))
    spans = messages.groupBy("of").agg(F.min(said).alias("first_said"), F.max("part").alias("last")).where("last > 0")
    opening = messages.where((F.col("role") == SYSTEM) & (F.col("part") == 0)).join(spans, "of").where("place < first_said")
    return opening.withColumn("part", F.explode(F.sequence(F.lit(1).cast("long"), "last"))).select(messages.columns)


def rotate(conversations: DataFrame, turns: int = TURNS) -> DataFrame:
    """Dialogues from ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns a row for each conversation, part and participant who speaks in it:
    ``conv_id``, ``part``, ``speaker``, ``dialogue``, ``learned`` (spans of characters,
    end exclusive, that the loss covers: the speaker's words and the end mark),
    ``n_messages`` and ``n_learned``.

    A conversation of more than ``turns`` messages is rendered in numbered parts, so
    that no task holds a very long one.  Each part starts with the system messages that
    open the conversation (those of its first part), which ``n_messages`` counts too;
    later ones stay where they are.  Where nobody but the system speaks, ``speaker`` is
    null and nothing is learned.

    Messages repeated with the same turn, role and text are rendered once.  Equal
    turns are ordered by role and text, null turns come first.  A null role is
    ``unknown``, a null text empty.  A message without ``conv_id`` is a dialogue of its own.  Marks inside texts are broken up, so that
    a text can't end its own message.  Other columns are ignored.
    """
    messages = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(UNKNOWN)).alias("role"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
    ).distinct()
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    messages = messages.select(F.struct("conv_id", alone.alias("alone")).alias("of"), "turn", "role", "text")
    messages = _in_parts(messages, turns)
    messages = messages.unionByName(_openings(messages))
    parts = messages.groupBy("of", "part").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("messages"),
        F.array_sort(F.collect_set(F.when(F.col("role") != SYSTEM, F.col("role")))).alias("speakers"),
    )
    return (
        parts.withColumn("speaker", F.explode_outer("speakers"))
        .withColumn("rendered", _render(F.coalesce("speaker", F.lit("")), F.col("messages")))
        .select(
            "of.conv_id",
            "part",
            "speaker",
            "rendered.*",
            F.size("messages").alias("n_messages"),
            F.size("rendered.learned").alias("n_learned"),
        )
    )
