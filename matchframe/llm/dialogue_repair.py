"""Cheapest repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation has a system message or none, and then users and assistants in
turn.  What a repair costs depends only on each row's role and fault, so a
conversation is reduced to a word of such marks.  Words that end alike share the nodes
of a word graph from the end on.  Each node holds, for every state of the grammar, the
cheapest way to go on, and is computed once for all conversations that end like this.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from matchframe.llm.text import WORD
from matchframe.session import cut_lineage

RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs
START, SYSTEM, USER, ASSISTANT = range(4)  # the grammar's states: what came last
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
TURN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # who speaks next, but for the system
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60

# of each state: cost to the end, first edit, and state after it
Node = list[tuple[int, str, int]]


def _with_insertions(ways: Node) -> Node:
    """Allows an inserted turn before the next row; of equal costs the first edit in ASCII order wins."""
    best = list(ways)
    for state in (USER, ASSISTANT, START, SYSTEM):
        # two insertions in a row only ever pay before the first user
        after = ways if state in (USER, ASSISTANT) else best
        best[state] = min(ways[state], (INSERT + after[TURN[state]][0], "I", TURN[state]))
    return best


END: Node = _with_insertions([(0, "", START), (NEVER, "", SYSTEM), (NEVER, "", USER), (0, "", ASSISTANT)])


def node(mark: str, rest: Node) -> Node:
    """The node of a row before ``rest``.

    Marks are ``s``, ``u``, ``a`` and ``o`` (another role), upper-case if the row is cut
    off, and ``x`` for a row that must go.
    """
    ways = []
    for state in range(4):
        options = [(DELETE + rest[state][0], "D", state)]
        if mark != "x":
            cut_off, turn = CUT_OFF * mark.isupper(), TURN[state]
            options.append((RENAME + cut_off + rest[turn][0], "R", turn))
            kept = AFTER[state].get(mark.lower())
            if kept is not None:
                options.append((cut_off + rest[kept][0], "K", kept))
        ways.append(min(options))
    return _with_insertions(ways)


def cheapest_edits(words: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of each word of marks.  Words come in the order of their reversed letters."""
    before, nodes = "", [END]  # nodes[k] is that of the last k marks
    for word in words:
        backwards = word[::-1]
        shared = 0
        while shared < min(len(before), len(backwards)) and before[shared] == backwards[shared]:
            shared += 1
        del nodes[shared + 1 :]
        for mark in backwards[shared:]:
            nodes.append(node(mark, nodes[-1]))
        before = backwards
        state, edits, at = START, [], len(word)
        while True:
            _, edit, after = nodes[at][state]
            if not edit:
                break
            edits.append(edit)
            state = after
            at -= edit != "I"
        yield nodes[-1][START][0], "".join(edits)


def _marked(conversations: DataFrame) -> DataFrame:
    """Per conversation its counts of faults and its word of marks."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial = F.substring("role", 1, 1)
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = conversations.select(
        "conv_id",
        "turn",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("role"),
        F.row_number().over(order).alias("place"),
        F.lag("turn").over(order).alias("earlier"),
        F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")).alias("content"),
        (~F.col("text").rlike(WORD)).alias("blank"),
        (~last.isin(".", "!", "?")).alias("cut_off"),
    )
    again = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("place")) > 1
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("cut_off"), "truncated")
    rows = rows.withColumn("fault", fault)
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("role"))
    roles = F.array_join(F.transform("rows", lambda r: r["role"]), "")
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("earlier"))
    faults = ["blank", "duplicate", "truncated"]
    return (
        rows.groupBy("conv_id")
        .agg(
            (F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn)).alias("gaps"),
            *(F.count_if(F.col("fault") == f).alias(f) for f in faults),
            F.array_sort(F.collect_list(F.struct("place", "role", F.coalesce(mark, "role").alias("mark")))).alias("rows"),
        )
        .select(
            "conv_id",
            F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
            *faults,
            # every place but the first where no pair in order ends
            (F.size("rows") - 1 - F.regexp_count(roles, F.lit("(?<=s)u|(?<=u)a|(?<=a)u"))).cast("long").alias("illegal"),
            F.array_join(F.transform("rows", lambda r: r["mark"]), "").alias("marks"),
        )
    )


def _solved(words: DataFrame) -> DataFrame:
    """``marks`` with ``cost`` and ``audit``; words that end alike meet in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read: list[str] = []

        def each() -> Iterator[str]:
            for batch in batches:
                for word in batch.column("marks").to_pylist():
                    read.append(word)
                    yield word

        done, size = [], 0
        for found in cheapest_edits(each()):
            done.append((read.pop(), *found))
            size += len(found[1])
            if len(done) == 10_000 or size > 1 << 24:
                yield batch_of(done)
                done, size = [], 0
        if done:
            yield batch_of(done)

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        types = (pa.string(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], ["marks", "cost", "audit"])

    backwards = F.reverse("marks")
    words = words.select("marks").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
    return words.mapInArrow(run, "marks string, cost long, audit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits each conversation's rows; its audit comes before them."""
    conversation, audit, at, place, state = None, "", 0, 0, START
    done: list[tuple] = []

    def add(role: str | None, text: str) -> None:
        nonlocal place, state
        state = TURN[state] if role is None else AFTER[state][role[:1]]
        place += 1
        done.append((conversation, place, NAMES[state] if role is None else role, text))

    def insert() -> None:
        nonlocal at
        while audit[at : at + 1] == "I":
            add(None, "")
            at += 1

    def batch() -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        columns = zip(*done) if done else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "turn", "role", "text"])

    for rows in batches:
        for conv_id, edits, role, text in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if edits is not None:
                insert()
                conversation, audit, at, place, state = conv_id, edits, 0, 0, START
                continue
            insert()
            if audit[at] != "D":
                add(role if audit[at] == "K" else None, text)
            at += 1
        yield batch()
        done = []
    insert()
    yield batch()


def repair(conversations: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """What is wrong with ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), and their repaired turns.

    The first table has a row for each conversation:

    ``gaps``       turn numbers that are missing between the first and the last
    ``blank``, ``duplicate``, ``truncated``
                   rows without a word; with role and text of an earlier row; that don't
                   end with ``.``, ``!`` or ``?``.  A row counts for its first fault only
    ``illegal``    neighbours that aren't system and user, user and assistant, or
                   assistant and user
    ``cost``, ``audit``
                   of the cheapest repair, a letter for each edit: K keeps a row, R makes
                   it the user's or the assistant's (3), D deletes it (4), I inserts an
                   empty turn (3).  Blank and duplicate rows must go, and a truncated one
                   that stays costs 3.  Of equally cheap repairs the first in ASCII order

    The second table holds the repaired conversations: ``conv_id``, ``turn`` from 1,
    ``role`` and ``text``.

    A role is told by its first letter.  Rows are ordered by ``turn``, nulls first, and
    equal turns by role and text.  A null role or text is empty, rows without ``conv_id``
    are left out, and other columns are ignored.  Conversations that only ``ids``
    (``conv_id``) names have no faults and an empty audit.  Empty tables stay empty.

    Texts of any length pass through tasks row by row.  Of the longest conversation, a
    task holds about 50 bytes a row.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    rows = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text)
    marked = cut_lineage(_marked(rows), "marked")
    report = marked.join(_solved(marked), "marks").drop("marks")
    if ids is not None:
        report = ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(report, "conv_id", "left")
        report = report.where("conv_id IS NOT NULL").fillna(0).fillna("", ["audit"])
    report = cut_lineage(report, "audits")
    both = rows.unionByName(report.select("conv_id", "audit"), allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "text")
    return report, both.select("conv_id", "audit", "role", "text").mapInArrow(
        _apply, "conv_id long, turn long, role string, text string"
    )
