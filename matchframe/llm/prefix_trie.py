"""The trie of all conversations' beginnings, found with vertical bitmaps.

Conversations are dealt into shards of neighbouring ids.  A shard's index maps every
(position, turn) to the set of conversations that hold it, one bit for each.  From the
root down, depth first, a node's set is intersected with the postings of the next
position: each result that isn't empty is a child, its bits count the child's members,
and bits left over are conversations that end at the node.  Nodes that several shards
found are then added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from matchframe.llm.text import runs
from matchframe.session import cut_lineage

SHARD_BITS = 10  # a shard holds up to 1024 conversations
BAND_BITS = 6  # a task indexes 64 positions at a time
ROOT = b""


def _turns(conversations: DataFrame, ids: DataFrame | None, shard_bits: int, band_bits: int) -> DataFrame:
    """Every turn's position from 1, digest and length; position 0 for conversations that ``ids`` adds."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.char_length(text).alias("length"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "digest")
    turns = turns.withColumn("position", F.row_number().over(order)).drop("turn")
    if ids is not None:
        more = ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        turns = turns.unionByName(more.withColumn("position", F.lit(0)), allowMissingColumns=True)
    return turns.withColumn("shard", F.shiftright("conv_id", shard_bits)).withColumn(
        "band", F.shiftright(F.greatest(F.col("position") - 1, F.lit(0)), band_bits)
    )


class Shard:
    """Finds the nodes of one shard.  Its conversations are numbered by ascending id."""

    def __init__(self, number: int, ids: list[int]) -> None:
        self.number, self.ids = number, ids
        self.bit = {c: i for i, c in enumerate(ids)}
        self.found: list[tuple] = []
        self.count = 0
        # nodes to be visited: number of the parent, key, members, depth, length of the last text
        self.open = [(-1, ROOT, (1 << len(ids)) - 1, 0, 0)]

    def visit(self, node: tuple, ended: int) -> None:
        """Notes the node, and which of its members end at it."""
        parent, key, members, depth, length = node
        first = self.ids[(members & -members).bit_length() - 1]
        ends = []
        while ended:
            last = ended & -ended
            ends.append(self.ids[last.bit_length() - 1])
            ended ^= last
        self.found.append((self.number, self.count, parent, key, depth, first, members.bit_count(), length, ends))
        self.count += 1

    def search(self, turns: Iterator[tuple[int, int, bytes, int]], end: int) -> None:
        """Goes down from the open nodes through ``turns``, the shard's turns at the positions before ``end``."""
        postings: dict[tuple[int, bytes], int] = {}
        there: dict[int, int] = {}
        turn: dict[tuple[int, int], tuple[bytes, int]] = {}
        for conversation, position, digest, length in turns:
            if position:
                i = self.bit[conversation]
                postings[position, digest] = postings.get((position, digest), 0) | 1 << i
                there[position] = there.get(position, 0) | 1 << i
                turn[position, i] = digest, length
        waiting = []
        while self.open:
            node = self.open.pop()
            _, key, members, depth, _ = node
            position = depth + 1
            if position >= end:
                waiting.append(node)
                continue
            number, rest = self.count, members & there.get(position, 0)
            self.visit(node, members ^ rest)
            while rest:
                digest, length = turn[position, (rest & -rest).bit_length() - 1]
                child = rest & postings[position, digest]
                self.open.append((number, md5(key + digest).digest(), child, position, length))
                rest ^= child
        self.open = waiting

    def finish(self) -> None:
        for node in self.open:
            self.visit(node, node[2])
        self.open = []


FOUND = (
    "shard long, number long, parent long, key binary, depth long, first long, members long, length long, ends array<long>"
)
FOUND_TYPES = pa.schema(
    [(n, pa.binary() if n == "key" else pa.int64()) for n in "shard number parent key depth first members length".split()]
    + [("ends", pa.list_(pa.int64()))]
)


def _search(batches: Iterator[pa.RecordBatch], band_bits: int) -> Iterator[pa.RecordBatch]:
    """Nodes of every shard; the shard's turns come band by band."""
    shard = None

    def found() -> Iterator[pa.RecordBatch]:
        rows, shard.found = shard.found, []
        for i in range(0, len(rows), 10_000):
            columns = zip(*rows[i : i + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, FOUND_TYPES.types)], schema=FOUND_TYPES)

    for (number, band), table in runs(batches, ["shard", "band"]):
        if shard is None or shard.number != number:
            if shard:
                shard.finish()
                yield from found()
            shard = Shard(number, sorted(set(table.column("conv_id").to_pylist())))
        columns = (table.column(c).to_pylist() for c in ("conv_id", "position", "digest", "length"))
        shard.search(zip(*columns), ((band + 1) << band_bits) + 1)
        yield from found()
    if shard:
        shard.finish()
        yield from found()


SUMMED = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
)
SUMMED_TYPES = pa.schema([(n.split()[0], pa.int64()) for n in SUMMED.split(", ")])


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the subtrees of each shard's nodes, which come with their children before them.

    A node that several shards hold is counted once, in the shard of its first conversation.
    """
    below: dict[int, list] = {}
    current = None
    for batch in batches:
        done = []
        names = ("shard", "number", "parent", "depth", "first", "members", "length", "conv_id", "leaf")
        for shard, number, parent, depth, first, members, length, conv_id, leaf in zip(
            *(batch.column(c).to_pylist() for c in names)
        ):
            if shard != current:
                done += [(*row[:2], None, *row[2:]) for row in below.pop(-1, [[]])[0]]
                current = shard
            waiting, children, leaves, saved = below.pop(number, ([], 0, 0, 0))
            done += [(*row[:2], conv_id, *row[2:]) for row in waiting]
            own = first == conv_id
            leaves += own and leaf
            saved += (members - own) * length
            above = below.setdefault(parent, [[], 0, 0, 0])
            above[0].append((conv_id, depth, members, children, leaves, saved))
            above[1] += own
            above[2] += leaves
            above[3] += saved
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*done)], schema=SUMMED_TYPES)
    done = [(*row[:2], None, *row[2:]) for row in below.pop(-1, [[]])[0]]
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*done)], schema=SUMMED_TYPES)


def prefix_trie(
    conversations: DataFrame, ids: DataFrame | None = None, shard_bits: int = SHARD_BITS, band_bits: int = BAND_BITS
) -> tuple[DataFrame, DataFrame]:
    """All beginnings that ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) have, and where each one ends.

    A node stands for the conversations that start with the same turns (role and text).
    It is named by ``conv_id``, its smallest member, and ``depth``, its number of turns;
    the root has depth 0.  The first table has a row for each node:

    ``parent_conv_id``  the parent's ``conv_id``, null for the root
    ``n_convs``         members
    ``n_children``      nodes that go on from it by one turn
    ``n_leaves``        nodes below it, or itself, that nothing goes on from
    ``saved_tokens``    characters below it, and in its own last turn, that need not be
                        stored or read again because an earlier member has them too

    The second table lists the members that end at each node: ``conv_id``, ``depth``,
    and ``ends``, ascending ids.  Long lists come in several rows, by ascending ``part``.

    Turns are ordered by ``turn``, nulls first, and equal ones by their content.
    Repeated rows are turns of their own.  A null role or text is empty, rows without
    ``conv_id`` are left out, and other columns are ignored.  ``ids`` may name further
    conversations (``conv_id``), which end at the root if they have no turns.  Without
    any conversation both tables are empty.

    Texts are reduced to digests before they are shuffled.  A task holds ``2**band_bits``
    positions of ``2**shard_bits`` conversations at a time, however many members a node
    has and however long they are.
    """
    turns = _turns(conversations, ids, shard_bits, band_bits).repartition("shard")
    turns = turns.sortWithinPartitions("shard", "band", "conv_id", "position")
    found = cut_lineage(turns.mapInArrow(lambda batches: _search(batches, band_bits), FOUND), "trie-shards")
    whole = found.groupBy("key").agg(
        F.min("first").alias("conv_id"), (F.sum("members") == F.sum(F.size("ends"))).alias("leaf")
    )
    found = found.join(whole, "key")
    summed = (
        found.drop("key", "ends")
        .repartition("shard")
        .sortWithinPartitions("shard", F.desc("number"))
        .mapInArrow(_sum_up, SUMMED)
    )
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = summed.groupBy("conv_id", "depth", "parent_conv_id").agg(*(F.sum(c).alias(c) for c in sums))
    ends = found.where(F.size("ends") > 0).select("conv_id", "depth", F.col("shard").alias("part"), "ends")
    return nodes, ends
