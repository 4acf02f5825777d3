"""Near-duplicate documents by bottom-k sketches of one hash function.

A document is the set of its word shingles, and its sketch the ``k`` smallest
hashes of that set.  Documents with the same set form a class at once; below,
one document stands for its class.

1. *Inverted lists.*  Two sets with a similarity of at least ``t`` share at least
   ``c`` retained values, where ``c`` is the binomial bound that fails once in
   10^9 pairs.  So they also share one of each sketch's ``size - c + 1`` rarest
   values, and only those are listed.  A passage that very many documents share
   is thereby left out of the lists, without losing a pair.
2. *Union sketches.*  Within a list, pairs are compared by the values that the
   sketch of their union retains, and dropped if too few are common.  Documents
   that the other pairs connect form a neighbourhood; a common value alone, such
   as a phrase that many pages quote, doesn't join any.
3. *Exact Jaccard.*  Neighbourhoods are packed into blocks of bounded size, where
   the full sets decide.  One that is larger is cut, and every two of its parts
   meet in a block.

Lists longer than ``LISTED`` are cut in the same way.  In lists and blocks, pairs
whose documents are already connected are skipped, so either returns fewer links
than it has documents, whatever the size of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from matchframe.llm.components import connected_components
from matchframe.llm.text import mix, shingle_sets, slabs
from matchframe.session import cut_lineage

RETAINED = 32
MISSED = 1e-9
BLOCK = 400_000  # shingles in a block, about 3 MB
LISTED = 8_192  # sketches in a part of a list, about 2 MB


@lru_cache
def least_common(size: int, threshold: float) -> int:
    """The most common values that a union sketch of ``size`` values surely has at this similarity."""
    below = 0.0
    for c in range(size + 1):
        below += comb(size, c) * threshold**c * (1 - threshold) ** (size - c)
        if below > MISSED:
            return c
    return size


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, retained: int = RETAINED
) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    linked documents reach) and ``kept`` (it is the component's smallest).  Two
    documents are linked if ``100 * common >= percent * union`` of their sets of
    ``words``-word shingles, A-Z lower-cased.

    A null or wordless text has an empty set, is linked with nothing and is kept.
    Rows that repeat a ``doc_id`` count as one document if their texts agree.  A
    row without ``doc_id`` is kept and belongs to no component.  Other columns are
    ignored; an empty table gives an empty one.
    """
    sketched = cut_lineage(_sketches(docs, words, retained), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = cut_lineage(
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same)
        .agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
        .select(*same, "first.*"),
        "classes",
    )
    links = _links(docs, classes, words, percent, retained)
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    classes = classes.join(found, "doc_id", "left").select(*same, F.coalesce("component", "doc_id").alias("found"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return (
        sketched.drop("sketch")
        .join(classes, same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )


def _sketches(docs: DataFrame, words: int, retained: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slabs(batches, "text"):
            sets = shingle_sets(data, offsets, words)
            marks = np.array(
                [(len(s), mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) for s in sets],
                np.uint64,
            ).view(np.int64)
            lists = pa.array([s[:retained].view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(m) for m in marks.T), lists],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def _neighbourhoods(classes: DataFrame, percent: int, retained: int) -> DataFrame:
    """Per document with a likely near-duplicate (``node``) its neighbourhood's smallest (``component``)."""
    threshold = percent / 100
    whole = F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    surely = F.when(F.col("n_shingles") < int(threshold * retained), whole).otherwise(
        F.least(whole, F.lit(least_common(retained, threshold)))
    )
    values = classes.select(
        "doc_id",
        F.size("sketch").alias("size"),
        (F.size("sketch") - surely + 1).alias("rarest"),
        F.explode("sketch").alias("value"),
    )
    shared = values.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    own = (
        values.join(shared, "value")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("docs", "value"))).alias("shared"),
            F.first("size").alias("size"),
            F.first("rarest").alias("rarest"),
        )
        # values of this document alone are the rarest and come first
        .select("doc_id", F.expr("slice(shared, 1, greatest(0, rarest - size + size(shared)))").alias("shared"))
    )
    listed = own.select("doc_id", F.explode("shared.value").alias("value"))
    listed = cut_lineage(listed, "lists")
    # a list with the same documents as another one has nothing to add
    lists = (
        listed.groupBy("value")
        .agg(F.count("*").alias("docs"), F.min("doc_id").alias("head"), F.bit_xor(F.xxhash64("doc_id")).alias("all"))
        .where("docs > 1")
        .groupBy("docs", "head", "all")
        .agg(F.min("value").alias("value"))
        .select("value", "docs", F.ceil(F.col("docs") / LISTED).cast("int").alias("parts"))
    )
    lists = cut_lineage(lists, "lists")
    blocks = ceil((lists.agg(F.sum(F.col("docs") * F.col("parts"))).first()[0] or 1) / LISTED)
    members = (
        _in_parts(listed.join(lists, "value"), "value")
        .withColumn("block", F.pmod(F.xxhash64("value", "low", "high"), F.lit(blocks)).cast("int"))
        .select("doc_id", "block", F.xxhash64("value", "low", "high").alias("list"))
        .join(classes.select("doc_id", "n_shingles", "sketch"), "doc_id")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("list").combine_chunks()
        ids, sizes, lists = (table.column(c).to_numpy() for c in ("doc_id", "n_shingles", "list"))
        sketches = table.column("sketch").combine_chunks()
        edges = [0, *(np.flatnonzero(np.diff(lists)) + 1), len(lists)]
        links = [np.zeros((0, 2), np.int64)]
        for a, b in zip(edges, edges[1:]):
            values = sketches.slice(a, b - a).flatten().to_numpy().view(np.uint64)
            links.append(ids[a:b][link_sketches(sizes[a:b], values, percent, retained)])
        links = np.concatenate(links)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return connected_components(members.groupBy("block").applyInArrow(compare, "a long, b long"))


def _in_parts(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` of a group ``key`` dealt to its ``parts``, once for each pair ``low``, ``high`` with their own part."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    return (
        rows.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("doc_id", *key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def link_sketches(sizes: np.ndarray, values: np.ndarray, percent: int, retained: int) -> np.ndarray:
    """Links (n x 2) that connect what the pairs with agreeing union sketches connect.

    ``sizes`` are those of the full sets, ``values`` their sketches one after another.
    Each document is compared with those that none before it has reached.
    """
    kept = np.minimum(sizes, retained)
    distinct, codes = np.unique(values, return_inverse=True)
    none = len(distinct)
    sketch = np.full((len(sizes), retained), none)
    sketch[np.arange(retained) < kept[:, None]] = codes
    last = np.where(sizes > retained, sketch[:, -1], none - 1)
    needed = np.array([0] + [least_common(u, percent / 100) for u in range(1, 2 * retained + 1)])
    left, reached, mark, links = np.arange(len(sizes)), [], np.zeros(none + 1, bool), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        i = reached.pop()
        own = sketch[i, : kept[i]]
        mark[own] = True
        common = mark[sketch[left]].sum(1)
        mark[own] = False
        end = np.minimum(last[left], last[i])[:, None]
        union = (sketch[left] <= end).sum(1) + (own <= end).sum(1) - common
        alike = 100 * np.minimum(sizes[left], sizes[i]) >= percent * np.maximum(sizes[left], sizes[i])
        alike &= common >= needed[union]
        links += [(i, j) for j in left[alike]]
        reached += list(left[alike])
        left = left[~alike]
    return np.array(links, np.int64).reshape(-1, 2)


def _links(docs: DataFrame, classes: DataFrame, words: int, percent: int, retained: int) -> DataFrame:
    areas = _neighbourhoods(classes, percent, retained)
    areas = areas.unionByName(areas.select(F.col("component").alias("node"), "component").distinct())
    areas = areas.withColumnRenamed("node", "doc_id").join(classes.select("doc_id", "n_shingles"), "doc_id")
    parts = areas.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("parts"))
    total = areas.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = ceil(total / BLOCK) or 1
    placed = (
        _in_parts(areas.join(parts, "component"), "component")
        .select("doc_id", F.pmod(F.xxhash64("component", "low", "high"), F.lit(blocks)).cast("int").alias("block"))
        .groupBy("doc_id")
        .agg(F.collect_set("block").alias("blocks"))
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(placed, "doc_id")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slabs(batches, "text"):
            sets = pa.array([s.view(np.int64) for s in shingle_sets(data, offsets, words)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("blocks"), sets], ["doc_id", "blocks", "shingles"]
            )

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        lists = table.column("shingles").combine_chunks()
        bounds, flat = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        ids, rows = np.unique(ids, return_index=True)
        sets = [flat[bounds[r] : bounds[r + 1]] for r in rows]
        links = np.array(link_block(sets, percent, retained), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return (
        texts.mapInArrow(full_sets, "doc_id long, blocks array<int>, shingles array<long>")
        .select("doc_id", F.explode("blocks").alias("block"), "shingles")
        .groupBy("block")
        .applyInArrow(compare, "a long, b long")
    )


def link_block(sets: list[np.ndarray], percent: int, retained: int) -> list[tuple[int, int]]:
    """Links that connect exactly the documents of a block that its similar pairs connect."""
    n, threshold = len(sets), percent / 100
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    kept = np.minimum(sizes, retained)
    sketch = np.full((n, retained), np.iinfo(np.int64).max)
    for i, s in enumerate(kept):
        sketch[i, :s] = codes[starts[i] : starts[i] + s]  # codes ascend with the hashes
    last = np.where(sizes > retained, sketch[:, -1], np.iinfo(np.int64).max - 1)
    owner, value = np.repeat(np.arange(n), kept), sketch[sketch < np.iinfo(np.int64).max]
    order = np.argsort(value, kind="stable")
    postings, edges = owner[order], np.searchsorted(value[order], np.arange(codes.max() + 2))
    needed = np.array([0] + [least_common(u, threshold) for u in range(1, 2 * retained + 1)])
    label, mark, links = np.arange(n), np.zeros(codes.max() + 1, bool), []
    for i in range(n):
        own = sketch[i, : kept[i]]
        meets = np.concatenate([postings[edges[v] : edges[v + 1]] for v in own])
        near = np.bincount(meets[meets > i], minlength=n)
        others = np.flatnonzero(near)
        others = others[label[others] != label[i]]
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * small >= percent * large]
        if not len(others):
            continue
        # the union's sketch: all values up to the smaller of the two sketches' ends
        end = np.minimum(last[others], last[i])[:, None]
        union = (sketch[others] <= end).sum(1) + (own <= end).sum(1) - near[others]
        others = others[near[others] >= needed[union]]
        if not len(others):
            continue
        mark[codes[starts[i] : starts[i] + sizes[i]]] = True
        lengths = sizes[others]
        heads = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(starts[others] - heads, lengths)
        common = np.add.reduceat(mark[codes[at]].astype(np.int64), heads)
        mark[codes[starts[i] : starts[i] + sizes[i]]] = False
        for j in others[100 * common >= percent * (lengths + sizes[i] - common)]:
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                links.append((i, int(j)))
    return links
