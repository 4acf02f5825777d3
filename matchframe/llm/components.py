"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from matchframe.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per linked node its component's smallest node: columns ``node``, ``component``.

    Each step hangs every node's larger neighbours, then its smaller ones, on the
    smallest node it sees, until each component is a star.  Steps follow the
    logarithm of a component's length, and every step is written to the shared
    folder.  Nodes are only ever aggregated by minimum, so a node with very many
    links is combined before it is shuffled.  Links with a null end are ignored.
    """
    edges = cut_lineage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
        .distinct(),
        "links",
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        edges = (
            both.join(least, "node")
            .where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("node"), F.least("least", "node").alias("near"))
            .distinct()
        )
        least = edges.groupBy("node").agg(F.min("near").alias("least"))
        edges = edges.join(least, "node").select(
            F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near")).alias("node"),
            F.col("least").alias("near"),
        )
        edges = cut_lineage(edges.distinct(), "links")
    return edges.select("node", F.col("near").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Tells two edge tables apart: their size and a sum over their rows' hashes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())
