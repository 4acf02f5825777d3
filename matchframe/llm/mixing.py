"""Mixing sources to target weights, by words.

Each document gets a random key from a hash, so a source's documents have a fixed
shuffled order.  Keys are dealt to 4,096 ranges per source.  Sums over the ranges
tell which one holds the source's cut; only that range is then sorted and summed
document by document.  What is left is one small row per source, against which
every document is decided without moving its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from matchframe.llm.text import WORD
from matchframe.session import cut_lineage

MOST = 3  # times a source may be repeated
WEIGHTS = (5, 2, 1)


def n_words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def order_key(seed: int = 0) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def cycled_weights(sources: DataFrame, weights: tuple = WEIGHTS) -> DataFrame:
    """Weights for sources in code-point order, null last, repeating ``weights``."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.select("source", F.array(*map(F.lit, weights))[place % len(weights)].cast("double").alias("weight"))


def targets(sources: DataFrame, most: int = MOST) -> DataFrame:
    """Adds ``target`` to ``source``, ``source_size``, ``weight``.

    All sizes together are shared by weight.  A target stops at ``most`` times its
    source's size, and the excess is shared again among the others.  With sources
    in the order in which they fill up, that is one level per unit of weight.
    """
    full = F.col("source_size") * most
    order = Window.orderBy(full / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .withColumn("target", F.least(full.cast("double"), F.col("level") * F.col("weight")))
        .drop("level")
    )


def cuts(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source how often it is taken whole, and up to which key once more.

    ``sized`` has ``source``, ``size`` and ``key``.  Returns ``source``,
    ``source_size``, ``target``, ``epochs``, and of the documents at the cut their
    ``cut_key``, their size ``cut_size`` and the words still wanted, ``cut_take``.
    """
    budget = F.round("target").cast("long")
    plan = sources.select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.expr("coalesce(try_divide(cast(round(target) AS long), source_size), 0)").cast("long").alias("epochs"),
    ).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    same = F.col("source").eqNullSafe(F.col("of"))
    slot = F.shiftright("key", 52)

    def holding(groups: DataFrame, place: str, start: Column) -> DataFrame:
        """The group in which the running sum of sizes reaches the rest."""
        rows = Window.partitionBy("source").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
        return (
            groups.withColumn("before", start + F.coalesce(F.sum("size").over(rows), F.lit(0)))
            .where("before < rest AND rest <= before + size")
        )

    chunks = sized.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("size"))
    chunks = holding(chunks.join(plan, same), "slot", F.lit(0)).select("of", "slot", "rest", "before")
    inside = (
        sized.join(chunks, same & (slot == F.col("slot")))
        .groupBy("source", "key", "rest", F.col("before").alias("start"))
        .agg(F.sum("size").alias("size"))
    )
    cut = holding(inside, "key", F.col("start")).select(
        F.col("source").alias("cut_of"),
        F.col("key").alias("cut_key"),
        F.col("size").alias("cut_size"),
        (F.col("rest") - F.col("before")).alias("cut_take"),
    )
    return plan.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of", "rest")


def mix(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0, most: int = MOST) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``) with what the mix takes of each row.

    Adds ``size`` (words), ``source_size``, ``target``, ``epochs`` (whole copies) and
    ``taken`` (words, copies counted).  Each source gives its target to the word: the
    document at the cut is taken in part.  ``weights`` has ``source`` and ``weight``;
    by default they are 5, 2, 1, repeating.  Columns of these names are replaced.

    A null source is a source.  Empty texts have size 0 and are taken ``epochs``
    times.  Rows with equal ids and texts share a cut in proportion.
    """
    sized = cut_lineage(docs.select("source", n_words().alias("size"), order_key(seed).alias("key")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights or cycled_weights(sources)
    weighted = sources.join(
        weights.withColumnRenamed("source", "_w"), F.col("source").eqNullSafe(F.col("_w"))
    ).drop("_w")
    plan = cut_lineage(cuts(sized, targets(weighted, most)), "cuts")
    names = ["size", "source_size", "target", "epochs", "taken"]
    rows = docs.drop(*names).withColumns({"size": n_words(), "_key": order_key(seed)})
    own = (
        F.when(F.col("_key") < F.col("cut_key"), F.col("size"))
        .when(F.col("_key") == F.col("cut_key"), F.expr("size * cut_take div cut_size"))
        .otherwise(F.lit(0))
    )
    # without a cut the source is taken a whole number of times
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("taken", F.col("epochs") * F.col("size") + F.when(F.col("cut_key").isNull(), 0).otherwise(own))
        .drop("of", "_key", "cut_key", "cut_size", "cut_take")
    )


def render(mixed: DataFrame) -> DataFrame:
    """The mix as documents, a row per copy.

    Texts stay whole: where a source's limit falls inside a document, the document is
    taken once more if that comes nearer to the limit than leaving it out.
    """
    part = F.col("taken") - F.col("epochs") * F.col("size")
    copies = F.col("epochs") + F.when((part > 0) & (2 * part >= F.col("size")), 1).otherwise(0)
    out = mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).drop("_copy")
    return out.drop("size", "source_size", "target", "epochs", "taken")
