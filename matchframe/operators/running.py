"""Point-in-time aggregates over "earlier rows with the same key".

Every history feature is an aggregate over the rows that precede a match in
kickoff order ``(date, match_id)`` and share a key (a team, a pair of teams, a
league ...).  A team, a pair or a stadium has only the matches that fit into its
calendar, so one window over the key's rows gives the result in one shuffle, and
windows over keys of the same team share it.

A league may hold most matches, and would then fill one task.  For such keys both
helpers take time slices, so that no task holds more than one (key, slice):

``earlier_totals``
    Two-level prefix aggregation.  Inside a slice a running window gives the partial
    total over earlier rows of the slice; a small aggregate per slice plus a window
    over *slice totals* gives the offset carried in from earlier slices.  count, sum
    and max are associative, so offset + partial is exact.

``last_k_totals``
    Aggregates over the last ``k`` earlier rows of a key.  A state of at most ``k``
    rows is all that such a frame needs: each slice hands its last rows on to the
    slices after it, and inside a slice a window adds the slice's own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ORD = ("date", "match_id")


@dataclass(frozen=True)
class Agg:
    """One aggregate over earlier rows: ``kind`` is count (non-null), sum or max."""

    name: str
    kind: str
    expr: Column


def _chunk(time_col: str, chunk_days: int | None, chunk: str | None) -> Column:
    """The time slice of a row: its calendar days, or a column that numbers slices in the rows' order."""
    if chunk is not None:
        return F.col(chunk).cast("long")
    return F.floor(F.unix_seconds(F.col(time_col)) / F.lit(chunk_days * 86400)).cast("long")


def _slice(keys: Sequence[str], chunk: Column) -> Column:
    """Key and time slice in one value: null keys are equal to each other, in windows and joins alike."""
    return F.struct(*keys, chunk.alias("_chunk")).alias("_slice")


def _slice_keys(keys: Sequence[str]) -> list[Column]:
    return [F.col("_slice")[k] for k in keys]


def earlier_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Agg],
    *,
    order: Sequence[str] = ORD,
    time_col: str = "date",
    chunk_days: int | None = None,
    chunk: str | None = None,
) -> DataFrame:
    """``df`` plus one column per ``Agg`` over the earlier rows (in ``order``) with equal ``keys``.

    count starts at 0; sum and max are NULL when no earlier value exists.
    Keys compare null-safely (NULL is a key like any other; mask afterwards if
    NULL should mean "no history").  Time is cut into slices only for keys that may hold
    a large part of all rows: they span ``chunk_days``, or are those that the column
    ``chunk`` numbers.
    """
    total_fn = {"count": F.count, "sum": F.sum, "max": F.max}
    if chunk_days is None and chunk is None:
        earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.select("*", *[total_fn[a.kind](a.expr).over(earlier).alias(a.name) for a in aggs])

    base_cols = df.columns
    vals = [a.expr.alias(f"_v{i}") for i, a in enumerate(aggs)]
    d = df.select("*", _slice(keys, _chunk(time_col, chunk_days, chunk)), *vals)

    w_local = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = d.select(
        *base_cols,
        "_slice",
        *[total_fn[a.kind](f"_v{i}").over(w_local).alias(f"_l{i}") for i, a in enumerate(aggs)],
    )

    totals = d.groupBy("_slice").agg(*[total_fn[a.kind](f"_v{i}").alias(f"_t{i}") for i, a in enumerate(aggs)])
    carry_fn = {"count": F.sum, "sum": F.sum, "max": F.max}
    w_chunks = (
        Window.partitionBy(*_slice_keys(keys)).orderBy("_slice._chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        "_slice", *[carry_fn[a.kind](f"_t{i}").over(w_chunks).alias(f"_o{i}") for i, a in enumerate(aggs)]
    )
    joined = local.join(offsets, "_slice", "left")

    outs = []
    for i, a in enumerate(aggs):
        lv, ov = F.col(f"_l{i}"), F.col(f"_o{i}")
        if a.kind == "count":
            out = (F.coalesce(lv, F.lit(0)) + F.coalesce(ov, F.lit(0))).cast("long")
        elif a.kind == "sum":
            out = F.when(lv.isNull() & ov.isNull(), F.lit(None)).otherwise(
                F.coalesce(lv, F.lit(0)) + F.coalesce(ov, F.lit(0))
            )
        else:
            out = F.greatest(lv, ov)
        outs.append(out.alias(a.name))
    return joined.select(*base_cols, *outs)


@dataclass(frozen=True)
class RecentAgg:
    """One aggregate over the last k earlier rows.

    ``kind``: ``sum``/``count`` of ``expr``; ``rows`` (rows in the frame);
    ``run`` (how many of the latest rows in a row satisfy ``expr``, stopping at
    the first that does not).
    """

    name: str
    kind: str
    expr: Column | None = None


def _recent(rows: Column, agg: RecentAgg, i: int) -> Column:
    """``agg`` over an array of rows, the oldest first."""
    value = lambda r: r[f"v{i}"]
    if agg.kind == "rows":
        return F.size(rows).cast("long")
    if agg.kind == "count":
        return F.size(F.filter(rows, lambda r: value(r).isNotNull())).cast("long")
    if agg.kind == "sum":
        none = F.get(F.transform(rows, value), F.lit(-1))  # null, of the sum's type
        return F.aggregate(rows, none, lambda total, r: F.coalesce(total + value(r), total, value(r)))
    if agg.kind == "run":
        return F.aggregate(rows, F.lit(0), lambda run, r: F.when(value(r), run + 1).otherwise(0))
    raise ValueError(agg.kind)


def _recent_in_window(agg: RecentAgg, counts: Column, rank_col: str, recent: WindowSpec) -> Column:
    """``agg`` over the counted rows of a window that holds the last rows of a key."""
    rows = F.count_if(counts).over(recent)
    if agg.kind == "rows":
        return rows
    if agg.kind == "count":
        return F.count(F.when(counts, agg.expr)).over(recent)
    if agg.kind == "sum":
        return F.sum(F.when(counts, agg.expr)).over(recent)
    if agg.kind == "run":
        stop = F.max(F.when(counts & ~F.coalesce(agg.expr, F.lit(False)), F.col(rank_col))).over(recent)
        return F.coalesce(F.col(rank_col) - stop - 1, rows).cast("int")
    raise ValueError(agg.kind)


def last_k_totals(
    df: DataFrame,
    keys: Sequence[str],
    rank_col: str,
    k: int,
    aggs: Sequence[RecentAgg],
    counted: Column | None = None,
    *,
    time_col: str = "date",
    chunk_days: int | None = None,
    chunk: str | None = None,
) -> DataFrame:
    """``df`` plus aggregates over the last ``k`` earlier rows of each key.

    ``rank_col`` must be the 0-based position of the row within its key (the
    number of earlier rows with the same key).  With ``counted`` only rows for
    which it holds are history, and positions count those alone.  Slices are as in
    :func:`earlier_totals`.
    """
    counts = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    if chunk_days is None and chunk is None:
        # rows that don't count share the position of the next one that does
        recent = Window.partitionBy(*keys).orderBy(rank_col).rangeBetween(-k, -1)
        return df.select("*", *[_recent_in_window(a, counts, rank_col, recent).alias(a.name) for a in aggs])

    base_cols = df.columns
    values = [a.expr.alias(f"v{i}") for i, a in enumerate(aggs) if a.expr is not None]
    own = F.when(counts, F.struct(F.col(rank_col).alias("rank"), *values))
    # rows that don't count share the position of the next one that does, and leave no entry
    frame = Window.partitionBy("_slice").orderBy(rank_col).rangeBetween(-k, -1)
    rows = df.select("*", _slice(keys, _chunk(time_col, chunk_days, chunk)), own.alias("_own"))
    rows = rows.withColumn("_before", F.collect_list("_own").over(frame))

    latest = F.filter(F.concat("_before", F.array("_own")), lambda r: r["rank"] > F.col(rank_col) - k)
    last = rows.groupBy("_slice").agg(
        F.max_by(F.when(F.col("_own").isNull(), F.col("_before")).otherwise(latest), F.struct(rank_col, F.col("_own").isNotNull()))
        .alias("_last")
    )
    # each slice with a counted row adds at least one, so k of them are enough; others share their position
    filled = F.size("_last") > 0
    by_key = Window.partitionBy(*_slice_keys(keys))
    by_chunk = by_key.orderBy("_slice._chunk").rowsBetween(Window.unboundedPreceding, -1)
    by_filled = by_key.orderBy("_filled").rangeBetween(-k, -1)
    carried = (
        last.withColumn("_filled", F.coalesce(F.count_if(filled).over(by_chunk), F.lit(0)))
        .withColumn("_carried", F.flatten(F.collect_list(F.when(filled, F.col("_last"))).over(by_filled)))
        .select("_slice", "_carried")
    )
    joined = rows.join(carried, "_slice", "left")
    recent = F.concat(F.filter("_carried", lambda r: r["rank"] >= F.col(rank_col) - k), "_before")
    joined = joined.select(*base_cols, recent.alias("_recent"))
    return joined.select(*base_cols, *[_recent(F.col("_recent"), a, i).alias(a.name) for i, a in enumerate(aggs)])
