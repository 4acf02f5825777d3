"""Row positions in kickoff order, caps and chronological splits.

No operator here sorts the whole table into one task.  Positions come from ranges
of about equal size in (kickoff, id) order: rows are numbered inside each range, and
the sizes of earlier ranges added.  Caps and warm-up skips only need a boundary row,
found with a distributed top-n (``orderBy().limit(n)`` runs as a per-partition top-n
and a merge of at most n rows per partition).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.session import cut_lineage

ORD = ("date", "match_id")
RANGE_ROWS = 100_000
DAY = 86_400_000_000  # microseconds


def _moment() -> Column:
    return F.coalesce(F.unix_micros("date"), F.lit(-(1 << 62)))


def _place(moment: Column, match_id: Column) -> Column:
    """A row's place in time, which compares like its kickoff and id."""
    return F.struct(moment.cast("long").alias("moment"), match_id.cast("long").alias("match_id"))


def _ranges(df: DataFrame, rows: int) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """The rows' kickoffs and ids as a written table, and the last of them and the size of each range in their order."""
    keys = cut_lineage(df.select(_moment().alias("moment"), "match_id"), "kickoffs")
    n = -(-keys.count() // rows) or 1
    bounds = (
        keys.repartitionByRange(n, "moment", "match_id")
        .groupBy(F.spark_partition_id())
        .agg(F.max(F.struct("moment", "match_id")).alias("last"), F.count("*").alias("size"))
    )
    return keys, sorted((*row["last"], row["size"]) for row in bounds.collect())


def in_ranges(df: DataFrame, *, rows: int = RANGE_ROWS, range_col: str = "_range") -> tuple[DataFrame, list[int]]:
    """``df`` with the number of its range in (date, match_id) order, and the ranges' sizes.

    Ranges hold about ``rows`` rows each, however dense a day or a kickoff is and
    whatever the ids look like.  Only their bounds and the calendar's days pass through
    the driver; a row finds its range among the few bounds of its day.
    """
    moment = _moment()
    keys, found = _ranges(df, rows)
    upper = [bound[:2] for bound in found[:-1]]
    day = lambda micros: F.floor(micros / DAY).cast("long")
    days = []
    for (number,) in keys.select(day(F.col("moment"))).distinct().collect():
        first, after = (bisect_left(upper, (d * DAY,)) for d in (number, number + 1))
        days.append((number, first, upper[first:after]))
    bounds_by_day = df.sparkSession.createDataFrame(
        days, "_day long, _first int, _upper array<struct<moment: long, match_id: long>>"
    )
    key = F.struct(moment.alias("moment"), F.col("match_id").cast("long").alias("match_id"))
    ranged = df.withColumn("_day", day(moment)).join(F.broadcast(bounds_by_day), "_day")
    place = F.col("_first") + F.size(F.filter("_upper", lambda bound: bound < key))
    return ranged.select(*df.columns, place.alias(range_col)), [size for *_, size in found]


def chronological_index(df: DataFrame, *, index_col: str = "idx", rows: int = RANGE_ROWS) -> DataFrame:
    """``df`` plus the 0-based position in (date, match_id) order, without gaps."""
    ranged, sizes = in_ranges(df, rows=rows)
    starts = df.sparkSession.createDataFrame(
        [(i, start) for i, start in enumerate(accumulate(sizes[:-1], initial=0))], "_range int, _start long"
    )
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*ORD)) - 1
    numbered = ranged.withColumn("_inside", inside).join(F.broadcast(starts), "_range")
    return numbered.select(*df.columns, (F.col("_start") + F.col("_inside")).cast("long").alias(index_col))


def first_rows(df: DataFrame, n: int, order_col: str) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` (unique), every column unchanged."""
    boundary = df.select(order_col).orderBy(order_col).limit(n).agg(F.max(order_col))
    return df.where(F.col(order_col) <= boundary.scalar())


def skip_first(df: DataFrame, n: int, *, keep_all_when_short: bool = True, order: Sequence[str] = ORD) -> DataFrame:
    """All but the first ``n`` rows in ``order``.

    With ``n`` or fewer rows everything is kept, or nothing when
    ``keep_all_when_short`` is false (the six-model profile).
    """
    key = F.struct(*[F.col(c) for c in order])
    head = df.select(key.alias("_o")).orderBy("_o").limit(n)
    boundary = head.agg(F.max("_o")).scalar()
    total = df.agg(F.count(F.lit(1))).scalar()
    short = total <= F.lit(n)
    keep = F.when(short, F.lit(keep_all_when_short)).otherwise(key > boundary)
    return df.where(keep)


def time_split(df: DataFrame, *, train: float = 0.6, validation: float = 0.2, pos_col: str = "pos") -> DataFrame:
    """``pos`` in (date, match_id) order and split train / validation / test by position.

    Cut points are ``floor(N * train)`` and ``floor(N * (train + validation))``
    in exact integer arithmetic (fractions with denominator 1000).
    """
    indexed = chronological_index(df, index_col=pos_col)
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    t_num = round(train * 1000)
    v_num = round((train + validation) * 1000)
    # N * t_num is an exact integer, so the correctly rounded quotient floors exactly.
    train_cut = F.floor((total * F.lit(t_num)).cast("long") / F.lit(1000))
    val_cut = F.floor((total * F.lit(v_num)).cast("long") / F.lit(1000))
    pos = F.col(pos_col)
    split = F.when(pos < train_cut, "train").when(pos < val_cut, "validation").otherwise("test")
    return indexed.withColumn("split", split)


def with_split(df: DataFrame, *, train: float = 0.6, validation: float = 0.2, rows: int = RANGE_ROWS) -> DataFrame:
    """``df`` with the splits of :func:`time_split`, but without positions, so that no row has to move.

    Only kickoffs and ids are put in order, to find the first row of validation and of test.
    """
    keys, found = _ranges(df, rows)
    key, total = _place(F.col("moment"), F.col("match_id")), sum(size for *_, size in found)
    starts = []
    for share in (train, train + validation) if total else ():
        before, last = total * round(share * 1000) // 1000, None
        for moment, match_id, size in found:
            earlier, last = last, _place(F.lit(moment), F.lit(match_id))
            if before < size:
                break
            before -= size
        inside = keys.where(key <= last if earlier is None else (key > earlier) & (key <= last))
        start = _place(*map(F.lit, inside.orderBy("moment", "match_id").offset(before).first()))
        if inside.where(key < start).count() < before:  # equal rows on both sides have to be numbered
            return time_split(df, train=train, validation=validation, pos_col="_pos").drop("_pos")
        starts.append(start)
    split = F.lit("test")
    for start, name in zip(reversed(starts), ("validation", "train")):
        split = F.when(_place(_moment(), F.col("match_id")) < start, name).otherwise(split)
    return df.withColumn("split", split)
