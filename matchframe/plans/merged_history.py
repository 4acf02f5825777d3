"""One match history from all inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import cleaning as CL
from matchframe.operators import feed as FD
from matchframe.plans import matches as M
from matchframe.plans import pipeline as P
from matchframe.session import cut_lineage

VALUES = ["home_team", "away_team", "league", "home_goals", "away_goals"]


def merged_match_history(spark: SparkSession, folder: str) -> DataFrame:
    """Both CSV layouts and the feed as one written table, with each match once.

    Deliveries of a match agree in the minute of kickoff and, apart from case, in
    both teams.  All values come from the best delivery: layout B before layout A
    before the feed, and the latest within each.  ``deliveries`` counts them all.
    """
    layout_b = M.clean_matches_b(spark, folder, ["match_id", "date", *VALUES])
    layout_a = M.clean_matches_a(spark, folder)
    feed = P.feed_matches(spark, folder)
    feed = feed.where(CL.reject_reason(FD.feed_rules()).isNull() & (F.length("home_team") > 0) & (F.length("away_team") > 0))
    rows = (
        _delivered(layout_b, "layout_b", 3)
        .unionByName(_delivered(layout_a, "layout_a", 2))
        .unionByName(_delivered(feed, "feed", 1, F.col("fetched_at"), F.col("file_name"), F.col("pos")))
    )
    minute = F.date_trunc("minute", "best.date").alias("date")
    merged = (
        rows.groupBy(F.date_trunc("minute", "row.date").alias("minute"), F.lower("row.home_team"), F.lower("row.away_team"))
        .agg(F.max("row").alias("best"), F.count("*").alias("deliveries"))
        .select(
            minute,
            "best.home_team",
            "best.away_team",
            F.coalesce("best.league", F.lit("Unknown")).alias("league"),
            "best.home_goals",
            "best.away_goals",
            "best.source",
            "deliveries",
        )
    )
    return cut_lineage(merged, "merged_match_history")


def _delivered(matches: DataFrame, source: str, rank: int, fetched: Column | None = None, file: Column | None = None,
               place: Column | None = None) -> DataFrame:
    """Matches as one column ``row`` that orders deliveries from worst to best."""
    from_feed = fetched is not None
    order = [
        F.lit(rank).alias("rank"),
        (F.lit(0).cast("long") if from_feed else F.col("match_id")).alias("match_id"),
        (fetched if from_feed else F.lit(None).cast("timestamp")).alias("fetched_at"),
        (file if from_feed else F.lit(None).cast("string")).alias("file_name"),
        (place if from_feed else F.lit(None).cast("int")).alias("pos"),
    ]
    return matches.select(F.struct(*order, "date", *VALUES, F.lit(source).alias("source")).alias("row"))
