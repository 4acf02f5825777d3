"""Aggregates over earlier rows, positions and medians against plain loops."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from matchframe.operators.history import league_average_goals, venue_and_rest_features
from matchframe.operators.ordering import chronological_index, in_ranges
from matchframe.operators.running import Agg, RecentAgg, earlier_totals, last_k_totals


@pytest.mark.parametrize("k, chunk_days", [(5, 91), (3, 1), (1, 2)])
def test_last_rows_are_carried_between_slices(spark, k, chunk_days):
    deal = random.Random(k)
    start = datetime(2020, 1, 1)
    rows = [
        (i, start + timedelta(hours=deal.randint(0, 24 * 40)), deal.choice(["a", "b", None]), deal.choice([None, 0.0, 1.0, 2.0]))
        for i in range(300)
    ]
    rows += [(300 + i, start + timedelta(days=5 * i), "rare", None if i % 3 else 1.0) for i in range(12)]
    df = spark.createDataFrame(rows, "match_id long, date timestamp, team string, goals double")
    counted = F.col("goals").isNotNull()
    ranked = earlier_totals(df, ["team"], [Agg("rank", "count", F.col("goals"))], chunk_days=chunk_days)
    aggs = [
        RecentAgg("n", "rows"),
        RecentAgg("total", "sum", F.col("goals")),
        RecentAgg("scored", "count", F.nullif("goals", F.lit(0.0))),
        RecentAgg("streak", "run", F.col("goals") > 0),
    ]
    found = {
        r.match_id: (r.n, r.total, r.scored, r.streak)
        for r in last_k_totals(ranked, ["team"], "rank", k, aggs, counted, chunk_days=chunk_days).collect()
    }
    expected, history = {}, defaultdict(list)
    for match_id, _, team, goals in sorted(rows, key=lambda r: (r[1], r[0])):
        last = history[team][-k:]
        streak = next((i for i, g in enumerate(reversed(last)) if g == 0), len(last))
        expected[match_id] = len(last), sum(last) if last else None, sum(g > 0 for g in last), streak
        if goals is not None:
            history[team].append(goals)
    assert found == expected


def test_no_row_is_copied(spark):
    df = spark.range(10).selectExpr("id AS match_id", "timestamp '2020-01-01' AS date", "1 AS team", "id AS rank")
    out = last_k_totals(df, ["team"], "rank", 5, [RecentAgg("n", "rows")])
    assert "Generate" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_all_windows_of_a_team_share_a_shuffle(spark):
    matches = spark.range(10).selectExpr(
        "id AS match_id", "timestamp '2020-01-01' AS date", "'a' AS home_team", "'b' AS away_team",
        "1.0D AS home_goals", "1.0D AS away_goals", "1.0D AS pre_home_xg", "1.0D AS pre_away_xg",
    )
    plan = venue_and_rest_features(matches)._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan
    plan = venue_and_rest_features(matches)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # by team, then by match


@pytest.mark.parametrize("hashed", [False, True])
def test_positions_in_ranges(spark, hashed):
    deal = random.Random(1)
    start = datetime(2020, 1, 1)
    # a third of all matches kick off at the same moment
    rows = [(start + timedelta(hours=deal.choice([0, 7, deal.randint(0, 3000)])), deal.getrandbits(63) - (1 << 62) if hashed else i) for i in range(3000)]
    rows.append((None, 5_000_000))
    df = spark.createDataFrame(rows, "date timestamp, match_id long")
    found = sorted(chronological_index(df, rows=100).collect(), key=lambda r: r.idx)
    assert [r.idx for r in found] == list(range(len(rows)))
    assert [(r.date, r.match_id) for r in found] == sorted(rows, key=lambda r: (r[0] is not None, r[0] or start, r[1]))
    ranged, sizes = in_ranges(df, rows=100)
    counts = dict(ranged.groupBy("_range").count().collect())
    assert [counts[i] for i in range(len(sizes))] == sizes and max(sizes) < 300
    assert chronological_index(df.limit(0)).count() == 0


@pytest.mark.parametrize("lag", [1, 2, 3])
def test_league_average_leaves_out_the_latest_matches(spark, lag):
    deal = random.Random(lag)
    start = datetime(2020, 1, 1)
    rows = [(i, start + timedelta(hours=deal.randint(0, 900)), deal.choice(["a", None]), float(deal.randint(0, 6))) for i in range(80)]
    df = spark.createDataFrame(rows, "match_id long, date timestamp, league string, total_goals double")
    expected, seen = {}, defaultdict(list)
    for match_id, _, league, goals in sorted(rows, key=lambda r: (r[1], r[0])):
        counted = seen[league][: len(seen[league]) - lag + 1]
        expected[match_id] = statistics.fmean(counted) if len(seen[league]) >= lag else 2.5
        seen[league].append(goals)
    assert {r.match_id: r.league_avg_goals for r in league_average_goals(df, lag=lag).collect()} == pytest.approx(expected)
