"""Hand-computed cases for history, grading, ordering and parsing operators."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchframe.functions.parse import finite, kickoff_from_text, to_number, trim_name
from matchframe.operators import canonical as C
from matchframe.operators import grading as G
from matchframe.operators import history as H
from matchframe.operators import metrics as MT
from matchframe.operators.elo import current_ratings, elo_ratings
from matchframe.operators.ordering import chronological_index, skip_first, time_split, with_split

MATCH_SCHEMA = (
    "match_id long, date timestamp, league string, home_team string, away_team string, "
    "home_goals double, away_goals double, pre_home_xg double, pre_away_xg double, "
    "home_shots double, away_shots double, home_shots_on_target double, away_shots_on_target double"
)


def _matches(spark, rows):
    full = []
    for i, (when, home, hg, ag, away) in enumerate(rows):
        full.append((i, when, "L", home, away, float(hg), float(ag), 1.2, 1.0, 10.0, 8.0, 4.0, 3.0))
    return spark.createDataFrame(full, MATCH_SCHEMA).withColumn("total_goals", F.col("home_goals") + F.col("away_goals"))


@pytest.fixture(scope="module")
def league(spark):
    return _matches(spark, [
        (datetime(2024, 1, 1, 15), "A", 2, 0, "B"),
        (datetime(2024, 1, 8, 12), "B", 1, 1, "A"),
        (datetime(2024, 1, 15, 15), "A", 0, 1, "C"),
        (datetime(2024, 1, 22, 15), "A", 3, 1, "B"),
        (datetime(2024, 1, 29, 15), "A", 2, 1, "C"),
        (datetime(2024, 2, 5, 15), "A", 0, 0, "B"),
    ])


def _by_id(df, col):
    return [r[col] for r in df.orderBy("match_id").collect()]


def test_elo_small_league(league):
    diffs = _by_id(elo_ratings(league), "elo_diff")
    assert diffs == pytest.approx([0.0, -20.0, 9.4250, 8.5788, -1.3643, 38.1243], abs=1e-4)


def test_elo_is_zero_sum_and_partition_free(league):
    one = elo_ratings(league, partitions=1).orderBy("match_id").collect()
    many = elo_ratings(league, partitions=4).orderBy("match_id").collect()
    assert one == many
    # ratings move in equal and opposite steps: before the second match only A and B
    # have played, so their ratings still sum to 2 x 1500
    assert one[1]["home_elo"] + one[1]["away_elo"] == pytest.approx(3000, abs=1e-9)


def test_rest_days_league_average_and_h2h(league):
    venue = H.venue_and_rest_features(league)
    assert _by_id(venue, "days_since_last_home") == [None, 6, 7, 7, 7, 7]
    avg = _by_id(H.league_average_goals(league), "league_avg_goals")
    assert avg == pytest.approx([2.5, 2.5, 2.0, 2.0, 1.6667, 2.25], abs=1e-4)
    h2h = H.head_to_head(league).orderBy("match_id").collect()
    got = [None if r["h2h_matches_played"] is None else (r["h2h_home_wins"], r["h2h_draws"], r["h2h_away_wins"])
           for r in h2h]
    assert got == [None, (0, 0, 1), None, (1, 1, 0), (0, 0, 1), (2, 1, 0)]


def test_venue_form(league):
    v = H.venue_and_rest_features(league).orderBy("match_id").collect()
    assert [r["home_goals_avg"] for r in v][4:] == pytest.approx([1.6667, 1.75], abs=1e-4)
    assert [r["home_form_points"] for r in v] == [None, None, None, None, 6, 9]
    assert [r["home_win_streak"] for r in v] == [None, None, None, None, 1, 2]


def test_seven_straight_wins(spark):
    rows = [(datetime(2024, 1, 1 + 3 * i, 15), "A", 2, 0, f"B{i}") for i in range(8)]
    v = H.venue_and_rest_features(_matches(spark, rows)).orderBy("match_id").collect()
    assert (v[7]["home_win_streak"], v[7]["home_form_points"]) == (5, 15)


def test_shot_accuracy_without_shots(spark):
    rows = [(datetime(2024, 1, 1 + i, 15), "A", 1, 0, f"B{i}") for i in range(4)]
    df = _matches(spark, rows).withColumn("home_shots", F.lit(0.0)).withColumn("home_shots_on_target", F.lit(0.0))
    v = H.venue_and_rest_features(df).orderBy("match_id").collect()
    assert v[3]["home_shots_accuracy_avg"] == pytest.approx(0.33)


def test_market_line_and_potentials(spark):
    df = spark.createDataFrame(
        [(2.0, 80.0, 55.0), (1.25, None, 50.0), (1.01, 80.0, None)], "odds_over25 double, o15_potential double, o25_potential double"
    ).select("*", F.lit(1.0).alias("home_goals"), F.lit(1.0).alias("away_goals"), F.lit(1.0).alias("pre_home_xg"),
             F.lit(1.0).alias("pre_away_xg"))
    out = df.select(*C.market_line_columns(), C.market_goals_from_potentials()).collect()
    assert [round(r["CTMCL"], 6) for r in out][:2] == [2.5, 2.8]
    assert out[0]["avg_goals_market"] == pytest.approx(2.25)
    assert out[1]["avg_goals_market"] is None and out[2]["avg_goals_market"] is None


def _scores(spark, rows):
    schema = ("forecast_id long, model string, home_goals double, away_goals double, total_goals double, CTMCL double, "
              "IP_OVER double, prob_home double, prob_away double, pred_home_goals double, pred_away_goals double")
    df = spark.createDataFrame(rows, schema)
    return G.graded(df.withColumn("pred_total_goals", F.col("pred_home_goals") + F.col("pred_away_goals")))


def test_grading_examples(spark):
    g = _scores(spark, [
        (1, "m", 1.0, 1.0, 2.0, 2.8, 0.8, 0.6, 0.2, 1.30, 1.20),
        (2, "m", 2.0, 1.0, 3.0, 2.8, 0.8, 0.6, 0.2, 2.0, 1.0),
        (3, "m", 2.0, 1.0, 3.0, 2.8, 0.8, None, None, 2.30, 1.25),
    ]).orderBy("forecast_id").collect()
    a = g[0]
    assert (a["pred_home_win"], a["pred_draw"], a["moneyline_prediction"], a["moneyline_result"]) == (1, 1, "HOME", "WRONG")
    assert g[1]["ml_confidence"] == pytest.approx(58.0) and g[1]["ml_confidence_label"] == "MEDIUM"
    assert g[2]["ou_confidence"] == pytest.approx(62.0) and g[2]["ou_confidence_label"] == "HIGH"


def test_delta_of_exactly_two_tenths(spark):
    g = _scores(spark, [(1, "m", 1.0, 1.0, 2.0, 2.5, 0.5, 0.4, 0.3, 1.0, 1.2)])
    g = g.withColumn("prediction_error", F.lit(0.2))
    g = g.select(*[c for c in g.columns if c not in ("delta_bucket",) and not c.startswith("Type")],
                 *G.bucket_columns(F.col("prediction_error")))
    row = g.collect()[0]
    assert row["delta_bucket"] == "0.0-0.2" and row["TypeA"] == "Yes"
    assert MT.error_bucket_report(g).collect()[0]["bucket"] == "TypeB"
    assert MT.type_a_report(g).collect()[0]["type_a_count"] == 1


def test_time_split_of_eleven_rows(spark):
    df = spark.createDataFrame([(i, datetime(2024, 1, 1 + i)) for i in range(11)], "match_id long, date timestamp")
    counts = {r["split"]: r["count"] for r in time_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 6, "validation": 2, "test": 3}


@pytest.mark.parametrize("n, copies", [(0, 1), (1, 1), (2, 1), (47, 1), (47, 3)])
def test_splits_without_positions_are_those_by_position(spark, n, copies):
    rows = [(i, datetime(2024, 1, 1 + i % 7) if i % 9 else None) for i in range(n)] * copies
    df = spark.createDataFrame(rows, "match_id long, date timestamp")
    found, expected = (sorted(map(repr, x.select("match_id", "date", "split").collect()))
                       for x in (with_split(df, rows=10), time_split(df)))
    assert found == expected and len(found) == n * copies


def test_chronological_index_breaks_ties_by_id(spark):
    same = datetime(2024, 1, 1)
    df = spark.createDataFrame([(5, same), (3, same), (9, datetime(2023, 1, 1))], "match_id long, date timestamp")
    assert {r["match_id"]: r["idx"] for r in chronological_index(df).collect()} == {9: 0, 3: 1, 5: 2}


@pytest.mark.parametrize("n,keep_short,expected", [(30, True, 30), (31, True, 1), (30, False, 0)])
def test_skip_warmup(spark, n, keep_short, expected):
    df = spark.createDataFrame([(i, datetime(2024, 1, 1, 0, i)) for i in range(n)], "match_id long, date timestamp")
    assert skip_first(df, 30, keep_all_when_short=keep_short).count() == expected


def test_median_of_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert df.agg(F.median("v")).first()[0] == 2.5


def test_number_parsing_rejects_junk(spark):
    # made-up dirty cells of the kind found in the exports
    cells = ["N/A", "-", "nan", "1d", "2,5", "∞", "1e400", "", "  ", " 2 ", "2.0", "-1", "1.4e12", "TBC", None]
    out = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "c string").select(finite(to_number("c"))).collect()]
    assert out == [None] * 9 + [2.0, 2.0, -1.0, 1.4e12, None, None]


def test_team_names_and_kickoff_text(spark):
    df = spark.createDataFrame(
        [("\tReal Torbøl  ", "Aug 10 2018 - 7:00pm"), ("   ", "aug 10 2018 - 07:05AM"), (None, "Feb 30 2019 - 1:00pm"),
         ("X", "2019-08-10 19:00")],
        "name string, kick string",
    ).select(trim_name("name").alias("n"), kickoff_from_text("kick").alias("k"))
    rows = df.collect()
    assert [r["n"] for r in rows] == ["Real Torbøl", None, None, "X"]
    assert [r["k"] for r in rows] == [datetime(2018, 8, 10, 19, 0), datetime(2018, 8, 10, 7, 5), None, None]


def test_current_ratings_sum_to_the_start(league):
    ratings = {r["team"]: r for r in current_ratings(league).collect()}
    assert sum(r["rating"] for r in ratings.values()) == pytest.approx(3 * 1500, abs=1e-9)
    assert ratings["A"]["matches"] == 6 and ratings["C"]["matches"] == 2
