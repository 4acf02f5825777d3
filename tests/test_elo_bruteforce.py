"""Elo and current ratings equal a plain sequential fold over the cleaned rows."""

from __future__ import annotations

import pytest

from matchframe.plans import queries as Q
from matchframe.plans.reference_sql import BASE_B
from tests.compare import duck


def _fold(rows):
    ratings, pre = {}, {}
    for mid, home, away, hg, ag in rows:
        rh, ra = ratings.get(home, 1500.0), ratings.get(away, 1500.0)
        pre[mid] = (rh, ra)
        s = 1.0 if hg > ag else 0.5 if hg == ag else 0.0
        delta = 20.0 * (s - 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0)))
        ratings[home] = rh + delta
        ratings[away] = ratings.get(away, 1500.0) - delta
    return pre, ratings


@pytest.mark.parametrize("which", ["small", "odd"])
def test_elo_equals_sequential_fold(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duck(folder).execute(
        f"{BASE_B} SELECT match_id, home_team, away_team, home_goals, away_goals FROM clean ORDER BY date, match_id"
    ).fetchall()
    pre, final = _fold(rows)
    got = {r["match_id"]: (r["home_elo"], r["away_elo"]) for r in Q.elo_ratings(spark, folder).collect()}
    assert set(got) == set(pre)
    for mid, (h, a) in pre.items():
        assert got[mid][0] == pytest.approx(h, abs=1e-9) and got[mid][1] == pytest.approx(a, abs=1e-9)
    current = {r["team"]: r["rating"] for r in Q.team_ratings(spark, folder).collect()}
    assert current.keys() == final.keys()
    for team, rating in final.items():
        assert current[team] == pytest.approx(rating, abs=1e-9)


def test_pooled_fold_equals_single_pass(spark, small):
    from matchframe.operators.elo import elo_ratings
    from matchframe.plans.matches import clean_matches_b

    clean = clean_matches_b(spark, small)
    single = sorted(elo_ratings(clean).collect())
    pooled = sorted(elo_ratings(clean, pool_min_rows=0, partitions=4).collect())
    assert single == pooled
