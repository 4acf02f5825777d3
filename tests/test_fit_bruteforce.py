"""Coefficient jobs on the test tables against NumPy on the same training rows."""

from __future__ import annotations

import numpy as np
import pytest

from matchframe.plans import queries as Q
from matchframe.plans.reference_sql import BASE_B, REFERENCE_SQL
from tests.compare import duck

FEATURES = ["CTMCL", "avg_goals_market", "pre_home_xg", "pre_away_xg", "pre_match_home_ppg", "pre_match_away_ppg",
            "o25_potential", "o35_potential", "odds_ft_1_prob", "odds_ft_2_prob"]
NAMES = ["CTMCL", "avg_goals_market", "team_a_xg_prematch", "team_b_xg_prematch", "pre_match_home_ppg",
         "pre_match_away_ppg", "o25_potential", "o35_potential", "odds_ft_1_prob", "odds_ft_2_prob"]
WEIGHTS = [2.0, 1.4, 1.3, 1.3, 1.2, 1.2, 1.1, 1.0, 1.3, 1.3]


def _training(folder):
    split_sql = REFERENCE_SQL["time_split"].replace("SELECT match_id, pos, split FROM s", "")
    sql = f"{split_sql} SELECT {', '.join(FEATURES)}, home_goals, away_goals FROM s WHERE split = 'train'"
    assert sql.startswith(BASE_B[:20])
    m = np.array(duck(folder).execute(sql).fetchall(), dtype=float)
    x = m[:, :10] * WEIGHTS
    scale = x.std(0)
    scale[scale == 0] = 1.0
    z = (x - x.mean(0)) / scale
    return z, {"home": m[:, 10], "away": m[:, 11]}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ridge_on_test_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    z, y = _training(folder)
    got = {(r["target"], r["term"]): r["value"] for r in Q.fit_ridge(spark, folder).collect()}
    for t in ("home", "away"):
        zc, yc = z - z.mean(0), y[t] - y[t].mean()
        w = np.linalg.solve(zc.T @ zc + np.eye(10), zc.T @ yc)
        assert np.allclose([got[(t, n)] for n in NAMES], w, atol=1e-8)
        assert got[(t, "intercept")] == pytest.approx(y[t].mean() - z.mean(0) @ w, abs=1e-8)


def test_poisson_on_test_tables(spark, small):
    z, y = _training(small)
    got = {(r["target"], r["term"]): r["value"] for r in Q.fit_poisson(spark, small).collect()}
    for t in ("home", "away"):
        w = np.array([got[(t, n)] for n in NAMES])
        mu = np.exp(got[(t, "intercept")] + z @ w)
        assert abs(np.mean(mu - y[t])) < 1e-7
        assert np.max(np.abs(z.T @ (mu - y[t]) / len(mu) + w)) < 1e-7
