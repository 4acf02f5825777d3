"""Model fits against independent NumPy solutions of the same objectives."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from matchframe.operators import models as MD

FEATURES = ["f0", "f1", "f2"]


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(7)
    n = 300
    x = rng.normal(size=(n, 3)) * [1.0, 2.0, 0.5] + [0.0, 1.0, 3.0]
    home = rng.poisson(np.exp(0.3 + 0.2 * x[:, 0] - 0.1 * x[:, 1]))
    away = rng.poisson(np.exp(0.1 + 0.1 * x[:, 2]))
    rows = [(float(a), float(b), float(c), float(h), float(w)) for (a, b, c), h, w in zip(x, home, away)]
    df = spark.createDataFrame(rows, "f0 double, f1 double, f2 double, home_goals double, away_goals double")
    weights = {"f0": 2.0, "f1": 1.3}
    scaling = MD.fit_scaling(df, FEATURES, weights)
    z = np.column_stack([(weights.get(f, 1.0) * x[:, i] - scaling.mean[f]) / scaling.scale[f]
                         for i, f in enumerate(FEATURES)])
    return df, scaling, z, {"home": home.astype(float), "away": away.astype(float)}


def test_scaling_is_population_z_score(data):
    _, scaling, z, _ = data
    assert np.allclose(z.mean(0), 0, atol=1e-12) and np.allclose(z.std(0), 1, atol=1e-12)


def test_ridge_matches_closed_form(data):
    df, scaling, z, y = data
    model = MD.fit_ridge(MD.training_moments(df, scaling))
    for t in ("home", "away"):
        zc, yc = z - z.mean(0), y[t] - y[t].mean()
        w = np.linalg.solve(zc.T @ zc + np.eye(3), zc.T @ yc)
        assert np.allclose(model.coef[t], w, atol=1e-9)
        assert model.intercept[t] == pytest.approx(y[t].mean() - z.mean(0) @ w, abs=1e-9)


def _enet_objective(z, y, b, w, alpha, rho):
    r = y - b - z @ w
    return r @ r / (2 * len(y)) + alpha * rho * np.abs(w).sum() + alpha * (1 - rho) * (w @ w) / 2


@pytest.mark.parametrize("fit,rho", [(MD.fit_lasso, 1.0), (MD.fit_elastic_net, 0.5)])
def test_lasso_and_elastic_net_reach_the_optimum(data, fit, rho):
    df, scaling, z, y = data
    model = fit(MD.training_moments(df, scaling))
    rng = np.random.default_rng(0)
    for t in ("home", "away"):
        best = _enet_objective(z, y[t], model.intercept[t], model.coef[t], 0.01, rho)
        for _ in range(200):
            w = model.coef[t] + rng.normal(scale=1e-3, size=3)
            b = y[t].mean() - z.mean(0) @ w
            assert _enet_objective(z, y[t], b, w, 0.01, rho) >= best - 1e-12


def test_poisson_gradient_vanishes(data):
    df, scaling, z, y = data
    model = MD.fit_poisson(df, scaling)
    for t in ("home", "away"):
        eta = model.intercept[t] + z @ model.coef[t]
        mu = np.exp(eta)
        grad_b = np.mean(mu - y[t])
        grad_w = z.T @ (mu - y[t]) / len(y[t]) + 1.0 * model.coef[t]
        assert abs(grad_b) < 1e-8 and np.max(np.abs(grad_w)) < 1e-8


def test_bayesian_ridge_follows_evidence_updates(data):
    df, scaling, z, y = data
    model = MD.fit_bayesian_ridge(MD.training_moments(df, scaling))
    eps, n = 1e-6, len(z)
    for t in ("home", "away"):
        zc, yc = z - z.mean(0), y[t] - y[t].mean()
        s = np.linalg.eigvalsh(zc.T @ zc)
        a, lam, w_old = 1.0 / yc.var(), 1.0, None
        for _ in range(300):
            w = np.linalg.solve(zc.T @ zc + (lam / a) * np.eye(3), zc.T @ yc)
            sse = np.sum((yc - zc @ w) ** 2)
            gamma = np.sum(a * s / (lam + a * s))
            lam = (gamma + 2 * eps) / (w @ w + 2 * eps)
            a = (n - gamma + 2 * eps) / (sse + 2 * eps)
            if w_old is not None and np.abs(w_old - w).sum() < 1e-3:
                break
            w_old = w
        w = np.linalg.solve(zc.T @ zc + (lam / a) * np.eye(3), zc.T @ yc)
        assert np.allclose(model.coef[t], w, atol=1e-8)


def test_predictions_floor_at_zero(spark, data):
    df, scaling, _, _ = data
    model = MD.LinearModel("Neg", {"home": -5.0, "away": 1.0}, {"home": np.zeros(3), "away": np.zeros(3)})
    out = MD.predictions(df.limit(3), [model], scaling, ["f0"]).collect()
    assert all(r["pred_home_goals"] == 0.0 and r["pred_total_goals"] == 1.0 for r in out)


def test_weights_cancel_in_standardisation(spark, data):
    df, scaling, _, _ = data
    plain = MD.fit_scaling(df, FEATURES, {})
    a = df.select(*scaling.z_columns()).collect()
    b = df.select(*plain.z_columns()).collect()
    assert np.allclose(np.array(a, dtype=float), np.array(b, dtype=float), atol=1e-12)


def test_boosted_trees_are_cut_after_the_best_one(data):
    df = data[0]
    # validation goals that no tree explains, so that more trees only fit the training rows
    validation = df.withColumn("home_goals", 6 - F.col("home_goals")).withColumn("away_goals", F.lit(1.0))
    model = MD.fit_boosted_trees(df, validation, FEATURES, trees=25, depth=3, patience=4)
    whole = MD.fit_boosted_trees(df, df.limit(0), FEATURES, trees=25, depth=3)
    rows = df.select(FEATURES).limit(20).collect()
    for side in ("home", "away"):
        kept, full = model.models[side], whole.models[side]
        assert model.info[side]["trees"] == kept.getNumTrees < 25 == full.getNumTrees
        for row in rows:
            x = Vectors.dense(*row)
            first = sum(w * t.predict(x) for t, w in list(zip(full.trees, full.treeWeights))[: kept.getNumTrees])
            assert kept.predict(x) == pytest.approx(first, abs=1e-9)
    scored = MD.tree_predictions(df, model, ["f0"]).first()
    expected = [max(model.models[s].predict(Vectors.dense(*df.first()[:3])), 0.0) for s in ("home", "away")]
    assert [scored.pred_home_goals, scored.pred_away_goals, scored.pred_total_goals] == pytest.approx([*expected, sum(expected)])


def test_sums_of_groups_add_up_to_all_rows(data):
    df, scaling, _, _ = data
    weights = {f: scaling.weight[f] for f in FEATURES}
    df = df.withColumn("f2", F.lit(7.3))  # constant, which rounding must not blow up
    sums = MD.group_sums(df.withColumn("part", (F.col("f0") > 0).cast("int")), "part", FEATURES)
    assert len(sums) == 2
    found, moments = MD.scaled_moments(sum(sums.values()), FEATURES, weights)
    expected = MD.fit_scaling(df, FEATURES, weights)
    assert found.mean == pytest.approx(expected.mean) and found.scale == pytest.approx(expected.scale)
    ridge, whole = MD.fit_ridge(moments), MD.fit_ridge(MD.training_moments(df, expected))
    for t in ("home", "away"):
        assert ridge.intercept[t] == pytest.approx(whole.intercept[t]) and np.allclose(ridge.coef[t], whole.coef[t], atol=1e-9)
