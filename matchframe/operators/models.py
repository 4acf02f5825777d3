"""Goal regressors fitted on the chronological training split.

Every linear model here is fully determined by second moments of the
standardised training matrix, so the cluster does one aggregation of
``(n, Σz, Σzzᵀ, Σy, Σy², Σzy)`` for both targets (a p × p result, p ≤ 40) and
the driver solves the small system:

* ridge ``Σr² + α‖w‖²``: closed form;
* lasso ``Σr²/2n + α‖w‖₁`` and elastic net: cyclic coordinate descent on the
  Gram matrix to 1e-13;
* Bayesian ridge: evidence maximisation on the eigenvalues of ``XᵀX``.

The Poisson GLM ``(1/n)Σ(exp η − yη) + α‖w‖²/2`` has no moment summary, so
each Newton step is one distributed aggregation of gradient and Hessian over
the (checkpointed) training rows.  Boosted trees use MLlib's
``GBTRegressor``.  Intercepts are never penalised; coefficients are on the
standardised scale.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.session import cut_lineage

TARGETS = [("home", "home_goals"), ("away", "away_goals")]


@dataclass(frozen=True)
class Scaling:
    """Static weight, training mean and population deviation per feature."""

    features: list[str]
    weight: dict[str, float]
    mean: dict[str, float]
    scale: dict[str, float]

    def z(self, f: str) -> Column:
        return (F.lit(self.weight[f]) * F.col(f) - F.lit(self.mean[f])) / F.lit(self.scale[f])

    def z_columns(self) -> list[Column]:
        return [self.z(f).alias(f) for f in self.features]


@dataclass
class LinearModel:
    name: str
    intercept: dict[str, float]
    coef: dict[str, np.ndarray]
    link: str = "identity"
    info: dict = field(default_factory=dict)

    def predict(self, scaling: Scaling, target: str) -> Column:
        eta = F.lit(float(self.intercept[target]))
        for f, w in zip(scaling.features, self.coef[target]):
            if w != 0.0:
                eta = eta + F.lit(float(w)) * scaling.z(f)
        return F.exp(eta) if self.link == "log" else eta


def partial_sums(df: DataFrame, columns: list[str], block, size: int) -> np.ndarray:
    """Sum a fixed-length vector statistic over all rows, computed per partition with NumPy.

    ``block(matrix)`` maps an (rows x columns) float block to a length-``size``
    vector; blocks are summed inside each task, the per-task vectors are summed
    by a small ``groupBy`` on the vector index, and only ``size`` numbers reach
    the driver (a tree aggregation, like MLlib's).
    """
    return grouped_sums(df.select(F.lit(0).alias("_group"), *columns), "_group", columns, block, size).get(0, np.zeros(size))


def grouped_sums(df: DataFrame, group: str, columns: list[str], block, size: int) -> dict[int, np.ndarray]:
    """:func:`partial_sums` for each value of the integer column ``group``, of which there must be few."""

    def run(batches):
        sums = {}
        for pdf in batches:
            for key, part in pdf.groupby(group):
                part = block(part[columns].to_numpy(dtype=float))
                sums[key] = sums[key] + part if key in sums else part
        for key, total in sums.items():
            yield pd.DataFrame({"g": np.int64(key), "i": np.arange(size, dtype=np.int32), "v": total})

    parts = df.select(group, *columns).mapInPandas(run, "g long, i int, v double")
    out: dict[int, np.ndarray] = {}
    for row in parts.groupBy("g", "i").agg(F.sum("v").alias("v")).collect():
        out.setdefault(row["g"], np.zeros(size))[row["i"]] = row["v"]
    return out


def fit_scaling(train: DataFrame, features: list[str], weights: dict[str, float] | None = None) -> Scaling:
    """Weights, then training mean and population deviation (scale 1 when 0)."""
    weights = weights or {}
    w = {f: float(weights.get(f, 1.0)) for f in features}
    row = train.agg(
        *[F.avg(F.lit(w[f]) * F.col(f)).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(F.lit(w[f]) * F.col(f)).alias(f"s{i}") for i, f in enumerate(features)],
    ).first()
    mean = {f: float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i, f in enumerate(features)}
    scale = {}
    for i, f in enumerate(features):
        s = row[f"s{i}"]
        scale[f] = float(s) if s not in (None, 0.0) and s > 0 else 1.0
    return Scaling(list(features), w, mean, scale)


def scaling_frame(spark, scaling: Scaling) -> DataFrame:
    rows = [(f, scaling.weight[f], scaling.mean[f], scaling.scale[f]) for f in scaling.features]
    return spark.createDataFrame(rows, "feature string, weight double, mean double, scale double")


@dataclass
class Moments:
    n: int
    mean_z: np.ndarray
    zz: np.ndarray          # centred Σ (z - z̄)(z - z̄)ᵀ
    mean_y: dict[str, float]
    zy: dict[str, np.ndarray]   # centred Σ (z - z̄)(y - ȳ)
    yy: dict[str, float]        # centred Σ (y - ȳ)²


def _sums(features: int):
    """The sums over rows of features and both goals that scaling and linear fits need, and how many they are."""

    def block(m: np.ndarray) -> np.ndarray:
        z, y = m[:, :features], m[:, features:]
        return np.concatenate([
            [len(m)], z.sum(0), (z.T @ z).ravel(), y.sum(0), (y * y).sum(0), (z.T @ y).ravel(),
        ])

    return block, 1 + features + features * features + len(TARGETS) * (2 + features)


def _moments(sums: np.ndarray, p: int) -> Moments:
    n = int(round(sums[0]))
    if n == 0:
        raise ValueError("no training rows")
    k = len(TARGETS)
    sz, zz, sy, syy, szy = np.split(sums[1:], np.cumsum([p, p * p, k, k]))
    zz, szy, mz = zz.reshape(p, p), szy.reshape(p, k), sz / n
    mean_y, zy, yy = {}, {}, {}
    for j, (t, _) in enumerate(TARGETS):
        my = sy[j] / n
        mean_y[t] = my
        zy[t] = szy[:, j] - n * mz * my
        yy[t] = syy[j] - n * my * my
    return Moments(n, mz, zz - n * np.outer(mz, mz), mean_y, zy, yy)


def training_moments(train: DataFrame, scaling: Scaling) -> Moments:
    """One distributed pass over the standardised training rows for both targets' statistics."""
    rows = train.select(*scaling.z_columns(), *[F.col(c).alias(f"_y_{t}") for t, c in TARGETS])
    return _moments(partial_sums(rows, rows.columns, *_sums(len(scaling.features))), len(scaling.features))


def group_sums(df: DataFrame, group: str, features: list[str]) -> dict[int, np.ndarray]:
    """Per ``group`` the sums of unscaled rows.  They can be added up over groups, for :func:`scaled_moments`."""
    return grouped_sums(df, group, [*features, *(c for _, c in TARGETS)], *_sums(len(features)))


def scaled_moments(sums: np.ndarray, features: list[str], weights: dict[str, float] | None = None) -> tuple[Scaling, Moments]:
    """What :func:`fit_scaling` and :func:`training_moments` give for the rows behind ``sums``."""
    m = _moments(sums, len(features))
    w = np.array([float((weights or {}).get(f, 1.0)) for f in features])
    variance = np.diag(m.zz) / m.n
    constant = variance <= 1e-12 * (1 + m.mean_z**2)  # what rounding leaves of a constant column
    scale = np.where(constant, 1.0, np.abs(w) * np.sqrt(np.where(constant, 1.0, variance)))
    named = lambda values: dict(zip(features, map(float, values)))
    factor = w / scale
    zz = m.zz * np.outer(factor, factor)
    zy = {t: c * factor for t, c in m.zy.items()}
    return Scaling(list(features), named(w), named(w * m.mean_z), named(scale)), Moments(
        m.n, np.zeros(len(features)), zz, m.mean_y, zy, m.yy
    )


def _intercept(m: Moments, t: str, w: np.ndarray) -> float:
    return float(m.mean_y[t] - m.mean_z @ w)


def fit_ridge(m: Moments, alpha: float = 1.0) -> LinearModel:
    """Minimise Σr² + α‖w‖²."""
    p = len(m.mean_z)
    coef = {t: np.linalg.solve(m.zz + alpha * np.eye(p), m.zy[t]) for t, _ in TARGETS}
    return LinearModel("Ridge", {t: _intercept(m, t, coef[t]) for t, _ in TARGETS}, coef)


def _coordinate_descent(g: np.ndarray, c: np.ndarray, l1: float, l2: float, tol: float = 1e-13,
                        max_sweeps: int = 200000) -> np.ndarray:
    """argmin ½wᵀGw − cᵀw + l1‖w‖₁ + ½ l2‖w‖² by cyclic coordinate descent."""
    p = len(c)
    w = np.zeros(p)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            denom = g[j, j] + l2
            if denom <= 0:
                new = 0.0
            else:
                rho = c[j] - g[j] @ w + g[j, j] * w[j]
                new = np.sign(rho) * max(abs(rho) - l1, 0.0) / denom
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol:
            break
    return w


def fit_elastic_net(m: Moments, alpha: float = 0.01, l1_ratio: float = 0.5, name: str = "ElasticNet") -> LinearModel:
    """Minimise Σr²/2n + αρ‖w‖₁ + α(1−ρ)‖w‖²/2."""
    g = m.zz / m.n
    coef = {
        t: _coordinate_descent(g, m.zy[t] / m.n, alpha * l1_ratio, alpha * (1.0 - l1_ratio)) for t, _ in TARGETS
    }
    return LinearModel(name, {t: _intercept(m, t, coef[t]) for t, _ in TARGETS}, coef)


def fit_lasso(m: Moments, alpha: float = 0.01) -> LinearModel:
    return fit_elastic_net(m, alpha, 1.0, name="Lasso")


def fit_bayesian_ridge(m: Moments, *, max_iter: int = 300, tol: float = 1e-3, eps: float = 1e-6) -> LinearModel:
    """Ridge whose penalty is learned by evidence maximisation (MacKay 1992)."""
    n = m.n
    s, vecs = np.linalg.eigh(m.zz)
    s = np.clip(s, 0.0, None)
    coef, intercept, info = {}, {}, {}
    for t, _ in TARGETS:
        var_y = m.yy[t] / n
        a = 1.0 / (var_y + np.finfo(float).eps)
        lam = 1.0
        xty = vecs.T @ m.zy[t]

        def solve(lam_, a_):
            w_ = vecs @ (xty / (s + lam_ / a_))
            sse_ = m.yy[t] - 2 * w_ @ m.zy[t] + w_ @ m.zz @ w_
            return w_, max(sse_, 0.0)

        w_old = None
        for it in range(max_iter):
            w, sse = solve(lam, a)
            gamma = float(np.sum(a * s / (lam + a * s)))
            lam = (gamma + 2 * eps) / (float(w @ w) + 2 * eps)
            a = (n - gamma + 2 * eps) / (sse + 2 * eps)
            if w_old is not None and np.sum(np.abs(w_old - w)) < tol:
                break
            w_old = w
        w, _ = solve(lam, a)
        coef[t] = w
        intercept[t] = _intercept(m, t, w)
        info[t] = {"alpha": a, "lambda": lam, "iterations": it + 1}
    return LinearModel("BayesianRidge", intercept, coef, info=info)


def fit_poisson(train: DataFrame, scaling: Scaling, alpha: float = 1.0, *, max_iter: int = 50,
                tol: float = 1e-10, written: bool = False) -> LinearModel:
    """Minimise (1/n)Σ(exp η − yη) + α‖w‖²/2 by damped Newton steps.

    Each step is one aggregation of objective, gradient and Hessian of both
    targets over the training rows, which are written once so the steps
    re-read them instead of recomputing their lineage.  With ``written`` they are
    part of a written table already.
    """
    rows = train.select(*scaling.z_columns(), *[F.col(c) for _, c in TARGETS])
    rows = rows if written else cut_lineage(rows, "poisson_rows")
    p = len(scaling.features)

    cols = list(scaling.features) + [c for _, c in TARGETS]
    k = len(TARGETS)
    per_target = 1 + (p + 1) + (p + 1) * (p + 1)

    def evaluate(params: dict[str, tuple[float, np.ndarray]]):
        theta = [np.concatenate([[params[t][0]], params[t][1]]) for t, _ in TARGETS]

        def block(m: np.ndarray) -> np.ndarray:
            x1 = np.hstack([np.ones((len(m), 1)), m[:, :p]])
            out = []
            for j in range(k):
                y = m[:, p + j]
                eta = x1 @ theta[j]
                mu = np.exp(eta)
                out += [np.array([np.sum(mu - y * eta)]), x1.T @ (mu - y), (x1.T @ (mu[:, None] * x1)).ravel()]
            return np.concatenate(out)

        v = partial_sums(rows, cols, block, k * per_target)
        n = n_rows
        out = {}
        for j, (t, _) in enumerate(TARGETS):
            _, w = params[t]
            base = j * per_target
            obj = v[base] / n + 0.5 * alpha * float(w @ w)
            grad = v[base + 1: base + 2 + p] / n
            grad[1:] += alpha * w
            hess = v[base + 2 + p: base + per_target].reshape(p + 1, p + 1) / n
            hess[1:, 1:] += alpha * np.eye(p)
            out[t] = (obj, grad, hess)
        return out

    means = rows.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(t) for t, c in TARGETS]).first()
    n_rows = means["_n"]
    params = {t: (float(np.log(max(means[t], 1e-12))), np.zeros(p)) for t, _ in TARGETS}
    state = evaluate(params)
    step_scale = {t: 1.0 for t, _ in TARGETS}
    done = {t: False for t, _ in TARGETS}
    for _ in range(max_iter):
        trial = {}
        for t, _ in TARGETS:
            b, w = params[t]
            if done[t]:
                trial[t] = params[t]
                continue
            _, grad, hess = state[t]
            step = np.linalg.solve(hess, grad) * step_scale[t]
            trial[t] = (b - step[0], w - step[1:])
        new_state = evaluate(trial)
        for t, _ in TARGETS:
            if done[t]:
                continue
            moved = max(abs(trial[t][0] - params[t][0]), float(np.max(np.abs(trial[t][1] - params[t][1]))))
            if new_state[t][0] <= state[t][0] + 1e-15:
                params[t], state[t], step_scale[t] = trial[t], new_state[t], 1.0
                if moved < tol or np.max(np.abs(new_state[t][1])) < tol:
                    done[t] = True
            elif step_scale[t] < 1e-8:
                done[t] = True
            else:
                step_scale[t] /= 2
        if all(done.values()):
            break
    return LinearModel(
        "Poisson", {t: params[t][0] for t, _ in TARGETS}, {t: params[t][1] for t, _ in TARGETS}, link="log"
    )


def coefficient_rows(model: LinearModel, scaling: Scaling) -> list[tuple[str, str, float]]:
    rows = []
    for t, _ in TARGETS:
        rows += [(t, f, float(w)) for f, w in zip(scaling.features, model.coef[t])]
        rows.append((t, "intercept", float(model.intercept[t])))
    return rows


def coefficient_frame(spark, model: LinearModel, scaling: Scaling) -> DataFrame:
    return spark.createDataFrame(coefficient_rows(model, scaling), "target string, term string, value double")


def predictions(df: DataFrame, models: list[LinearModel], scaling: Scaling, keep: list[str]) -> DataFrame:
    """One row per (model, input row); each side floored at 0 and summed.

    All models are scored in one pass: each input row expands into one struct
    per model through ``inline``.
    """
    per_model = []
    for m in models:
        ph = F.greatest(m.predict(scaling, "home"), F.lit(0.0))
        pa = F.greatest(m.predict(scaling, "away"), F.lit(0.0))
        per_model.append(F.struct(
            F.lit(m.name).alias("model"), ph.alias("pred_home_goals"), pa.alias("pred_away_goals"),
        ))
    out = df.select(*keep, F.inline(F.array(*per_model)))
    return out.withColumn("pred_total_goals", F.col("pred_home_goals") + F.col("pred_away_goals"))


@dataclass
class TreeModel:
    name: str
    models: dict
    features: list[str]
    info: dict


def first_trees(model: GBTRegressionModel, n: int) -> GBTRegressionModel:
    """The ensemble of the first ``n`` trees of ``model``, which boosting would have stopped at."""
    whole, jvm = model._java_obj, SparkSession.active()._jvm
    trees, weights = whole.trees()[:n], whole.treeWeights()[:n]
    cut = jvm.org.apache.spark.ml.regression.GBTRegressionModel(model.uid, trees, weights, model.numFeatures)
    return GBTRegressionModel(cut).setFeaturesCol(model.getFeaturesCol())


def fit_boosted_trees(train: DataFrame, validation: DataFrame, features: list[str], *, trees: int = 100,
                      depth: int = 5, rate: float = 0.1, sampling: float = 0.8, patience: int = 10,
                      seed: int = 42) -> TreeModel:
    """MLlib gradient-boosted trees on unscaled features with early stopping.

    The validation error after each tree comes from ``evaluateEachIteration``;
    the first tree count after which ``patience`` further trees bring no
    better validation MAE is kept, and the later trees are cut off.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    tr = assembler.transform(train)
    va = assembler.transform(validation)
    fitted, info = {}, {}
    for t, ycol in TARGETS:
        full = GBTRegressor(
            featuresCol="_features", labelCol=ycol, maxIter=trees, maxDepth=depth, stepSize=rate,
            subsamplingRate=sampling, featureSubsetStrategy=str(sampling), seed=seed, lossType="squared",
        ).fit(tr)
        curve = full.evaluateEachIteration(va, "absolute") if va.take(1) else []
        best_n, best_err = trees, float("inf")
        for i, err in enumerate(curve, start=1):
            if err < best_err:
                best_n, best_err = i, err
            elif i - best_n >= patience:
                break
        fitted[t] = first_trees(full, best_n)
        info[t] = {"trees": best_n, "validation_mae": best_err if curve else None}
    return TreeModel("BoostedTrees", fitted, features, info)


def tree_predictions(df: DataFrame, model: TreeModel, keep: list[str]) -> DataFrame:
    vec = VectorAssembler(inputCols=model.features, outputCol="_features", handleInvalid="keep").transform(df)
    home = model.models["home"].setPredictionCol("_ph").transform(vec)
    both = model.models["away"].setPredictionCol("_pa").transform(home)
    ph = F.greatest(F.col("_ph"), F.lit(0.0))
    pa = F.greatest(F.col("_pa"), F.lit(0.0))
    return both.select(
        *keep, F.lit(model.name).alias("model"), ph.alias("pred_home_goals"), pa.alias("pred_away_goals"),
        (ph + pa).alias("pred_total_goals"),
    )
