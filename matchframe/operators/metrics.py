"""Per-model evaluation of graded predictions.

Every report is a ``groupBy('model')`` (or model and band) over the graded
rows: partial aggregation on the map side, so a model holding most of the
forecasts is still combined in parallel.  Reports over "every bucket / label"
left-join a tiny dimension so empty bands still appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.grading import BUCKETS, DRAW_MARGIN
from matchframe.operators.stats import exact_median

OU_CHANCE = 0.5
ML_CHANCE = 0.333  # the three-way chance level, as the literal 0.333
TYPE_A_MAX_ERROR = 0.2
CONFIDENCE_LABELS = ["VERY HIGH", "HIGH", "MEDIUM", "LOW", "VERY LOW"]
# Left-closed report buckets on the total-goals error: (name, lower, upper).
REPORT_BUCKETS = [
    ("TypeA", 0.0, 0.2), ("TypeB", 0.2, 0.4), ("TypeC", 0.4, 0.6), ("TypeD", 0.6, 0.8), ("TypeE", 0.8, 1.0),
    ("TypeF", 1.0, 100.0),
]

__all__ = ["DRAW_MARGIN"]


def _mae(pred: str, actual: str) -> Column:
    return F.avg(F.abs(F.col(pred) - F.col(actual)))


def _rmse(pred: str, actual: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.col(pred) - F.col(actual), 2)))


def _r2(pred: str, actual: str) -> Column:
    sse = F.sum(F.pow(F.col(pred) - F.col(actual), 2))
    sst = F.var_pop(actual) * F.count(actual)
    return F.when(sst > 0, 1 - sse / sst).when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))


TARGETS = [("home", "pred_home_goals", "home_goals"), ("away", "pred_away_goals", "away_goals"),
           ("total", "pred_total_goals", "total_goals")]


def regression_metrics(g: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for t, p, a in TARGETS:
        aggs += [_mae(p, a).alias(f"{t}_mae"), _rmse(p, a).alias(f"{t}_rmse"), _r2(p, a).alias(f"{t}_r2")]
    return g.groupBy("model").agg(*aggs)


def prediction_bias(g: DataFrame) -> DataFrame:
    per = g.groupBy("model").agg(
        *[F.avg(p).alias(f"{t}_p") for t, p, _ in TARGETS], *[F.avg(a).alias(f"{t}_a") for t, _, a in TARGETS]
    )
    rows = F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"{t}_p").alias("mean_pred"), F.col(f"{t}_a").alias("mean_actual"))
        for t, _, _ in TARGETS
    ])
    return per.select("model", F.inline(rows)).withColumn("bias", F.col("mean_pred") - F.col("mean_actual"))


def tolerance_accuracy(g: DataFrame, tol: float = 0.5) -> DataFrame:
    return g.groupBy("model").agg(
        F.avg(F.when(F.col("home_error") <= tol, 1.0).otherwise(0.0)).alias("home_acc_05"),
        F.avg(F.when(F.col("away_error") <= tol, 1.0).otherwise(0.0)).alias("away_acc_05"),
    )


def over_under_accuracy(g: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return g.groupBy("model").agg(
        F.avg("ou_correct").alias("ou_accuracy"),
        F.sum("pred_over_ctmcl").cast("long").alias("pred_over"),
        F.sum("actual_over_ctmcl").cast("long").alias("actual_over"),
        (F.sum("pred_over_ctmcl") / n).alias("pred_over_share"),
        (F.sum("actual_over_ctmcl") / n).alias("actual_over_share"),
    ).select(
        "model", "ou_accuracy", ((F.col("ou_accuracy") - OU_CHANCE) * 100).alias("ou_edge"),
        "pred_over", "actual_over", "pred_over_share", "actual_over_share",
    )


def over_under_confusion(g: DataFrame) -> DataFrame:
    p, a = F.col("pred_over_ctmcl") == 1, F.col("actual_over_ctmcl") == 1
    c = g.groupBy("model").agg(
        F.count_if(p & a).alias("tp"), F.count_if(p & ~a).alias("fp"),
        F.count_if(~p & ~a).alias("tn"), F.count_if(~p & a).alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    called = (tp + fp) > 0
    precision = F.when(called, tp / (tp + fp))
    recall = F.when(called, F.when((tp + fn) > 0, tp / (tp + fn)).otherwise(F.lit(0.0)))
    f1 = F.when(called, F.when((precision + recall) > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0)))
    return c.select(
        "model", *[F.col(x).cast("long").alias(x) for x in ("tp", "fp", "tn", "fn")],
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
    )


def moneyline_accuracy(g: DataFrame) -> DataFrame:
    return g.groupBy("model").agg(
        F.avg("moneyline_correct").alias("ml_accuracy"),
        *[F.sum(c).cast("long").alias(o) for c, o in (
            ("pred_home_win", "pred_home_wins"), ("pred_away_win", "pred_away_wins"),
            ("actual_home_win", "actual_home_wins"), ("actual_away_win", "actual_away_wins"),
            ("actual_draw", "actual_draws"))],
    ).select(
        "model", "ml_accuracy", ((F.col("ml_accuracy") - ML_CHANCE) * 100).alias("ml_edge"),
        "pred_home_wins", "pred_away_wins", "actual_home_wins", "actual_away_wins", "actual_draws",
    )


def error_distribution(g: DataFrame) -> DataFrame:
    basic = g.groupBy("model").agg(
        F.avg("prediction_error").alias("avg_error"),
        F.stddev_pop("prediction_error").alias("std_error"),
        F.min("prediction_error").alias("min_error"),
        F.max("prediction_error").alias("max_error"),
    )
    med = exact_median(g, ["model"], "prediction_error").withColumnRenamed("median", "median_error")
    return basic.join(F.broadcast(med), "model", "left").select(
        "model", "avg_error", "median_error", "std_error", "min_error", "max_error"
    )


def error_percentiles_approx(g: DataFrame, accuracy: int = 10000) -> DataFrame:
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    per = g.groupBy("model").agg(F.percentile_approx("prediction_error", qs, accuracy).alias("_v"))
    return per.select("model", F.posexplode("_v").alias("_i", "value")).select(
        "model", ((F.col("_i") + 1) / 10.0).alias("quantile"), "value"
    )


def _report_bucket(delta: Column) -> Column:
    expr = None
    for name, lo, hi in REPORT_BUCKETS:
        cond = (delta >= lo) & (delta < hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def _share_of_model(count_col: str = "count") -> Column:
    return F.lit(100.0) * F.col(count_col) / F.col("_n")


def _with_model_rows(g: DataFrame, per: DataFrame) -> DataFrame:
    n = g.groupBy("model").agg(F.count(F.lit(1)).alias("_n"))
    return per.join(n, "model")


def error_bucket_report(g: DataFrame) -> DataFrame:
    b = g.withColumn("bucket", _report_bucket(F.col("prediction_error")))
    per = b.where(F.col("bucket").isNotNull()).groupBy("model", "bucket").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("ou_correct").alias("ou_accuracy"),
        F.avg("moneyline_correct").alias("ml_accuracy"),
        F.avg("CTMCL").alias("mean_ctmcl"),
        F.avg("prediction_error").alias("mean_delta"),
    )
    return _with_model_rows(g, per).select(
        "model", "bucket", "count", _share_of_model().alias("pct"), "ou_accuracy", "ml_accuracy", "mean_ctmcl",
        "mean_delta",
    )


def type_a_report(g: DataFrame) -> DataFrame:
    is_a = F.col("prediction_error") <= TYPE_A_MAX_ERROR
    per = g.groupBy("model").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_a).alias("type_a_count"),
        F.avg(F.when(is_a, F.col("ou_correct"))).alias("_acc"),
        F.avg(F.when(is_a, F.col("prediction_error"))).alias("type_a_mean_delta"),
    )
    return per.select(
        "model", F.col("type_a_count").cast("long").alias("type_a_count"),
        (F.lit(100.0) * F.col("type_a_count") / F.col("_n")).alias("type_a_pct"),
        F.coalesce("_acc", F.lit(0.0)).alias("type_a_ou_accuracy"),
        "type_a_mean_delta",
    )


def _every(values: list[str], name: str) -> Column:
    """One output row per listed label (a generator, so empty labels still appear)."""
    return F.explode(F.array(*[F.lit(v) for v in values])).alias(name)


def bucket_distribution(g: DataFrame) -> DataFrame:
    models = g.groupBy("model").agg(F.count(F.lit(1)).alias("_n"))
    grid = models.select("model", "_n", _every([b for b, _ in BUCKETS], "delta_bucket"))
    counts = g.where(F.col("delta_bucket").isNotNull()).groupBy("model", "delta_bucket").agg(
        F.count(F.lit(1)).alias("count")
    )
    out = grid.join(counts, ["model", "delta_bucket"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("long")
    )
    return out.select("model", "delta_bucket", "count", (F.lit(100.0) * F.col("count") / F.col("_n")).alias("pct"))


def confidence_summary(g: DataFrame) -> DataFrame:
    models = g.groupBy("model").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("ou_confidence").alias("mean_ou_confidence"),
        F.avg("ml_confidence").alias("mean_ml_confidence"),
        F.avg("overall_confidence").alias("mean_overall_confidence"),
    )
    grid = models.select("*", _every(CONFIDENCE_LABELS, "label"))
    counts = g.groupBy("model", F.col("overall_confidence_label").alias("label")).agg(F.count(F.lit(1)).alias("count"))
    out = grid.join(counts, ["model", "label"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    return out.select(
        "model", "label", "count", (F.lit(100.0) * F.col("count") / F.col("_n")).alias("pct"),
        "mean_ou_confidence", "mean_ml_confidence", "mean_overall_confidence",
    )


def confidence_bands(g: DataFrame) -> DataFrame:
    """One grouping-sets aggregate: (model, band) and (model) as band 'overall'."""
    c = F.col("overall_confidence")
    banded = g.withColumn("band", F.when(c >= 75, "high").when(c >= 50, "medium").when(c < 50, "low"))
    agg = banded.groupingSets([["model", "band"], ["model"]], "model", "band").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("home_accurate").alias("home_accuracy"),
        F.avg("away_accurate").alias("away_accuracy"),
        F.avg("ou_correct").alias("ou_accuracy"),
        F.avg("moneyline_correct").alias("ml_accuracy"),
        F.grouping("band").alias("_all"),
    )
    kept = agg.where((F.col("_all") == 1) | F.col("band").isNotNull())
    return kept.select(
        "model", F.when(F.col("_all") == 1, "overall").otherwise(F.col("band")).alias("band"),
        F.col("count").cast("long").alias("count"), "home_accuracy", "away_accuracy", "ou_accuracy", "ml_accuracy",
    )


def confidence_cohorts(g: DataFrame) -> DataFrame:
    c = F.col("overall_confidence")
    member = F.array(
        F.when(c >= 60, F.lit("high_60")), F.when(c >= 75, F.lit("very_high_75")), F.when(c < 45, F.lit("low_45"))
    )
    exploded = g.select("model", "ou_correct", "moneyline_correct", "overall_confidence",
                        F.explode(F.array_compact(member)).alias("cohort"))
    per = exploded.groupBy("model", "cohort").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("ou_correct").alias("ou_accuracy"),
        F.avg("moneyline_correct").alias("ml_accuracy"),
        F.avg("overall_confidence").alias("mean_confidence"),
    )
    return _with_model_rows(g, per).select(
        "model", "cohort", F.col("count").cast("long").alias("count"), _share_of_model().alias("pct"),
        "ou_accuracy", "ml_accuracy", "mean_confidence",
    )


def confidence_calibration(g: DataFrame) -> DataFrame:
    c = F.col("overall_confidence")
    band = (F.when((c >= 0) & (c < 45), "0-45%").when((c >= 45) & (c < 60), "45-60%")
            .when((c >= 60) & (c < 75), "60-75%").when((c >= 75) & (c < 100), "75-100%"))
    return g.withColumn("band", band).where(F.col("band").isNotNull()).groupBy("model", "band").agg(
        F.count(F.lit(1)).alias("count"), F.avg("ou_correct").alias("ou_accuracy")
    )


def compare_models(g: DataFrame) -> DataFrame:
    is_a = F.col("prediction_error") <= TYPE_A_MAX_ERROR
    per = g.groupBy("model").agg(
        _mae("pred_total_goals", "total_goals").alias("total_mae"),
        _rmse("pred_total_goals", "total_goals").alias("total_rmse"),
        _r2("pred_total_goals", "total_goals").alias("total_r2"),
        _mae("pred_home_goals", "home_goals").alias("home_mae"),
        _mae("pred_away_goals", "away_goals").alias("away_mae"),
        F.avg(F.when(F.col("home_error") <= 0.5, 1.0).otherwise(0.0)).alias("home_acc_05"),
        F.avg(F.when(F.col("away_error") <= 0.5, 1.0).otherwise(0.0)).alias("away_acc_05"),
        F.avg("ou_correct").alias("ou_accuracy"),
        F.avg("moneyline_correct").alias("ml_accuracy"),
        F.avg("prediction_error").alias("avg_error"),
        F.count_if(is_a).cast("long").alias("type_a_count"),
        F.coalesce(F.avg(F.when(is_a, F.col("ou_correct"))), F.lit(0.0)).alias("type_a_accuracy"),
    )
    med = exact_median(g, ["model"], "prediction_error").withColumnRenamed("median", "median_error")
    return per.join(F.broadcast(med), "model", "left").select(
        "model", "total_mae", "total_rmse", "total_r2", "home_mae", "away_mae", "home_acc_05", "away_acc_05",
        "ou_accuracy", ((F.col("ou_accuracy") - OU_CHANCE) * 100).alias("ou_edge"),
        "ml_accuracy", ((F.col("ml_accuracy") - ML_CHANCE) * 100).alias("ml_edge"),
        "avg_error", "median_error", "type_a_count", "type_a_accuracy",
    )


def rank_by(per_model: DataFrame, value: str) -> DataFrame:
    """Rank 1.. by ``value`` ascending, ties to the earlier model name (one row per model)."""
    w = Window.partitionBy(F.lit(0)).orderBy(F.col(value).asc_nulls_last(), F.col("model").asc())
    return per_model.select("model", F.row_number().over(w).cast("int").alias("rank"), value)


def rank_models(comparison: DataFrame) -> DataFrame:
    return rank_by(comparison.select("model", "total_mae"), "total_mae")


def champion_model(comparison: DataFrame) -> DataFrame:
    return rank_models(comparison).where(F.col("rank") == 1)


LEADER_CATEGORIES = ["ou_accuracy", "ml_accuracy", "home_acc_05", "away_acc_05", "type_a_count"]


def category_leaders(comparison: DataFrame, categories: list[str] = LEADER_CATEGORIES) -> DataFrame:
    ranked = comparison.join(rank_models(comparison).select("model", "rank"), "model")
    long = ranked.select(
        "model", "rank", *[F.col(c).cast("double").alias(c) for c in categories]
    ).unpivot(["model", "rank"], categories, "category", "value")
    best = long.groupBy("category").agg(F.max(F.struct(F.col("value"), -F.col("rank"), F.col("model"))).alias("_b"))
    return best.select("category", F.col("_b.model").alias("model"), F.col("_b.value").alias("value"))


def output_manifest(g: DataFrame, files: DataFrame) -> DataFrame:
    is_a = F.col("TypeA") == "Yes"
    per = g.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_a).alias("type_a_count"),
        F.coalesce(F.avg(F.when(is_a, F.col("ou_correct"))), F.lit(0.0)).alias("type_a_ou_accuracy"),
    )
    return per.join(files, "model", "left").select(
        "model", "file", F.col("rows").cast("long"), F.col("type_a_count").cast("long"), "type_a_ou_accuracy"
    )
