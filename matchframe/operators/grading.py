"""Per-match grading of goal predictions against results and the market.

All columns are plain expressions over one row: ``ph``, ``pa``, ``pt`` are the
predicted home, away and total goals, ``CTMCL`` the market's total-goals line
and ``IP_OVER`` its implied over probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.scalar import clip, confidence_label

DRAW_MARGIN = 0.15
TOLERANCE = 0.5
# Export error buckets on |total - predicted total|, right-closed, with their upper edges.
BUCKETS = [("0.0-0.2", 0.2), ("0.2-0.4", 0.4), ("0.4-0.6", 0.6), ("0.6-0.8", 0.8), ("0.8-1.0", 1.0), ("1.0+", 100.0)]
TYPE_FLAGS = ["TypeA", "TypeB", "TypeC", "TypeD", "TypeE", "TypeF"]



def _ph() -> Column:
    return F.col("pred_home_goals")


def _pa() -> Column:
    return F.col("pred_away_goals")


def _pt() -> Column:
    return F.col("pred_total_goals")


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0).cast("int")


def over_under_columns() -> list[Column]:
    pred_over = _flag(_pt() > F.col("CTMCL"))
    actual_over = _flag(F.col("total_goals") > F.col("CTMCL"))
    correct = _flag(pred_over == actual_over)
    return [
        pred_over.alias("pred_over_ctmcl"),
        actual_over.alias("actual_over_ctmcl"),
        correct.alias("ou_correct"),
        F.when(pred_over == 1, "OVER").otherwise("UNDER").alias("prediction_label"),
        F.when(correct == 1, "CORRECT").otherwise("WRONG").alias("result"),
    ]


def moneyline_columns() -> list[Column]:
    hg, ag = F.col("home_goals"), F.col("away_goals")
    p_home, p_away = _ph() > _pa(), _pa() > _ph()
    a_home, a_away = hg > ag, ag > hg
    correct = (p_home & a_home) | (p_away & a_away)
    return [
        _flag(p_home).alias("pred_home_win"),
        _flag(p_away).alias("pred_away_win"),
        _flag(F.abs(_ph() - _pa()) < DRAW_MARGIN).alias("pred_draw"),
        _flag(a_home).alias("actual_home_win"),
        _flag(a_away).alias("actual_away_win"),
        _flag(hg == ag).alias("actual_draw"),
        _flag(correct).alias("moneyline_correct"),
        F.when(p_home, "HOME").when(p_away, "AWAY").otherwise("DRAW").alias("moneyline_prediction"),
        F.when(correct, "CORRECT").otherwise("WRONG").alias("moneyline_result"),
    ]


def error_columns(tol: float = TOLERANCE) -> list[Column]:
    home_error = F.abs(F.col("home_goals") - _ph())
    away_error = F.abs(F.col("away_goals") - _pa())
    return [
        home_error.alias("home_error"),
        away_error.alias("away_error"),
        F.abs(F.col("total_goals") - _pt()).alias("prediction_error"),
        F.abs(_pt() - F.col("CTMCL")).alias("diff_from_ctmcl"),
        (_pt() - F.col("CTMCL")).alias("ctmcl_diff"),
        F.abs(_ph() - _pa()).alias("goal_diff_pred"),
        _flag(home_error <= tol).alias("home_accurate"),
        _flag(away_error <= tol).alias("away_accurate"),
    ]


def bucket_columns(delta: Column) -> list[Column]:
    label = F.when(delta < 0, F.lit(None).cast("string"))
    for name, upper in BUCKETS:
        label = label.when(delta <= upper, name)
    label = label.otherwise(F.lit(None).cast("string"))
    flags = [
        F.when(label == name, "Yes").otherwise("No").alias(flag) for (name, _), flag in zip(BUCKETS, TYPE_FLAGS)
    ]
    return [label.alias("delta_bucket"), *flags]


def ou_confidence(pt: Column | None = None) -> Column:
    pt = _pt() if pt is None else pt
    ctmcl, ip = F.col("CTMCL"), F.col("IP_OVER")
    distance = F.least(F.abs(pt - ctmcl) / 1.5, F.lit(1.0))
    agree = (pt > ctmcl) == (ip > 0.5)
    market = F.when(ip.isNull(), F.lit(0.5)).when(agree, 0.5 + F.abs(ip - 0.5)).otherwise(F.lit(0.0))
    return clip(100.0 * (0.6 * distance + 0.4 * market), 0.0, 100.0)


def ml_confidence(ph: Column | None = None, pa: Column | None = None) -> Column:
    ph = _ph() if ph is None else ph
    pa = _pa() if pa is None else pa
    prob_home, prob_away = F.col("prob_home"), F.col("prob_away")
    margin = F.least(F.abs(ph - pa) / 2.0, F.lit(1.0))
    favourite = ((ph > pa) & (prob_home > prob_away)) | ((pa > ph) & (prob_away > prob_home))
    market = (
        F.when(prob_home.isNull() | prob_away.isNull(), F.lit(0.5))
        .when(favourite, 0.5 + 0.5 * F.abs(prob_home - prob_away))
        .otherwise(F.lit(0.0))
    )
    draw = F.when(F.abs(ph - pa) < DRAW_MARGIN, 1.0).otherwise(0.0)
    return clip(100.0 * (0.6 * margin + 0.4 * market - 0.3 * draw), 0.0, 100.0)


def overall_confidence(ou: Column, ml: Column, past_error: Column | None = None) -> Column:
    """The mean of both confidences.  A mean ``past_error`` of the model lowers it, to 0 from two goals on."""
    mean = (ou + ml) / 2.0
    if past_error is not None:
        mean = mean * F.coalesce(F.greatest(F.lit(0.0), 1.0 - past_error / 2.0), F.lit(1.0))
    return clip(mean, 0.0, 100.0)


def confidence_columns() -> list[Column]:
    ou = ou_confidence()
    ml = ml_confidence()
    overall = overall_confidence(ou, ml)
    return [
        ou.alias("ou_confidence"),
        confidence_label(ou).alias("ou_confidence_label"),
        ml.alias("ml_confidence"),
        confidence_label(ml).alias("ml_confidence_label"),
        overall.alias("overall_confidence"),
        confidence_label(overall).alias("overall_confidence_label"),
    ]


def graded(scores: DataFrame) -> DataFrame:
    """Scores plus every grading, error, bucket and confidence column."""
    with_grades = scores.select(
        "*", *over_under_columns(), *moneyline_columns(), *error_columns(), *confidence_columns()
    )
    return with_grades.select("*", *bucket_columns(F.col("prediction_error")))


def with_past_error(scores: DataFrame) -> DataFrame:
    """``scores`` (with ``issued_at``) and ``past_error``: how far off the model had been when it issued each one.

    That is its mean error in total goals over matches of earlier days, of forecasts
    issued before kickoff; null where there are none.  Only totals per model and day
    are put in order, so no model's forecasts meet in one task.  ``scores`` is read
    three times.
    """
    issued, played = F.to_date("issued_at"), F.to_date("date")
    fair = scores.where("issued_at < date").groupBy("model", played.alias("day"))
    days = fair.agg(F.sum(F.abs(F.col("total_goals") - _pt())).alias("error"), F.count("*").alias("n"))
    asked = scores.select("model", issued.alias("day")).distinct()
    earlier = Window.partitionBy("model").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("day", F.unix_date("day"))
    both = days.unionByName(asked.withColumn("day", F.unix_date("day")), allowMissingColumns=True)
    known = both.select("model", "day", (F.sum("error").over(earlier) / F.sum("n").over(earlier)).alias("past_error"))
    known = known.groupBy(F.col("model").alias("_model"), F.col("day").alias("_day")).agg(F.max("past_error").alias("past_error"))
    same = F.col("model").eqNullSafe(F.col("_model")) & (F.unix_date(issued) == F.col("_day"))
    return scores.join(known, same, "left").drop("_model", "_day")
