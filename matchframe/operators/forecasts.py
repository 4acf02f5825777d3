"""Model goal forecasts attached to their cleaned matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_COLUMNS = [
    "forecast_id", "model", "match_id", "date", "league", "home_team", "away_team", "home_goals", "away_goals",
    "total_goals", "CTMCL", "IP_OVER", "prob_home", "prob_away", "pred_home_goals", "pred_away_goals",
    "pred_total_goals",
]


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One forecast per (model, line): the latest issue, ties to the larger forecast_id.

    A ``max(struct)`` aggregate rather than a window: it combines on the map
    side, so a model or line with very many reissues never lands whole in one
    task.
    """
    usable = forecasts.where(F.col("pred_home_goals").isNotNull() & F.col("pred_away_goals").isNotNull())
    best = usable.groupBy("model", "line_no").agg(
        F.max(F.struct("issued_at", "forecast_id", "pred_home_goals", "pred_away_goals")).alias("_b")
    )
    return best.select(
        F.col("_b.forecast_id").alias("forecast_id"),
        F.col("_b.issued_at").alias("issued_at"),
        "model",
        "line_no",
        F.col("_b.pred_home_goals").alias("raw_home"),
        F.col("_b.pred_away_goals").alias("raw_away"),
    )


def forecast_scores(forecasts: DataFrame, clean_matches: DataFrame, issued: bool = False) -> DataFrame:
    """Counted forecasts joined to their match; predictions floored at zero.  ``issued`` adds ``issued_at``."""
    latest = latest_forecasts(forecasts)
    matches = clean_matches.select(
        "match_id", "date", "league", "home_team", "away_team", "home_goals", "away_goals", "total_goals",
        "CTMCL", "IP_OVER",
        F.col("odds_ft_home_team_win_prob").alias("prob_home"),
        F.col("odds_ft_away_team_win_prob").alias("prob_away"),
    )
    joined = latest.join(matches, latest["line_no"] == matches["match_id"])
    ph = F.greatest(F.col("raw_home"), F.lit(0.0))
    pa = F.greatest(F.col("raw_away"), F.lit(0.0))
    return joined.select(
        *[c for c in SCORE_COLUMNS if c not in ("pred_home_goals", "pred_away_goals", "pred_total_goals")],
        ph.alias("pred_home_goals"),
        pa.alias("pred_away_goals"),
        (ph + pa).alias("pred_total_goals"),
        *(["issued_at"] if issued else []),
    )
