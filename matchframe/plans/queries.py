"""Named jobs over a folder of landed tables.

Each public function takes ``(spark, folder)`` and returns a lazy
``DataFrame`` (jobs that must write tables write them and return the written
table).  They are thin compositions of :mod:`matchframe.operators`; the
docstring of each says what the job answers.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.scalar import confidence_label
from matchframe.operators import canonical as C
from matchframe.operators import feed as FD
from matchframe.operators import cleaning as CL
from matchframe.operators import grading as G
from matchframe.operators import history as H
from matchframe.operators import metrics as MT
from matchframe.operators import models as MD
from matchframe.operators.elo import current_ratings
from matchframe.operators.elo import elo_ratings as _elo
from matchframe.operators.forecasts import forecast_scores as _forecast_scores
from matchframe.operators.ordering import chronological_index as _chrono
from matchframe.operators.ordering import first_rows, skip_first
from matchframe.operators.ordering import time_split as _time_split
from matchframe.operators.ordering import with_split
from matchframe.plans import matches as M
from matchframe.plans import pipeline as P
from matchframe.session import cut_lineage, run_dir
from matchframe.sources.feed import explode_documents
from matchframe.sources.feed import feed_records as _feed_records
from matchframe.sources.tables import read_table
from matchframe.streaming.feed_stream import run_until_caught_up, start_feed_stream

# ---------------------------------------------------------------- raw and canonical


def canonical_matches_b(spark: SparkSession, folder: str) -> DataFrame:
    """Every layout B line as a typed canonical match; nothing dropped."""
    return M.canonical_b(M.raw_matches_b(spark, folder))


def canonical_matches_a(spark: SparkSession, folder: str) -> DataFrame:
    """Every layout A line as a typed canonical match; nothing dropped."""
    return M.canonical_a(M.raw_matches_a(spark, folder))


def market_line(spark: SparkSession, folder: str) -> DataFrame:
    """Match totals and the total-goals line implied by the over-2.5 odds, per layout B line."""
    read = ["home_goals", "away_goals", "pre_home_xg", "pre_away_xg", "odds_over25"]
    return M.canonical_b(M.raw_matches_b(spark, folder), read).select("match_id", *C.market_line_columns())


def implied_win_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Implied home / draw / away win probabilities (margin kept), per layout B line."""
    canon = M.canonical_b(M.raw_matches_b(spark, folder), C.WIN_ODDS)
    return canon.select("match_id", *C.win_probability_columns())


def market_goals_from_potentials(spark: SparkSession, folder: str) -> DataFrame:
    """Market goal expectation from the over-1.5 and over-2.5 potentials, per layout B line."""
    canon = M.canonical_b(M.raw_matches_b(spark, folder), ["o15_potential", "o25_potential"])
    return canon.select("match_id", C.market_goals_from_potentials())


def fill_optional_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Layout B potentials, attacks and penalties with their defaults filled."""
    canon = M.canonical_b(M.raw_matches_b(spark, folder), [*C.POTENTIALS, *C.OPTIONAL_COUNTS])
    filled = C.fill_optional_stats(canon)
    return filled.select("match_id", *C.POTENTIALS, *[
        f"{s}_{c}" for s in ("home", "away") for c in ("attacks", "dangerous_attacks", "penalties_won")
    ])


def first_lines_in_file_order(spark: SparkSession, folder: str, n: int = 20000) -> DataFrame:
    """The first ``n`` layout B lines in file order, untouched (the optional input cap)."""
    return first_rows(M.raw_matches_b(spark, folder), n, "line_no")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count per canonical layout B column, and in total, before any filtering."""
    canon = canonical_matches_b(spark, folder)
    return CL.null_profile(canon, [c for c in canon.columns if c != "match_id"])


# ---------------------------------------------------------------- cleaning


def reject_reasons_b(spark: SparkSession, folder: str) -> DataFrame:
    """First strict cleaning rule each layout B line fails (NULL when kept)."""
    return M.judged_b(M.raw_matches_b(spark, folder)).select("match_id", "reject_reason")


def reject_reasons_a(spark: SparkSession, folder: str) -> DataFrame:
    """First strict cleaning rule each layout A line fails (NULL when kept)."""
    return M.judged_a(M.raw_matches_a(spark, folder)).select("match_id", "reject_reason")


def cleaning_ledger_b(spark: SparkSession, folder: str) -> DataFrame:
    """Drop ledger of strict layout B cleaning: lines per rule, and lines kept."""
    return CL.cleaning_ledger(reject_reasons_b(spark, folder))


def cleaning_ledger_a(spark: SparkSession, folder: str) -> DataFrame:
    """Drop ledger of strict layout A cleaning."""
    return CL.cleaning_ledger(reject_reasons_a(spark, folder))


def _write_clean(spark: SparkSession, judged: DataFrame, finish, job: str) -> DataFrame:
    """Parse once: the judged lines are written, then the table and the ledger are derived from them."""
    out = run_dir(spark, job)
    judged.write.mode("errorifexists").parquet(f"{out}/judged")
    lines = spark.read.parquet(f"{out}/judged")
    finish(lines.where(F.col("reject_reason").isNull())).write.mode("errorifexists").parquet(f"{out}/matches")
    CL.cleaning_ledger(lines.select("reject_reason")).coalesce(1).write.mode("errorifexists").parquet(f"{out}/ledger")
    return spark.read.parquet(f"{out}/matches")


def clean_matches_b(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly cleaned layout B matches with market columns, written with their drop ledger."""
    return _write_clean(spark, M.judged_b(M.raw_matches_b(spark, folder)), M.finish_clean_b, "clean_matches_b")


def clean_matches_a(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly cleaned layout A matches with the market line, written with their drop ledger."""
    return _write_clean(spark, M.judged_a(M.raw_matches_a(spark, folder)), M.finish_clean_a, "clean_matches_a")


def target_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of goals right after the goal checks of strict layout B cleaning."""
    judged = M.judged_b(M.raw_matches_b(spark, folder))
    early = ["invalid_dates", "missing_goals", "negative_goals"]
    passed = judged.where(F.col("reject_reason").isNull() | ~F.col("reject_reason").isin(early))
    return CL.target_summary(passed)


def market_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The market total-goals line right after the over-odds checks of strict layout B cleaning."""
    judged = M.judged_b(M.raw_matches_b(spark, folder))
    names = CL.rule_names("b")
    early = names[: names.index("invalid_ctmcl") + 1]
    passed = judged.where(F.col("reject_reason").isNull() | ~F.col("reject_reason").isin(early))
    return CL.market_line_summary(passed)


def essentials_filter_top6(spark: SparkSession, folder: str) -> DataFrame:
    """The six-model profile's lighter filter on layout A: kept true / false per line."""
    canon = C.with_market_columns(canonical_matches_a(spark, folder), "a")
    return canon.select("match_id", CL.essentials_kept(canon).alias("kept"))


# ---------------------------------------------------------------- history of cleaned layout B matches


def _clean_b(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Cleaned layout B matches, written once: history jobs read them from many branches.

    With ``columns`` only those are read and written, besides ``match_id`` and ``date``.
    """
    return cut_lineage(M.clean_matches_b(spark, folder, ["match_id", "date", *columns] if columns else None), "clean_b")


RESULT = ["home_team", "away_team", "home_goals", "away_goals"]
EXPECTED = ["pre_home_xg", "pre_away_xg"]


VENUE_COLUMNS = [
    f"{s}_{c}" for s in ("home", "away") for c in (
        "xg_avg", "goals_avg", "goals_conceded_avg", "shots_avg", "shots_on_target_avg", "corners_avg",
        "yellow_cards_avg", "red_cards_avg", "total_cards_avg", "attacks_avg", "dangerous_attacks_avg",
        "penalties_won_avg")
]
RECENT_COLUMNS = [
    f"{s}_{c}" for s in ("home", "away") for c in (
        "xg_recent", "recent_goals", "recent_conceded", "corners_recent", "dangerous_attacks_recent", "xg_momentum")
]
H2H_COLUMNS = [
    "h2h_home_wins", "h2h_away_wins", "h2h_draws", "h2h_matches_played", "h2h_home_goals_avg",
    "h2h_away_goals_avg", "h2h_total_goals_avg",
]


def venue_history_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Each side's means over its earlier matches at the same venue (NULL with fewer than 3)."""
    return H.venue_and_rest_features(_clean_b(spark, folder), with_recent=False, with_rest=False).select(
        "match_id", *VENUE_COLUMNS
    )


def shot_accuracy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each side's shot accuracy over its earlier venue matches, as a ratio of sums."""
    return H.venue_and_rest_features(_clean_b(spark, folder), with_recent=False, with_rest=False).select(
        "match_id", "home_shots_accuracy_avg", "away_shots_accuracy_avg"
    )


def recent_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each side's means over its last five venue matches, and xG momentum."""
    return H.venue_and_rest_features(_clean_b(spark, folder), with_rest=False).select("match_id", *RECENT_COLUMNS)


def streak_and_form_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each side's current win streak and form points over its last five venue matches."""
    return H.venue_and_rest_features(_clean_b(spark, folder, *RESULT, *EXPECTED), with_rest=False).select(
        "match_id", "home_win_streak", "away_win_streak", "home_form_points", "away_form_points"
    )


def head_to_head_record(spark: SparkSession, folder: str) -> DataFrame:
    """The two teams' earlier meetings at either venue, seen from today's home team."""
    return H.head_to_head(_clean_b(spark, folder, *RESULT)).select("match_id", *H2H_COLUMNS)


def rest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days since each team last played at any venue."""
    return H.venue_and_rest_features(_clean_b(spark, folder, *RESULT, *EXPECTED), with_recent=False).select(
        "match_id", "days_since_last_home", "days_since_last_away"
    )


def league_average_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Mean total goals of the league's earlier matches, lagging one match."""
    return H.league_average_goals(_clean_b(spark, folder, "league", "total_goals")).select("match_id", "league_avg_goals")


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-match Elo ratings of both teams across all competitions."""
    return _elo(_clean_b(spark, folder, *RESULT))


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's current Elo rating after all cleaned layout B matches, with its match count."""
    return current_ratings(_clean_b(spark, folder, *RESULT))


def prior_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many earlier matches feed each history family of a match."""
    clean = _clean_b(spark, folder, *RESULT, *EXPECTED, "league", "total_goals")
    venue = H.venue_and_rest_features(clean, with_recent=False).select(
        "match_id", "home_prior_home", "away_prior_away", "home_prior_any", "away_prior_any"
    )
    meetings = H.head_to_head(clean).select("match_id", "prior_meetings")
    league = H.league_average_goals(clean).select("match_id", "league_prior")
    return H.join_on_match([venue, meetings, league])


def _complete_history(clean: DataFrame) -> DataFrame:
    venue = H.venue_and_rest_features(clean, with_recent=False, with_rest=False).select(
        "match_id", "home_prior_home", "away_prior_away"
    )
    meetings = H.head_to_head(clean).select("match_id", "prior_meetings")
    counts = venue.join(meetings, "match_id")
    return counts.where(
        (F.col("home_prior_home") >= H.MIN_VENUE_MATCHES)
        & (F.col("away_prior_away") >= H.MIN_VENUE_MATCHES)
        & (F.col("prior_meetings") >= 1)
    ).select("match_id")


def complete_history_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned layout B matches whose every history column is present."""
    return _complete_history(_clean_b(spark, folder, *RESULT, *EXPECTED))


def skip_warmup(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """Complete-history matches after the first ``n`` in kickoff order."""
    clean = _clean_b(spark, folder, *RESULT, *EXPECTED)
    kept = clean.select("match_id", "date").join(_complete_history(clean), "match_id")
    return skip_first(kept, n).select("match_id")


def chronological_index(spark: SparkSession, folder: str) -> DataFrame:
    """0-based position of each cleaned layout B match in (date, match_id) order."""
    return _chrono(M.clean_matches_b(spark, folder, ["match_id", "date"])).select("match_id", "idx")


def league_over_under_form(spark: SparkSession, folder: str) -> DataFrame:
    """Per league: how well earlier venue scoring form calls over/under against the market line."""
    clean = _clean_b(spark, folder, *RESULT, *EXPECTED, "league", "total_goals", "CTMCL")
    form = H.venue_and_rest_features(clean, with_recent=False, with_rest=False).select(
        "match_id", "home_goals_avg", "away_goals_avg"
    )
    rows = clean.select("match_id", "league", "CTMCL", "total_goals").join(form, "match_id").where(
        F.col("home_goals_avg").isNotNull() & F.col("away_goals_avg").isNotNull()
    )
    call = (F.col("home_goals_avg") + F.col("away_goals_avg")) > F.col("CTMCL")
    actual = F.col("total_goals") > F.col("CTMCL")
    per = rows.groupBy("league").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(F.when(call == actual, 1.0).otherwise(0.0)).alias("ou_accuracy"),
    )
    return per.select("league", "matches", "ou_accuracy", ((F.col("ou_accuracy") - 0.5) * 100).alias("ou_edge"))


# ---------------------------------------------------------------- layout A history


def stadium_record(spark: SparkSession, folder: str, min_matches: int = 3) -> DataFrame:
    """The home team's earlier win share and goals at the same stadium, per strictly clean layout A match."""
    return H.stadium_record(M.clean_matches_a(spark, folder), min_matches=min_matches)


# ---------------------------------------------------------------- modelling on history-free layout B features

# The history-free part of the 26-feature layout B list, in order, and its static weights.
BASE_FEATURES = [
    "CTMCL", "avg_goals_market", "team_a_xg_prematch", "team_b_xg_prematch", "pre_match_home_ppg",
    "pre_match_away_ppg", "o25_potential", "o35_potential", "odds_ft_1_prob", "odds_ft_2_prob",
]
BASE_WEIGHTS = {
    "CTMCL": 2.0, "avg_goals_market": 1.4, "team_a_xg_prematch": 1.3, "team_b_xg_prematch": 1.3,
    "odds_ft_1_prob": 1.3, "odds_ft_2_prob": 1.3, "pre_match_home_ppg": 1.2, "pre_match_away_ppg": 1.2,
    "o25_potential": 1.1, "o35_potential": 1.0,
}


# The cleaned columns that they, the targets and the split come from.
BASE_COLUMNS = [
    "home_goals", "away_goals", "total_goals", "pre_home_xg", "pre_away_xg", "o15_potential",
    *(f for f in BASE_FEATURES if not f.endswith("_xg_prematch")),
]


def _modelling_base(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_b(spark, folder, *BASE_COLUMNS).select(
        "*", F.col("pre_home_xg").alias("team_a_xg_prematch"), F.col("pre_away_xg").alias("team_b_xg_prematch")
    )


def _modelling_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _modelling_base(spark, folder).dropna(subset=BASE_FEATURES)


def _split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling rows with position and split, written in order."""
    return cut_lineage(_time_split(_modelling_rows(spark, folder)), "split_rows")


def _labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling rows with their split, read from the cleaned matches."""
    return with_split(_modelling_rows(spark, folder))


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Chronological 60/20/20 split of the modelling rows by position."""
    return _split_rows(spark, folder).select("match_id", "pos", "split")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, share and date range of each chronological split."""
    rows = _split_rows(spark, folder)
    total = rows.agg(F.count(F.lit(1))).scalar()
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    ).select("split", "rows", (F.col("rows") / total).alias("share"), "first_date", "last_date")


def _scaling(rows: DataFrame) -> MD.Scaling:
    return MD.fit_scaling(rows.where(F.col("split") == "train"), BASE_FEATURES, BASE_WEIGHTS)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Static weight, training mean and population deviation of each base feature."""
    return MD.scaling_frame(spark, _scaling(_labelled_rows(spark, folder)))


def _fit(spark: SparkSession, folder: str, which: str):
    rows = _labelled_rows(spark, folder)
    scaling = _scaling(rows)
    train = rows.where(F.col("split") == "train")
    if which == "Poisson":
        return MD.fit_poisson(train, scaling, written=True), scaling, rows
    moments = MD.training_moments(train, scaling)
    fitter = {
        "Ridge": MD.fit_ridge, "Lasso": MD.fit_lasso, "ElasticNet": MD.fit_elastic_net,
        "BayesianRidge": MD.fit_bayesian_ridge,
    }[which]
    return fitter(moments), scaling, rows


def fit_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge (penalty 1) coefficients for home and away goals on standardised base features."""
    model, scaling, _ = _fit(spark, folder, "Ridge")
    return MD.coefficient_frame(spark, model, scaling)


def fit_lasso(spark: SparkSession, folder: str) -> DataFrame:
    """Lasso (penalty 0.01) coefficients for home and away goals."""
    model, scaling, _ = _fit(spark, folder, "Lasso")
    return MD.coefficient_frame(spark, model, scaling)


def fit_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net (penalty 0.01, mix 0.5) coefficients for home and away goals."""
    model, scaling, _ = _fit(spark, folder, "ElasticNet")
    return MD.coefficient_frame(spark, model, scaling)


def fit_poisson(spark: SparkSession, folder: str) -> DataFrame:
    """Poisson log-link (penalty 1) coefficients for home and away goals."""
    model, scaling, _ = _fit(spark, folder, "Poisson")
    return MD.coefficient_frame(spark, model, scaling)


def fit_bayesian_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Bayesian ridge coefficients (penalty by evidence maximisation) for home and away goals."""
    model, scaling, _ = _fit(spark, folder, "BayesianRidge")
    return MD.coefficient_frame(spark, model, scaling)


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees on unscaled base features with validation patience: trees kept and validation MAE."""
    rows = _split_rows(spark, folder)
    model = MD.fit_boosted_trees(
        rows.where(F.col("split") == "train"), rows.where(F.col("split") == "validation"), BASE_FEATURES
    )
    out = []
    for t, _ in MD.TARGETS:
        info = model.info[t]
        out.append((t, "trees", float(info["trees"])))
        out.append((t, "validation_mae", info["validation_mae"]))
        imp = model.models[t].featureImportances.toArray()
        out += [(t, f"importance:{f}", float(v)) for f, v in zip(BASE_FEATURES, imp)]
    return spark.createDataFrame(out, "target string, term string, value double")


def _linear_models(rows: DataFrame, scaling: MD.Scaling) -> list[MD.LinearModel]:
    train = rows.where(F.col("split") == "train")
    moments = MD.training_moments(train, scaling)
    return [
        MD.fit_ridge(moments), MD.fit_lasso(moments), MD.fit_elastic_net(moments),
        MD.fit_bayesian_ridge(moments), MD.fit_poisson(train, scaling, written=True),
    ]


def _predict_goals(spark: SparkSession, folder: str) -> DataFrame:
    rows = _labelled_rows(spark, folder)
    scaling = _scaling(rows)
    return MD.predictions(rows, _linear_models(rows, scaling), scaling, ["match_id", "split", "home_goals",
                                                                        "away_goals", "total_goals"])


def predict_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Every modelling row scored by each fitted linear and Poisson model."""
    return _predict_goals(spark, folder).select(
        "model", "match_id", "split", "pred_home_goals", "pred_away_goals", "pred_total_goals"
    )


def mae_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away MAE of each fitted model on training, validation and test."""
    p = _predict_goals(spark, folder)
    return p.groupBy("model", "split").agg(
        F.avg(F.abs(F.col("pred_home_goals") - F.col("home_goals"))).alias("home_mae"),
        F.avg(F.abs(F.col("pred_away_goals") - F.col("away_goals"))).alias("away_mae"),
        F.count(F.lit(1)).alias("rows"),
    )


def rank_models_on_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted models ranked by total-goals MAE on the validation split (no test rows seen)."""
    p = _predict_goals(spark, folder).where(F.col("split") == "validation")
    per = p.groupBy("model").agg(
        F.avg(F.abs(F.col("pred_total_goals") - F.col("total_goals"))).alias("validation_total_mae")
    )
    return MT.rank_by(per, "validation_total_mae")


# ---------------------------------------------------------------- forecasts graded against results


def _scores(spark: SparkSession, folder: str, issued: bool = False) -> DataFrame:
    probabilities = ["odds_ft_home_team_win_prob", "odds_ft_away_team_win_prob"]
    read = ["match_id", "date", "league", *RESULT, "total_goals", "CTMCL", "IP_OVER", *probabilities]
    clean = M.clean_matches_b(spark, folder, read)
    return _forecast_scores(read_table(spark, folder, "forecasts"), clean, issued)


def _grades(spark: SparkSession, folder: str) -> DataFrame:
    return G.graded(_scores(spark, folder))


def _graded(spark: SparkSession, folder: str) -> DataFrame:
    """The grades as a written table, for reports that read them more than once."""
    return cut_lineage(_grades(spark, folder), "graded")


def forecast_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Latest forecast per model and match, attached to its cleaned match, floored at zero."""
    return _scores(spark, folder)


def grade_over_under(spark: SparkSession, folder: str) -> DataFrame:
    """Each forecast's over/under call against the market line."""
    return _scores(spark, folder).select("forecast_id", *G.over_under_columns())


def grade_moneyline(spark: SparkSession, folder: str) -> DataFrame:
    """Each forecast's match-winner call."""
    return _scores(spark, folder).select("forecast_id", *G.moneyline_columns())


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute goal errors, distance from the line and per-side accuracy flags per forecast."""
    return _scores(spark, folder).select("forecast_id", *G.error_columns())


def error_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The export's right-closed error bucket of each forecast, with Yes/No flags."""
    s = _scores(spark, folder)
    return s.select("forecast_id", *G.bucket_columns(F.abs(F.col("total_goals") - F.col("pred_total_goals"))))


def ou_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """0-100 confidence in each over/under call."""
    g = _grades(spark, folder)
    return g.select("forecast_id", "ou_confidence", "ou_confidence_label")


def ml_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """0-100 confidence in each match-winner call."""
    return _grades(spark, folder).select("forecast_id", "ml_confidence", "ml_confidence_label")


def overall_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the two confidences per forecast, with its label."""
    return _grades(spark, folder).select("forecast_id", "overall_confidence", "overall_confidence_label")


def confidence_with_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Overall confidence per forecast, lowered by how far off its model had been when it was issued."""
    scores = G.with_past_error(cut_lineage(_scores(spark, folder, issued=True), "issued_scores"))
    confidence = G.overall_confidence(G.ou_confidence(), G.ml_confidence(), F.col("past_error"))
    return scores.select("forecast_id", "past_error", confidence.alias("overall_confidence")).withColumn(
        "overall_confidence_label", confidence_label(F.col("overall_confidence"))
    )


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: MAE, RMSE and R² for home, away and total goals."""
    return MT.regression_metrics(_grades(spark, folder))


def prediction_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and target: mean predicted against mean actual goals."""
    return MT.prediction_bias(_grades(spark, folder))


def tolerance_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: share of home / away predictions within half a goal."""
    return MT.tolerance_accuracy(_grades(spark, folder))


def over_under_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: over/under accuracy and its edge over a coin flip."""
    return MT.over_under_accuracy(_grades(spark, folder))


def over_under_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: confusion counts of over calls, precision, recall and F1."""
    return MT.over_under_confusion(_grades(spark, folder))


def moneyline_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: match-winner accuracy and its edge over the three-way chance level."""
    return MT.moneyline_accuracy(_grades(spark, folder))


def error_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: mean, exact median, deviation, min and max of the total-goals error."""
    return MT.error_distribution(_graded(spark, folder))


def error_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: approximate deciles of the total-goals error."""
    return MT.error_percentiles_approx(_grades(spark, folder))


def error_bucket_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: left-closed error buckets with counts and accuracies."""
    return MT.error_bucket_report(_graded(spark, folder))


def type_a_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: near-exact total predictions (error at most 0.2 goals)."""
    return MT.type_a_report(_grades(spark, folder))


def bucket_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: count and share in each export error bucket, empty ones included."""
    return MT.bucket_distribution(_graded(spark, folder))


def confidence_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: mean confidences and the count of each overall confidence label."""
    return MT.confidence_summary(_graded(spark, folder))


def confidence_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: accuracy in high / medium / low overall-confidence bands and overall."""
    return MT.confidence_bands(_grades(spark, folder))


def confidence_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: accuracy in overlapping confidence cohorts."""
    return MT.confidence_cohorts(_graded(spark, folder))


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: over/under accuracy by overall-confidence band."""
    return MT.confidence_calibration(_grades(spark, folder))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """One comparison row per model."""
    return MT.compare_models(_graded(spark, folder))


def rank_models(spark: SparkSession, folder: str) -> DataFrame:
    """Models ranked by total-goals MAE, best first."""
    return MT.rank_models(compare_models(spark, folder))


def champion_model(spark: SparkSession, folder: str) -> DataFrame:
    """The single best model by total-goals MAE."""
    return MT.champion_model(compare_models(spark, folder))


def category_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The best model per betting category."""
    return MT.category_leaders(compare_models(spark, folder))


def sample_predictions(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` graded matches of each model in kickoff order."""
    from pyspark.sql import Window

    s = _scores(spark, folder)
    w = Window.partitionBy("model").orderBy("date", "match_id")
    return s.select("model", F.row_number().over(w).cast("int").alias("rank"), "forecast_id", "match_id").where(
        F.col("rank") <= n
    )



# ---------------------------------------------------------------- JSON feed


def _feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files")


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "league_profiles", spread=False)


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed documents exploded into their match records (at most 300 per document)."""
    return _feed_records(_feed_files(spark, folder))


def _canonical_records(spark: SparkSession, folder: str) -> DataFrame:
    return FD.canonical_records(explode_documents(_feed_files(spark, folder)), _profiles(spark, folder))


def feed_records_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Completed feed records mapped to canonical columns, before any backfill."""
    return _canonical_records(spark, folder).select(*FD.CANONICAL_RECORD_COLUMNS)


def league_profile_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested feed league id with its name and profile (defaults as fallback)."""
    return FD.league_profiles(_profiles(spark, folder), _feed_files(spark, folder).select("league_id"))


def _backfilled(spark: SparkSession, folder: str) -> DataFrame:
    files = _feed_files(spark, folder)
    lookup = FD.league_profiles(_profiles(spark, folder), files.select("league_id"))
    return FD.backfill(_canonical_records(spark, folder), lookup)


def backfill_xg(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-match xG of feed records, filled from the league profile when either side is missing."""
    return _backfilled(spark, folder).select("file_name", "pos", "pre_home_xg", "pre_away_xg", "xg_imputed")


def backfill_over_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Over-2.5 odds of feed records, neutral 2.1 when missing or impossible."""
    return _backfilled(spark, folder).select("file_name", "pos", "odds_over25", "odds_over25_imputed")


def backfill_ppg(spark: SparkSession, folder: str) -> DataFrame:
    """Points per game of feed records with side-specific base values where missing."""
    return _backfilled(spark, folder).select(
        "file_name", "pos", "pre_match_home_ppg", "pre_match_away_ppg", "home_ppg_imputed", "away_ppg_imputed"
    )


def backfill_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Shot counts of feed records, filled from the league profile where missing."""
    return _backfilled(spark, folder).select(
        "file_name", "pos", "home_shots", "away_shots", "home_shots_imputed", "away_shots_imputed"
    )


def backfill_market_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Market goal and percentage priors of feed records from the league profile."""
    return _backfilled(spark, folder).select(
        "file_name", "pos", "avg_goals_market", "btts_pct", "over15_pct", "over25_pct", "over35_pct"
    )


def backfill_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Win odds, shots on target, corners and cards of feed records, own value or fixed / profile value."""
    return _backfilled(spark, folder).select(
        "file_name", "pos", "odds_ft_home_team_win", "odds_ft_draw", "odds_ft_away_team_win",
        "home_shots_on_target", "away_shots_on_target", "home_corners", "away_corners", "home_yellow_cards",
        "away_yellow_cards", "home_red_cards", "away_red_cards",
    )


def provenance_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the seven backfillable feed values were real and how many filled."""
    return FD.provenance_report(_backfilled(spark, folder))


def feed_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """First feed-form cleaning rule each backfilled feed match fails (NULL when kept)."""
    feed = P.feed_matches(spark, folder)
    return feed.select("file_name", "pos", "match_id", CL.reject_reason(FD.feed_rules()).alias("reject_reason"))


def feed_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed files -> canonical layout A matches with backfills and flags, written as a table.

    The provenance counts of the same run are written beside it.
    """
    out = run_dir(spark, "feed_landing_ingest")
    feed = P.feed_matches(spark, folder)
    feed.write.mode("errorifexists").parquet(f"{out}/matches")
    table = spark.read.parquet(f"{out}/matches")
    FD.provenance_report(table).coalesce(1).write.mode("errorifexists").parquet(f"{out}/provenance")
    return table


def _landing(folder: str) -> tuple[str, str]:
    """The landed feed table as a stream source: a glob on its file, with the folder as base path."""
    return f"{folder.rstrip('/')}/feed_files.parque[t]", folder.rstrip("/")


def feed_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Feed documents exploded into records continuously as files land; returns the appended table."""
    out = run_dir(spark, "feed_records_stream")
    landing, base = _landing(folder)
    q = start_feed_stream(spark, landing, f"{out}/records", f"{out}/checkpoint", _feed_records, base_path=base)
    run_until_caught_up(q)
    return spark.read.parquet(f"{out}/records")


def feed_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feed ingest run continuously over newly landed files; returns the appended match table."""
    out = run_dir(spark, "feed_landing_stream")
    landing, base = _landing(folder)
    profiles = _profiles(spark, folder)

    def ingest(landed: DataFrame) -> DataFrame:
        return P.ingest_feed(landed, profiles)

    q = start_feed_stream(spark, landing, f"{out}/matches", f"{out}/checkpoint", ingest, base_path=base)
    run_until_caught_up(q)
    return spark.read.parquet(f"{out}/matches")


# ---------------------------------------------------------------- history tables and whole jobs


def history_feature_table_b(spark: SparkSession, folder: str) -> DataFrame:
    """All 55 point-in-time history columns of every cleaned layout B match, written as a table."""
    return cut_lineage(P.history_features(_clean_b(spark, folder), "b"), "history_feature_table_b")


TOP6_HISTORY_OUTPUT = [
    "home_xg_avg", "away_xg_avg", "home_xg_recent", "away_xg_recent", "home_xg_momentum", "away_xg_momentum",
    "home_goals_avg", "away_goals_avg", "home_goals_conceded_avg", "away_goals_conceded_avg", "home_recent_goals",
    "away_recent_goals", "home_recent_conceded", "away_recent_conceded", "home_elo", "away_elo", "elo_diff",
    "h2h_home_wins", "h2h_away_wins", "h2h_draws", "h2h_home_goals_avg", "h2h_away_goals_avg",
    "h2h_total_goals_avg", "home_win_streak", "away_win_streak", "home_form_points", "away_form_points",
]


# ---------------------------------------------------------------- forecast export
