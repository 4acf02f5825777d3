"""Whole jobs: clean -> history -> features -> split -> fit -> grade -> compare / export.

Order matters and is kept: filters decide what counts as history and where
the chronological split falls.  History is computed over every cleaned row;
the history gate and the warm-up skip only remove rows from modelling.  The
feature table is written once (``cut_lineage``) because the split, the
training statistics, the fits and the scoring all read it.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import canonical as C
from matchframe.operators import cleaning as CL
from matchframe.operators import feed as FD
from matchframe.operators import grading as G
from matchframe.operators import history as H
from matchframe.operators import metrics as MT
from matchframe.operators import models as MD
from matchframe.operators.elo import elo_ratings
from matchframe.operators.ordering import first_rows, skip_first, time_split, with_split
from matchframe.operators.stats import exact_median
from matchframe.plans import matches as M
from matchframe.plans.profiles import Profile
from matchframe.session import cut_lineage, run_dir
from matchframe.sources.feed import explode_documents, number_copies
from matchframe.sources.tables import read_table

VENUE_STEMS_A = ["xg_avg", "goals_avg", "goals_conceded_avg", "shots_avg", "shots_on_target_avg", "corners_avg",
                 "yellow_cards_avg", "red_cards_avg", "total_cards_avg"]
VENUE_STEMS_B = VENUE_STEMS_A + ["attacks_avg", "dangerous_attacks_avg", "penalties_won_avg"]
RECENT_STEMS_A = ["xg_recent", "recent_goals", "recent_conceded", "corners_recent"]
RECENT_STEMS_B = RECENT_STEMS_A + ["dangerous_attacks_recent"]
FORM_STEMS = ["shots_accuracy_avg", "xg_momentum", "win_streak", "form_points"]
H2H = ["h2h_home_wins", "h2h_away_wins", "h2h_draws", "h2h_matches_played", "h2h_home_goals_avg",
       "h2h_away_goals_avg", "h2h_total_goals_avg"]
ELO = ["home_elo", "away_elo", "elo_diff"]
REST = ["days_since_last_home", "days_since_last_away"]
STADIUM = ["home_at_stadium_win_pct", "home_at_stadium_goals_avg"]


def _sides(stems: list[str]) -> list[str]:
    return [f"{s}_{c}" for s in ("home", "away") for c in stems]


def history_columns(family: str) -> list[str]:
    """The history columns of a family: 'b' (55), 'a' (48) or 'top6' (27)."""
    if family == "b":
        return _sides(VENUE_STEMS_B) + _sides(RECENT_STEMS_B) + _sides(FORM_STEMS) + H2H + REST + ["league_avg_goals"] + ELO
    if family == "a":
        return _sides(VENUE_STEMS_A) + _sides(RECENT_STEMS_A) + _sides(FORM_STEMS) + H2H + REST + ELO + STADIUM
    return (_sides(["xg_avg", "xg_recent", "xg_momentum", "goals_avg", "goals_conceded_avg", "recent_goals",
                    "recent_conceded"]) + ELO + [c for c in H2H if c != "h2h_matches_played"]
            + _sides(["win_streak", "form_points"]))


def history_features(
    matches: DataFrame, family: str, *, stadium_min_matches: int = 3, also: Collection[str] = ()
) -> DataFrame:
    """match_id plus the family's point-in-time history columns and those of ``also``, for every row of ``matches``."""
    frames = [H.venue_and_rest_features(matches), H.head_to_head(matches), elo_ratings(matches)]
    if family == "b":
        frames.append(H.league_average_goals(matches))
    elif family == "a":
        frames.append(H.stadium_record(matches, min_matches=stadium_min_matches))
    joined = reduce(lambda a, b: a.join(b, "match_id", "left"), frames)
    return joined.select("match_id", *history_columns(family), *also)


# ---------------------------------------------------------------- cleaned inputs per profile


def ingest_feed(files: DataFrame, profiles: DataFrame, upcoming: bool = False) -> DataFrame:
    """Landed feed files -> canonical layout A matches with backfills and flags (before cleaning).

    Runs unchanged on a stream of landed files.  ``match_id`` hashes file and position,
    and for further landed copies of a document their number too: every row has an id
    of its own.  With ``upcoming`` it gives the matches still to be played, which needs
    all files at once.
    """
    records = FD.canonical_records(explode_documents(number_copies(files), limit=None), profiles, upcoming)
    filled = FD.backfill(records, FD.league_profiles(profiles, profiles.select("league_id")))
    again = F.xxhash64("file_name", "pos", F.col("copy").cast("int"))
    with_id = filled.withColumn("match_id", F.when(F.col("copy") == 1, F.xxhash64("file_name", "pos")).otherwise(again))
    return C.with_market_columns(with_id.drop("copy"), "a")


def feed_matches(spark: SparkSession, folder: str, upcoming: bool = False) -> DataFrame:
    files = read_table(spark, folder, "feed_files")
    profiles = read_table(spark, folder, "league_profiles", spread=False)
    return ingest_feed(files, profiles, upcoming)


def write_ledger(judged: DataFrame, job: str) -> str:
    """Writes the drop ledger of judged lines and returns its folder."""
    out = run_dir(judged.sparkSession, job)
    CL.cleaning_ledger(judged.select("reject_reason")).coalesce(1).write.mode("errorifexists").parquet(out)
    return out


def cleaned_matches(profile: Profile, spark: SparkSession, folder: str) -> DataFrame:
    if profile.source == "b":
        raw = M.raw_matches_b(spark, folder)
        if profile.row_cap is not None:
            raw = first_rows(raw, profile.row_cap, "line_no")
        return M.clean_b(raw)
    if profile.source == "a":
        raw = M.raw_matches_a(spark, folder)
        if profile.cleaning == "essentials":
            canon = C.with_market_columns(M.canonical_a(raw), "a")
            return canon.where(CL.essentials_kept(canon))
        judged = cut_lineage(M.judged_a(raw), f"{profile.name}_judged")
        write_ledger(judged, f"{profile.name}_ledger")
        return M.finish_clean_a(judged.where(F.col("reject_reason").isNull()))
    feed = feed_matches(spark, folder)
    judged = feed.withColumn("reject_reason", CL.reject_reason(FD.feed_rules()))
    return judged.where(F.col("reject_reason").isNull()).drop("reject_reason")


# ---------------------------------------------------------------- modelling table


def _family(profile: Profile) -> str:
    if profile.name == "top6":
        return "top6"
    return "b" if profile.source == "b" else "a"


def feature_table(profile: Profile, spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Cleaned matches with history, gated and warmed up, with the named columns (not yet split).

    The table is written before the warm-up: what follows only drops rows as it is read.
    ``columns`` must hold ``date`` and ``match_id``, which the warm-up goes by.
    """
    clean = cut_lineage(cleaned_matches(profile, spark, folder), f"{profile.name}_clean")
    family = _family(profile)
    sides_known = _sides(["history_known"])
    hist = history_features(clean, family, stadium_min_matches=profile.stadium_min_matches, also=sides_known)
    table = clean.join(hist, "match_id")
    if "pre_home_xg" in table.columns:
        table = table.select("*", F.col("pre_home_xg").alias("team_a_xg_prematch"),
                             F.col("pre_away_xg").alias("team_b_xg_prematch"))
    if profile.defaults is not None:
        table = table.fillna({c: v for c, v in profile.defaults.items() if c in table.columns})
    if profile.name == "top6":
        gate = ((F.col("home_xg_avg") > 0) & (F.col("away_xg_avg") > 0) & (F.col("home_elo") > 0)
                & (F.col("away_elo") > 0))
        table = table.where(gate)
    elif profile.defaults is None:
        # each side tells by itself that it lacks nothing, so that unread columns aren't joined
        of_match = [c for c in history_columns(family) if c in (*H2H, *ELO, *STADIUM, "league_avg_goals")]
        table = table.where(reduce(and_, map(F.col, sides_known))).dropna(subset=of_match)
    else:
        table = table.dropna(subset=history_columns(family))
    table = cut_lineage(table.select(*columns), f"{profile.name}_history")
    table = skip_first(table, profile.warmup, keep_all_when_short=(profile.name != "top6"))
    if not profile.impute_median:
        table = table.dropna(subset=[f for f in profile.features if f in table.columns])
    return table


@dataclass
class Fitted:
    scaling: MD.Scaling
    linear: list[MD.LinearModel]
    trees: MD.TreeModel | None
    medians: dict[str, float]


def _impute(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    return df.fillna({k: v for k, v in medians.items() if v is not None})


def fit_profile(profile: Profile, split: DataFrame) -> tuple[Fitted, DataFrame]:
    """Fits the profile's models to the rows of ``split``, read from a written table, and returns it as they read it."""
    train = split.where(F.col("split") == "train")
    medians: dict[str, float] = {}
    if profile.impute_median:
        long = train.select(F.inline(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in profile.features
        ])))
        found = {r["feature"]: r["median"] for r in exact_median(long, ["feature"], "value").collect()}
        medians = {f: found.get(f) for f in profile.features}
        split = _impute(split, medians)
        train = split.where(F.col("split") == "train")
    scaling = MD.fit_scaling(train, profile.features, profile.weights)
    linear_names = [m for m in profile.models if m != "BoostedTrees"]
    linear = []
    if any(m != "Poisson" for m in linear_names):
        moments = MD.training_moments(train, scaling)
    for name in linear_names:
        if name == "Ridge":
            linear.append(MD.fit_ridge(moments))
        elif name == "Lasso":
            linear.append(MD.fit_lasso(moments))
        elif name == "ElasticNet":
            linear.append(MD.fit_elastic_net(moments))
        elif name == "BayesianRidge":
            linear.append(MD.fit_bayesian_ridge(moments))
        elif name == "Poisson":
            linear.append(MD.fit_poisson(train, scaling, written=True))
    trees = None
    if "BoostedTrees" in profile.models:
        trees = MD.fit_boosted_trees(train, split.where(F.col("split") == "validation"), profile.features)
    return Fitted(scaling, linear, trees, medians), split


MATCH_KEEP = ["match_id", "date", "league", "home_team", "away_team", "home_goals", "away_goals", "total_goals",
              "CTMCL", "IP_OVER", "odds_over25", "split"]
WIN_PROBS = {"odds_ft_home_team_win_prob": "prob_home", "odds_ft_away_team_win_prob": "prob_away"}


def score(profile: Profile, fitted: Fitted, split: DataFrame) -> DataFrame:
    """Predictions of every model for every split row, graded."""
    probs = [F.col(c).alias(name) for c, name in WIN_PROBS.items()]
    base = split.select(*MATCH_KEEP, *[F.col(f) for f in profile.features if f not in MATCH_KEEP], *probs)
    keep = [c for c in base.columns]
    parts = [MD.predictions(base, fitted.linear, fitted.scaling, keep)] if fitted.linear else []
    if fitted.trees is not None:
        parts.append(MD.tree_predictions(base, fitted.trees, keep))
    preds = reduce(lambda a, b: a.unionByName(b), parts)
    return G.graded(preds)


@dataclass
class JobResult:
    comparison: DataFrame
    graded: DataFrame
    fitted: Fitted
    split: DataFrame


def modelling_columns(profile: Profile) -> list[str]:
    """What fits, grades and exports read of a match, besides its split."""
    return list(dict.fromkeys(c for c in [*MATCH_KEEP, *profile.features, *WIN_PROBS] if c != "split"))


def run_profile(profile: Profile, spark: SparkSession, folder: str) -> JobResult:
    """Fits the profile's models and grades them on the test split."""
    name = profile.name
    table = feature_table(profile, spark, folder, modelling_columns(profile))
    if "BoostedTrees" in profile.models:  # boosting draws its samples by the rows' order
        split = cut_lineage(time_split(table, pos_col="split_pos"), f"{name}_split")
    else:
        split = with_split(table)
    fitted, split = fit_profile(profile, split)
    graded = cut_lineage(score(profile, fitted, split.where(F.col("split") == "test")), f"{name}_graded")
    comparison = MT.compare_models(graded)
    ranked = comparison.join(MT.rank_models(comparison).select("model", "rank"), "model")
    return JobResult(ranked.orderBy("rank"), graded, fitted, split)


# ---------------------------------------------------------------- exports


def export_columns(profile: Profile) -> list[str]:
    head = ["date", "league", "home_team", "away_team", "home_goals", "away_goals", "total_goals"]
    cols = head + list(profile.features) + ["odds_over25", "IP_OVER"]
    cols += ["pred_home_goals", "pred_away_goals", "pred_total_goals", "pred_over_ctmcl", "actual_over_ctmcl",
             "ou_correct", "ou_confidence", "ml_confidence", "overall_confidence", "ou_confidence_label",
             "ml_confidence_label", "overall_confidence_label", "prediction_error", "diff_from_ctmcl"]
    if profile.export_columns == "scored26":
        cols += ["delta_bucket", *G.TYPE_FLAGS]
    cols += ["pred_home_win", "pred_away_win", "pred_draw", "actual_home_win", "actual_away_win", "actual_draw",
             "moneyline_correct", "goal_diff_pred"]
    if profile.export_columns == "scored25":
        cols += ["home_accurate", "away_accurate"]
    cols += ["home_error", "away_error"]
    if profile.export_columns == "scored26":
        cols += ["total_error", "ctmcl_diff", "prediction_label", "result", "moneyline_prediction", "moneyline_result"]
    return cols


def export_rows(graded: DataFrame, columns: list[str]) -> DataFrame:
    """Graded rows in the export's fixed column order (``model`` first)."""
    g = graded.withColumn("total_error", F.col("prediction_error"))
    return g.select("model", *[F.col(c) for c in columns])


def write_prediction_csv(rows: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """One headed CSV per model under a run-stamped folder; floats to three decimals.

    Rows become lines where they are.  Lines are hash-partitioned by model, so each
    model's land in one file, and the task that writes it has nothing else to do.
    Returns (model, file) with the place of each model's CSV.
    """
    out = run_dir(spark, job)
    rounded = [
        F.bround(F.col(f.name), 3).cast("decimal(38,3)").alias(f.name) if f.dataType.typeName() == "double"
        else F.col(f.name)
        for f in rows.schema.fields if f.name != "model"
    ]
    model = F.coalesce("model", F.lit("")).alias("model")  # nameless either way
    names = F.to_csv(F.struct(*[F.lit(c).alias(c) for c in rows.columns if c != "model"]))
    lines = rows.select(model, F.lit(1).alias("place"), F.to_csv(F.struct(*rounded)).alias("line"))
    headers = rows.select(model).distinct().select("model", F.lit(0).alias("place"), names.alias("line"))
    ordered = headers.unionByName(lines).repartition("model").sortWithinPartitions("model", "place")
    ordered.select("model", "line").write.partitionBy("model").mode("errorifexists").text(out)
    hadoop = spark._jvm.org.apache.hadoop.fs
    store = hadoop.Path(out).getFileSystem(spark._jsc.hadoopConfiguration())
    for written in store.globStatus(hadoop.Path(f"{out}/*/*.txt")):
        name = written.getPath().getName().removesuffix(".txt")
        store.rename(written.getPath(), hadoop.Path(written.getPath().getParent(), f"{name}.csv"))
    # special characters of a name are escaped in its folder's; listing the files doesn't read them
    files = spark.read.format("binaryFile").load(f"{out}/*/*.csv").select(F.col("path").alias("file"))
    folder = F.regexp_extract("file", "/model=([^/]*)/[^/]*$", 1)
    name = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    return files.select(F.nullif(name, F.lit("__HIVE_DEFAULT_PARTITION__")).alias("model"), "file")
