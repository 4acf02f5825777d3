"""The standard match frames, built from a folder of landed tables.

``canonical_*`` keep one row per input line; ``judged_*`` add the derived
market columns and the first failed cleaning rule; ``clean_*`` keep the lines
that pass, with layout B's optional statistics filled.  Each is a lazy plan:
callers that reuse one several times should checkpoint it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import canonical as C
from matchframe.operators.cleaning import with_reject_reason
from matchframe.sources.tables import read_table

CANONICAL_B_COLUMNS = [
    "match_id", "date", "home_team", "away_team", "league", "game_week", "home_goals", "away_goals",
    "pre_home_xg", "pre_away_xg", "pre_match_home_ppg", "pre_match_away_ppg", *C.POTENTIALS,
    "odds_over25", "odds_ft_home_team_win", "odds_ft_draw", "odds_ft_away_team_win",
    *[f"{s}_{c}" for s in ("home", "away") for c in (
        "shots", "shots_on_target", "attacks", "dangerous_attacks", "corners", "yellow_cards", "red_cards",
        "penalties_won")],
]
MARKET_B_COLUMNS = [
    "total_goals", "pre_total_xg", "IP_OVER", "CTMCL", "odds_ft_home_team_win_prob", "odds_ft_draw_prob",
    "odds_ft_away_team_win_prob", "odds_ft_1_prob", "odds_ft_2_prob", "avg_goals_market",
]
# Columns of layout B that no strict rule looks at.
UNJUDGED_B_COLUMNS = ["league", "game_week", *C.POTENTIALS, *C.OPTIONAL_COUNTS]
CANONICAL_A_COLUMNS = [
    "match_id", "date", "home_team", "away_team", "league", "stadium", "game_week", "home_goals", "away_goals",
    "pre_home_xg", "pre_away_xg", "pre_match_home_ppg", "pre_match_away_ppg", "avg_goals_market", "btts_pct",
    "over15_pct", "over25_pct", "over35_pct", "odds_over25", "odds_ft_home_team_win", "odds_ft_draw",
    "odds_ft_away_team_win",
    *[f"{s}_{c}" for s in ("home", "away") for c in ("shots", "shots_on_target", "corners", "yellow_cards", "red_cards")],
]
MARKET_A_COLUMNS = [
    "total_goals", "pre_total_xg", "IP_OVER", "CTMCL", "odds_ft_home_team_win_prob", "odds_ft_draw_prob",
    "odds_ft_away_team_win_prob",
]


def raw_matches_b(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "matches_b")


def raw_matches_a(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "matches_a")


def canonical_b(raw: DataFrame, columns: list[str] | None = None, carried: Collection[str] = ()) -> DataFrame:
    return C.normalize_layout_b(raw, columns, carried)


def canonical_a(raw: DataFrame, columns: list[str] | None = None, carried: Collection[str] = ()) -> DataFrame:
    return C.normalize_layout_a(raw, columns, carried)


def judged_b(raw: DataFrame, columns: list[str] | None = None, carried: Collection[str] = ()) -> DataFrame:
    """Canonical layout B lines with market columns and ``reject_reason``.

    With ``columns`` only those and what the rules look at are read.  Raw columns
    named in ``carried`` stay as they are.
    """
    if columns is not None:
        columns = [*columns, *(c for c in CANONICAL_B_COLUMNS if c not in UNJUDGED_B_COLUMNS)]
    absent = C.absent_market(raw, "b")
    return with_reject_reason(C.with_market_columns(canonical_b(raw, columns, carried), "b", absent), "b", absent)


def judged_a(raw: DataFrame, carried: Collection[str] = ()) -> DataFrame:
    absent = C.absent_market(raw, "a")
    return with_reject_reason(C.with_market_columns(canonical_a(raw, carried=carried), "a", absent), "a", absent)


def finish_clean_b(kept: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Kept layout B lines -> the cleaned table (optional statistics filled, fixed column order)."""
    return C.fill_optional_stats(kept).select(*(columns or [*CANONICAL_B_COLUMNS, *MARKET_B_COLUMNS]))


def finish_clean_a(kept: DataFrame) -> DataFrame:
    return kept.select(*CANONICAL_A_COLUMNS, *MARKET_A_COLUMNS)


def clean_b(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strictly cleaned layout B matches (optional statistics filled), all columns or those named."""
    return finish_clean_b(judged_b(raw, columns).where(F.col("reject_reason").isNull()), columns)


def clean_a(raw: DataFrame) -> DataFrame:
    return finish_clean_a(judged_a(raw).where(F.col("reject_reason").isNull()))


def clean_matches_b(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return clean_b(raw_matches_b(spark, folder), columns)


def clean_matches_a(spark: SparkSession, folder: str) -> DataFrame:
    return clean_a(raw_matches_a(spark, folder))
