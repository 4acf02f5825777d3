"""Projection of the raw exports onto the canonical typed match table.

Both CSV layouts become one flat schema (``match_id`` plus paired ``home_*`` /
``away_*`` columns).  Each is a single ``select``: Catalyst prunes the raw text
columns a later stage does not read, and the projection stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.parse import epoch_to_timestamp, finite, kickoff_from_text, to_number, trim_name
from matchframe.functions.scalar import clip, safe_reciprocal
from matchframe.sources.tables import has_column, require_columns

# Layout B: canonical name -> raw header.  team_a is the home side, team_b the away side.
LAYOUT_B_NUMERIC = [
    ("game_week", "game_week"),
    ("home_goals", "homeGoalCount"),
    ("away_goals", "awayGoalCount"),
    ("pre_home_xg", "team_a_xg_prematch"),
    ("pre_away_xg", "team_b_xg_prematch"),
    ("pre_match_home_ppg", "pre_match_home_ppg"),
    ("pre_match_away_ppg", "pre_match_away_ppg"),
    ("btts_potential", "btts_potential"),
    ("o05_potential", "o05_potential"),
    ("o15_potential", "o15_potential"),
    ("o25_potential", "o25_potential"),
    ("o35_potential", "o35_potential"),
    ("o45_potential", "o45_potential"),
    ("odds_over25", "odds_ft_over25"),
    ("odds_ft_home_team_win", "odds_ft_1"),
    ("odds_ft_draw", "odds_ft_x"),
    ("odds_ft_away_team_win", "odds_ft_2"),
] + [
    (f"{side}_{stat}", f"team_{ab}_{raw}")
    for side, ab in (("home", "a"), ("away", "b"))
    for stat, raw in (
        ("shots", "shots"),
        ("shots_on_target", "shotsOnTarget"),
        ("attacks", "attacks"),
        ("dangerous_attacks", "dangerous_attacks"),
        ("corners", "corners"),
        ("yellow_cards", "yellow_cards"),
        ("red_cards", "red_cards"),
        ("penalties_won", "penalties_won"),
    )
]
LAYOUT_B_OPTIONAL = {
    "btts_potential", "o05_potential", "o15_potential", "o25_potential", "o35_potential",
    "o45_potential", "odds_ft_over25", "odds_ft_x",
}
LAYOUT_B_REQUIRED = ["line_no", "date_unix", "home_name", "away_name", "fetched_league_name"] + [
    raw for _, raw in LAYOUT_B_NUMERIC if raw not in LAYOUT_B_OPTIONAL
]
POTENTIALS = ["btts_potential", "o05_potential", "o15_potential", "o25_potential", "o35_potential", "o45_potential"]
OPTIONAL_COUNTS = [f"{s}_{c}" for s in ("home", "away") for c in ("attacks", "dangerous_attacks", "penalties_won")]

# Layout A: canonical name -> raw header.
LAYOUT_A_NUMERIC = [
    ("game_week", "game_week"),
    ("home_goals", "home_team_goal_count"),
    ("away_goals", "away_team_goal_count"),
    ("pre_home_xg", "home_team_pre_match_xg"),
    ("pre_away_xg", "away_team_pre_match_xg"),
    ("pre_match_home_ppg", "pre_match_ppg_home"),
    ("pre_match_away_ppg", "pre_match_ppg_away"),
    ("avg_goals_market", "average_goals_per_match_pre_match"),
    ("btts_pct", "btts_percentage_pre_match"),
    ("over15_pct", "over_15_percentage_pre_match"),
    ("over25_pct", "over_25_percentage_pre_match"),
    ("over35_pct", "over_35_percentage_pre_match"),
    ("odds_over25", "odds_ft_over25"),
    ("odds_ft_home_team_win", "odds_ft_home_team_win"),
    ("odds_ft_draw", "odds_ft_draw"),
    ("odds_ft_away_team_win", "odds_ft_away_team_win"),
] + [
    (f"{side}_{stat}", f"{side}_team_{raw}")
    for side in ("home", "away")
    for stat, raw in (
        ("shots", "shots"),
        ("shots_on_target", "shots_on_target"),
        ("corners", "corner_count"),
        ("yellow_cards", "yellow_cards"),
        ("red_cards", "red_cards"),
    )
]
LAYOUT_A_OPTIONAL = {
    "odds_ft_over25", "odds_ft_home_team_win", "odds_ft_draw", "odds_ft_away_team_win", "stadium_name",
}
LAYOUT_A_REQUIRED = ["line_no", "date_gmt", "home_team_name", "away_team_name"] + [
    raw for _, raw in LAYOUT_A_NUMERIC if raw not in LAYOUT_A_OPTIONAL
]

WIN_ODDS = ["odds_ft_home_team_win", "odds_ft_draw", "odds_ft_away_team_win"]


def _numeric(raw: DataFrame, name: str, source: str) -> Column:
    if has_column(raw, source):
        return to_number(F.col(f"`{source}`")).alias(name)
    return F.lit(None).cast("double").alias(name)


def typed_boundary(df: DataFrame) -> DataFrame:
    """Keep the typed columns as computed values for the operators above.

    Catalyst pushes a filter below a projection by substituting each column
    with its defining expression, so a filter over many parsed columns would
    re-run the text parsing inside the predicate.  Reading the row back through
    a one-element ``inline`` makes the columns generator outputs, which a
    predicate cannot see through; the parse then runs exactly once per cell.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _finish(
    parsed: DataFrame, numeric: list[str], columns: Collection[str] | None, carried: Collection[str]
) -> DataFrame:
    if columns is not None:  # behind the boundary the scan can't be pruned any more
        parsed = parsed.select(*[c for c in parsed.columns if c == "match_id" or c in columns or c in carried])
    return typed_boundary(
        parsed.select(*[finite(c).alias(c) if c in numeric else F.col(c) for c in parsed.columns])
    )


def normalize_layout_b(
    raw: DataFrame, columns: Collection[str] | None = None, carried: Collection[str] = ()
) -> DataFrame:
    """Layout B lines -> canonical typed matches; one row per line, nothing dropped.

    With ``columns`` only those (and ``match_id``) are read and parsed.  Raw columns
    named in ``carried`` stay as they are.
    """
    require_columns(raw, LAYOUT_B_REQUIRED, "layout B export")
    parsed = raw.select(
        F.col("line_no").cast("long").alias("match_id"),
        to_number(F.col("date_unix")).alias("date"),
        trim_name("home_name").alias("home_team"),
        trim_name("away_name").alias("away_team"),
        F.coalesce(F.col("fetched_league_name"), F.lit("Unknown")).alias("league"),
        *[_numeric(raw, name, source) for name, source in LAYOUT_B_NUMERIC],
        *carried,
    )
    parsed = parsed.withColumn("date", epoch_to_timestamp(finite("date")))
    return _finish(parsed, [name for name, _ in LAYOUT_B_NUMERIC], columns, carried)


def normalize_layout_a(
    raw: DataFrame, columns: Collection[str] | None = None, carried: Collection[str] = ()
) -> DataFrame:
    """Layout A lines -> canonical typed matches; one row per line, nothing dropped.

    With ``columns`` only those (and ``match_id``) are read and parsed.  Raw columns
    named in ``carried`` stay as they are.
    """
    require_columns(raw, LAYOUT_A_REQUIRED, "layout A export")
    if has_column(raw, "league_name"):
        league = F.col("league_name")
    elif has_column(raw, "competition_name"):
        league = F.col("competition_name")
    else:
        league = F.lit("Unknown")
    stadium = F.col("stadium_name") if has_column(raw, "stadium_name") else F.lit(None).cast("string")
    parsed = raw.select(
        F.col("line_no").cast("long").alias("match_id"),
        kickoff_from_text("date_gmt").alias("date"),
        trim_name("home_team_name").alias("home_team"),
        trim_name("away_team_name").alias("away_team"),
        league.alias("league"),
        stadium.alias("stadium"),
        *[_numeric(raw, name, source) for name, source in LAYOUT_A_NUMERIC],
        *carried,
    )
    return _finish(parsed, [name for name, _ in LAYOUT_A_NUMERIC], columns, carried)


def absent_market(raw: DataFrame, layout: str) -> set[str]:
    """Canonical names of the columns with odds or potentials that an export doesn't have at all."""
    numeric = LAYOUT_B_NUMERIC if layout == "b" else LAYOUT_A_NUMERIC
    market = {"odds_over25", *WIN_ODDS, *POTENTIALS}
    return {name for name, source in numeric if name in market and not has_column(raw, source)}


def market_line_columns(with_odds: bool = True) -> list[Column]:
    """Match totals and the total-goals line implied by the over-2.5 odds; 2.5 where an export has no such odds."""
    ip_over = safe_reciprocal(F.col("odds_over25"))
    return [
        (F.col("home_goals") + F.col("away_goals")).alias("total_goals"),
        (F.col("pre_home_xg") + F.col("pre_away_xg")).alias("pre_total_xg"),
        ip_over.alias("IP_OVER"),
        (F.lit(2.5) + (ip_over - F.lit(0.5)) if with_odds else F.lit(2.5)).alias("CTMCL"),
    ]


def win_probability_columns(with_aliases: bool = True) -> list[Column]:
    """1 / odds for home, draw and away; the bookmaker margin is kept."""
    cols = [safe_reciprocal(F.col(c)).alias(f"{c}_prob") for c in WIN_ODDS]
    if with_aliases:
        cols += [
            safe_reciprocal(F.col("odds_ft_home_team_win")).alias("odds_ft_1_prob"),
            safe_reciprocal(F.col("odds_ft_away_team_win")).alias("odds_ft_2_prob"),
        ]
    return cols


def market_goals_from_potentials(absent: Collection[str] = ()) -> Column:
    """2.5 + (o25 - o15)/100 clipped to [0.5, 6], NULL when a potential is NULL; 2.5 where an export has none."""
    if {"o15_potential", "o25_potential"} & set(absent):
        return F.lit(2.5).alias("avg_goals_market")
    raw = F.lit(2.5) + (F.col("o25_potential") - F.col("o15_potential")) / F.lit(100.0)
    return clip(raw, 0.5, 6.0).alias("avg_goals_market")


def with_market_columns(df: DataFrame, layout: str, absent: Collection[str] = ()) -> DataFrame:
    """Canonical matches plus the derived market columns of the layout; ``absent`` as in :func:`absent_market`."""
    extra = market_line_columns("odds_over25" not in absent) + win_probability_columns(with_aliases=(layout == "b"))
    if layout == "b" and "o25_potential" in df.columns:
        extra.append(market_goals_from_potentials(absent))
    return df.select("*", *extra)


def fill_optional_stats(df: DataFrame) -> DataFrame:
    """Potentials -> 50 when NULL; attacks, dangerous attacks and penalties -> 0."""
    potentials, counts = ([c for c in names if c in df.columns] for names in (POTENTIALS, OPTIONAL_COUNTS))
    df = df.fillna(50.0, subset=potentials) if potentials else df
    return df.fillna(0.0, subset=counts) if counts else df
