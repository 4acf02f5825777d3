"""Feed records -> canonical matches with deterministic backfills.

Feed records are loosely typed: a key may be absent, JSON null, a number, a
numeric string, or come under an alternative name.  Values are read from the
record's ``VARIANT`` with these rules:

* *present*: the key exists (a JSON null is present);
* *numeric*: a JSON number, or text that parses as a plain decimal number;
* *truthy*: present, not null, not numeric 0, not the empty string, not false.

Gaps are filled from the league profile or fixed values, never from the
match's own score, and every filled value is flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.parse import epoch_to_timestamp, finite, strip_outer_space, to_number
from matchframe.operators.canonical import typed_boundary
from matchframe.functions.scalar import clip

COMPLETED = ["complete", "finished", "ft"]
UPCOMING = "incomplete"

# Default league profile for ids with no profile row or a NULL value.
DEFAULT_PROFILE = {
    "goals_home": 1.55, "goals_away": 1.20, "goals_total": 2.75, "btts_rate": 0.50, "over25_rate": 0.58,
    "shots_home": 13.0, "shots_away": 10.5, "corners_home": 6.0, "corners_away": 4.8,
}

# Raw values taken as the first truthy of a key and its alternative.
RAW_KEYS = [
    ("xg_home_raw", "team_a_xg_prematch", "homeTeamXG"),
    ("xg_away_raw", "team_b_xg_prematch", "awayTeamXG"),
    ("odds_over25_raw", "odds_ft_over25", "odds_over_25"),
    ("ppg_home_raw", "home_ppg", None),
    ("ppg_away_raw", "away_ppg", None),
    ("shots_home_raw", "home_shots", "homeShots"),
    ("shots_away_raw", "away_shots", "awayShots"),
]
# Statistics the feed may carry under their own key (a is home).
STAT_KEYS = [
    ("odds_home_raw", "odds_ft_1"), ("odds_draw_raw", "odds_ft_x"), ("odds_away_raw", "odds_ft_2"),
    ("sot_home_raw", "team_a_shotsOnTarget"), ("sot_away_raw", "team_b_shotsOnTarget"),
    ("corners_home_raw", "team_a_corners"), ("corners_away_raw", "team_b_corners"),
    ("yellow_home_raw", "team_a_yellow_cards"), ("yellow_away_raw", "team_b_yellow_cards"),
    ("red_home_raw", "team_a_red_cards"), ("red_away_raw", "team_b_red_cards"),
]

CANONICAL_RECORD_COLUMNS = [
    "file_name", "pos", "record_id", "league", "date", "home_team", "away_team", "game_week", "stadium",
    "home_goals", "away_goals", *[name for name, _, _ in RAW_KEYS],
]


def _keys() -> list[str]:
    keys = ["id", "status", "homeGoalCount", "awayGoalCount", "date_unix", "home_name", "away_name", "game_week",
            "venue"]
    for _, k, alt in RAW_KEYS:
        keys += [k] + ([alt] if alt else [])
    keys += [k for _, k in STAT_KEYS]
    return keys


def _facets(records: DataFrame, keep: list[str]) -> DataFrame:
    """Per key: present flag, JSON type, text form and double form, each read once from the record.

    Two typed boundaries keep Catalyst from re-walking the record variant for
    every test built on these facets.
    """
    nodes = typed_boundary(records.select(
        *keep, *[F.variant_get(F.col("rec"), f"$.{k}", "variant").alias(f"n_{k}") for k in _keys()]
    ))
    cols = []
    for k in _keys():
        n = F.col(f"n_{k}")
        cols += [
            n.isNotNull().alias(f"p_{k}"),
            F.coalesce(F.is_variant_null(n), F.lit(False)).alias(f"z_{k}"),
            F.schema_of_variant(n).alias(f"k_{k}"),
            F.try_variant_get(n, "$", "string").alias(f"s_{k}"),
            F.try_variant_get(n, "$", "double").alias(f"d_{k}"),
        ]
    return typed_boundary(nodes.select(*keep, *cols))


def present(key: str) -> Column:
    return F.col(f"p_{key}")


def is_json_null(key: str) -> Column:
    return F.col(f"z_{key}")


def _is_json_number(kind: Column) -> Column:
    return kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")


def numeric(key: str) -> Column:
    """The key's numeric value: a JSON number, or numeric text; NULL otherwise."""
    kind = F.col(f"k_{key}")
    return F.when(_is_json_number(kind), F.col(f"d_{key}")).when(
        kind == "STRING", finite(to_number(F.col(f"s_{key}")))
    )


def truthy(key: str) -> Column:
    kind, text, number = F.col(f"k_{key}"), F.col(f"s_{key}"), F.col(f"d_{key}")
    falsy = (
        ~present(key)
        | is_json_null(key)
        | (_is_json_number(kind) & (number == 0))
        | ((kind == "STRING") & (text == ""))
        | ((kind == "BOOLEAN") & (text == "false"))
    )
    return ~F.coalesce(falsy, F.lit(True))


def first_truthy_number(key: str, alternative: str | None) -> Column:
    if alternative is None:
        return F.when(truthy(key), numeric(key))
    return F.when(truthy(key), numeric(key)).when(truthy(alternative), numeric(alternative))


def league_profiles(profiles: DataFrame, league_ids: DataFrame) -> DataFrame:
    """One row per requested league id with its name and profile, defaults filling gaps.

    ``profiles`` is the league dimension (one row per competition); Spark
    broadcasts it while its size is below the session's limit.
    """
    ids = league_ids.select("league_id").distinct()
    joined = ids.join(profiles, "league_id", "left")
    return joined.select(
        "league_id",
        F.coalesce("league_name", F.lit("Unknown")).alias("league"),
        *[F.coalesce(F.col(k), F.lit(v)).alias(k) for k, v in DEFAULT_PROFILE.items()],
    )


def _trimmed_name(key: str) -> Column:
    return F.when(~present(key), F.lit("")).otherwise(strip_outer_space(F.col(f"s_{key}")))


def _record_id() -> Column:
    return F.coalesce(F.expr("try_cast(s_id AS bigint)"), F.col("d_id").cast("long"))


def _latest(facets: DataFrame) -> DataFrame:
    """Of the records with the same numeric id, the one fetched last."""
    fetched = F.struct("fetched_at", "file_name", "pos")
    return (
        facets.where(numeric("id").isNotNull())
        .groupBy(_record_id().alias("_id"))
        .agg(F.max_by(F.struct(*facets.columns), fetched).alias("latest"))
        .select("latest.*")
    )


def canonical_records(records: DataFrame, profiles: DataFrame, upcoming: bool = False) -> DataFrame:
    """Completed object records mapped to canonical columns, raw values not yet filled.

    With ``upcoming`` it is the matches still to be played instead, one row for
    each id, as the latest fetch has them.
    ``records`` carries ``rec`` as a VARIANT (see :func:`explode_documents`).
    The league comes from the file's league id, not from the record.
    """
    copy = [c for c in records.columns if c == "copy"]
    f = _facets(records, ["file_name", "fetched_at", "pos", "league_id", *copy])
    status = F.lower(F.col("s_status"))
    goals_ok = numeric("homeGoalCount").isNotNull() & numeric("awayGoalCount").isNotNull()
    nulled = is_json_null("home_name") | is_json_null("away_name") | is_json_null("game_week")
    if upcoming:
        kept = _latest(f).where((status == UPCOMING) & ~nulled)
    else:
        kept = f.where(F.coalesce(status.isin(COMPLETED), F.lit(False)) & goals_ok & ~nulled)

    names = profiles.select("league_id", "league_name")
    with_league = kept.join(names, "league_id", "left")
    return typed_boundary(with_league.select(
        "file_name",
        "fetched_at",
        "pos",
        "league_id",
        *copy,
        _record_id().alias("record_id"),
        F.coalesce("league_name", F.lit("Unknown")).alias("league"),
        F.date_trunc("minute", epoch_to_timestamp(numeric("date_unix"))).alias("date"),
        _trimmed_name("home_name").alias("home_team"),
        _trimmed_name("away_name").alias("away_team"),
        F.when(~present("game_week"), F.lit(1.0)).otherwise(numeric("game_week")).alias("game_week"),
        F.coalesce(F.when(~is_json_null("venue"), F.col("s_venue")), F.lit("Unknown Stadium")).alias("stadium"),
        numeric("homeGoalCount").alias("home_goals"),
        numeric("awayGoalCount").alias("away_goals"),
        *[first_truthy_number(k, alt).alias(name) for name, k, alt in RAW_KEYS],
        *[numeric(k).alias(name) for name, k in STAT_KEYS],
    ))


def backfill(canonical: DataFrame, profile: DataFrame) -> DataFrame:
    """Deterministic fills from the league profile, each with an ``*_imputed`` flag."""
    p = profile.select(
        F.col("league_id").alias("_lid"), *[F.col(k).alias(f"_p_{k}") for k in DEFAULT_PROFILE]
    )
    j = canonical.join(p, canonical["league_id"] == p["_lid"], "left")

    def prof(k: str) -> Column:
        return F.coalesce(F.col(f"_p_{k}"), F.lit(DEFAULT_PROFILE[k]))

    xg_real = F.col("xg_home_raw").isNotNull() & F.col("xg_away_raw").isNotNull()
    odds_real = F.col("odds_over25_raw").isNotNull() & (F.col("odds_over25_raw") > 1.0)

    def shots(raw: str, k: str) -> Column:
        fill = F.least(F.greatest(prof(k).cast("long"), F.lit(3)), F.lit(25))
        return F.when(F.col(raw).isNotNull(), F.col(raw).cast("long")).otherwise(fill)

    def stat(raw: str, fallback: Column) -> Column:
        return F.coalesce(F.col(raw), fallback)

    return typed_boundary(j.select(
        *canonical.columns,
        F.when(xg_real, F.col("xg_home_raw")).otherwise(clip(prof("goals_home") * 1.1, 0.1, 5.0)).alias("pre_home_xg"),
        F.when(xg_real, F.col("xg_away_raw")).otherwise(clip(prof("goals_away") * 0.9, 0.1, 5.0)).alias("pre_away_xg"),
        (~xg_real).alias("xg_imputed"),
        F.when(odds_real, F.col("odds_over25_raw")).otherwise(F.lit(2.1)).alias("odds_over25"),
        (~odds_real).alias("odds_over25_imputed"),
        F.coalesce("ppg_home_raw", F.lit(1.5)).alias("pre_match_home_ppg"),
        F.coalesce("ppg_away_raw", F.lit(1.2)).alias("pre_match_away_ppg"),
        F.col("ppg_home_raw").isNull().alias("home_ppg_imputed"),
        F.col("ppg_away_raw").isNull().alias("away_ppg_imputed"),
        shots("shots_home_raw", "shots_home").alias("home_shots"),
        shots("shots_away_raw", "shots_away").alias("away_shots"),
        F.col("shots_home_raw").isNull().alias("home_shots_imputed"),
        F.col("shots_away_raw").isNull().alias("away_shots_imputed"),
        prof("goals_total").alias("avg_goals_market"),
        (prof("btts_rate") * 100).alias("btts_pct"),
        F.lit(80.0).alias("over15_pct"),
        (prof("over25_rate") * 100).alias("over25_pct"),
        F.lit(30.0).alias("over35_pct"),
        stat("odds_home_raw", F.lit(2.75)).alias("odds_ft_home_team_win"),
        stat("odds_draw_raw", F.lit(3.5)).alias("odds_ft_draw"),
        stat("odds_away_raw", F.lit(3.5)).alias("odds_ft_away_team_win"),
        stat("sot_home_raw", F.lit(2.0)).alias("home_shots_on_target"),
        stat("sot_away_raw", F.lit(2.0)).alias("away_shots_on_target"),
        stat("corners_home_raw", prof("corners_home").cast("long").cast("double")).alias("home_corners"),
        stat("corners_away_raw", prof("corners_away").cast("long").cast("double")).alias("away_corners"),
        stat("yellow_home_raw", F.lit(2.0)).alias("home_yellow_cards"),
        stat("yellow_away_raw", F.lit(2.0)).alias("away_yellow_cards"),
        stat("red_home_raw", F.lit(0.0)).alias("home_red_cards"),
        stat("red_away_raw", F.lit(0.0)).alias("away_red_cards"),
    ))


def provenance_report(filled: DataFrame) -> DataFrame:
    """Real and backfilled counts over the seven backfillable values per match."""

    def flag(c: str) -> Column:
        return F.sum(F.col(c).cast("long"))

    agg = filled.agg(
        F.count(F.lit(1)).alias("matches"),
        (2 * flag("xg_imputed") + flag("odds_over25_imputed") + flag("home_ppg_imputed") + flag("away_ppg_imputed")
         + flag("home_shots_imputed") + flag("away_shots_imputed")).alias("backfilled_values"),
    )
    total = 7 * F.col("matches")
    filled_values = F.coalesce(F.col("backfilled_values"), F.lit(0)).cast("long")
    return agg.select(
        F.col("matches").cast("long").alias("matches"),
        (total - filled_values).cast("long").alias("real_values"),
        filled_values.alias("backfilled_values"),
        F.when(total > 0, 100.0 * (total - filled_values) / total).otherwise(F.lit(0.0)).alias("real_pct"),
        F.when(total > 0, 100.0 * filled_values / total).otherwise(F.lit(0.0)).alias("backfilled_pct"),
    )


def feed_rules() -> list[tuple[str, Column]]:
    """Feed forms of the strict rules: range checks where the feed has real values, presence elsewhere."""
    def both(t, test):
        return test(F.col(t.format("home"))) & test(F.col(t.format("away")))

    def present_all(cols):
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        return cond

    rules = [
        ("invalid_dates", F.col("date").isNotNull()),
        ("missing_goals", present_all(["home_goals", "away_goals"])),
        ("negative_goals", both("{}_goals", lambda c: c >= 0)),
        ("invalid_xg", both("pre_{}_xg", lambda c: c > 0)),
        ("invalid_market_features", present_all(["avg_goals_market", "pre_match_home_ppg", "pre_match_away_ppg"])),
        ("invalid_odds", F.col("odds_over25") > 1.01),
        ("invalid_ctmcl", (F.col("CTMCL") > 0) & (F.col("CTMCL") < 10)),
        ("invalid_ou_percentages", present_all(["btts_pct", "over15_pct", "over25_pct", "over35_pct"])),
        ("invalid_shots", present_all(["home_shots", "away_shots", "home_shots_on_target", "away_shots_on_target"])),
        ("invalid_corners", present_all(["home_corners", "away_corners"])),
        ("invalid_cards", present_all(["home_yellow_cards", "away_yellow_cards", "home_red_cards", "away_red_cards"])),
    ]
    for odds in ("odds_ft_home_team_win", "odds_ft_draw", "odds_ft_away_team_win"):
        prob = F.col(f"{odds}_prob")
        rules.append((f"invalid_{odds}_prob", (prob > 0) & (prob < 1)))
    rules.append(("missing_team", (F.length("home_team") > 0) & (F.length("away_team") > 0)))
    return rules
