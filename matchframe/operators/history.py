"""Point-in-time history features of cleaned matches.

All features look only at *earlier* rows in kickoff order ``ORD = (date,
match_id)``; equal kickoffs are ordered by ``match_id``.  Team names compare
exactly.  The heavy lifting is done by :mod:`matchframe.operators.running`: windows
over the matches of a team, a pair of teams or a stadium, and over time slices of a
league, which may hold most matches.

Families (each with ``home_`` and ``away_`` outputs where it applies):

* venue history: the home side's earlier *home* matches, the away side's
  earlier *away* matches; NULL with fewer than ``min_matches`` (3) of them.
  Averages over all of them, means over the last five, xG momentum, win
  streak and form points.
* any-venue history: rest days since the team last played anywhere.
* head to head: earlier meetings of the two names in either orientation,
  seen from today's home team.
* league: mean total goals of the league's earlier matches except the latest.
* stadium: the home team's record at exactly this stadium text.

A match without goals, such as a fixture still to be played, gets a history but is
part of none.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.ordering import in_ranges
from matchframe.operators.running import Agg, RecentAgg, earlier_totals, last_k_totals

MIN_VENUE_MATCHES = 3
RECENT = 5

# Per-side statistics averaged over venue history: output stem -> canonical stem.
VENUE_STATS = [
    ("shots_avg", "shots"),
    ("shots_on_target_avg", "shots_on_target"),
    ("corners_avg", "corners"),
    ("yellow_cards_avg", "yellow_cards"),
    ("red_cards_avg", "red_cards"),
    ("total_cards_avg", "total_cards"),
    ("attacks_avg", "attacks"),
    ("dangerous_attacks_avg", "dangerous_attacks"),
    ("penalties_won_avg", "penalties_won"),
]


def _side_cols(df: DataFrame) -> list[str]:
    """Per-side statistics available in both home_ and away_ form."""
    stems = []
    for stem in ("shots", "shots_on_target", "corners", "yellow_cards", "red_cards", "attacks",
                 "dangerous_attacks", "penalties_won"):
        if f"home_{stem}" in df.columns and f"away_{stem}" in df.columns:
            stems.append(stem)
    return stems


def team_rows(matches: DataFrame) -> DataFrame:
    """Two rows per match, one per side: the side's own and conceded values."""
    stems = _side_cols(matches)

    def side(me: str, them: str) -> Column:
        fields = [
            F.lit(me).alias("side"),
            F.col(f"{me}_team").alias("team"),
            F.col(f"pre_{me}_xg").alias("xg"),
            F.col(f"{me}_goals").alias("gf"),
            F.col(f"{them}_goals").alias("ga"),
        ]
        fields += [F.col(f"{me}_{s}").alias(s) for s in stems]
        if "yellow_cards" in stems and "red_cards" in stems:
            fields.append((F.col(f"{me}_yellow_cards") + F.col(f"{me}_red_cards")).alias("total_cards"))
        return F.struct(*fields)

    return matches.select(
        "match_id", "date", F.inline(F.array(side("home", "away"), side("away", "home")))
    )


def _venue_features(long: DataFrame, *, min_matches: int, recent: int, with_recent: bool = True,
                    with_rest: bool = True) -> DataFrame:
    stems = [c for c in long.columns if c not in ("match_id", "date", "side", "team", "xg", "gf", "ga")]
    won = F.col("gf") > F.col("ga")
    points = F.when(won, 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0)
    sums = [("xg", F.col("xg")), ("gf", F.col("gf")), ("ga", F.col("ga"))] + [(s, F.col(s)) for s in stems]
    aggs = [Agg("n_venue", "count", F.col("gf"))]
    aggs += [Agg(f"sum_{n}", "sum", e) for n, e in sums]
    if with_rest:
        # first the windows by team: their shuffle serves those by side and team too
        seen = F.when(F.col("gf").isNotNull(), F.unix_seconds(F.col("date")))
        long = earlier_totals(long, ["team"], [Agg("n_any", "count", F.col("gf")), Agg("last_seen", "max", seen)])
    else:
        long = long.select("*", F.lit(None).cast("long").alias("n_any"), F.lit(None).cast("long").alias("last_seen"))
    venue = earlier_totals(long, ["side", "team"], aggs)

    recent_cols = [("xg", F.col("xg")), ("gf", F.col("gf")), ("ga", F.col("ga")), ("pts", points)]
    if "corners" in stems:
        recent_cols.append(("corners", F.col("corners")))
    if "dangerous_attacks" in stems:
        recent_cols.append(("dangerous_attacks", F.col("dangerous_attacks")))
    recent_aggs = [RecentAgg("k_rows", "rows")]
    recent_aggs += [RecentAgg(f"k_{n}", "sum", e) for n, e in recent_cols]
    recent_aggs += [RecentAgg("k_streak", "run", won)]
    if with_recent:
        venue = last_k_totals(venue, ["side", "team"], "n_venue", recent, recent_aggs, F.col("gf").isNotNull())

    enough = F.col("n_venue") >= min_matches

    def gated(c: Column) -> Column:
        return F.when(enough, c)

    n = F.col("n_venue")
    k = F.col("k_rows")
    feats = [
        gated(F.col("sum_xg") / n).alias("xg_avg"),
        gated(F.col("sum_gf") / n).alias("goals_avg"),
        gated(F.col("sum_ga") / n).alias("goals_conceded_avg"),
    ]
    for out, stem in VENUE_STATS:
        if stem in stems:
            feats.append(gated(F.col(f"sum_{stem}") / n).alias(out))
    if "shots" in stems and "shots_on_target" in stems:
        acc = F.when(F.col("sum_shots") > 0, F.col("sum_shots_on_target") / F.col("sum_shots")).otherwise(F.lit(0.33))
        feats.append(gated(acc).alias("shots_accuracy_avg"))
    if with_recent:
        feats += [
            gated(F.col("k_xg") / k).alias("xg_recent"),
            gated(F.col("k_gf") / k).alias("recent_goals"),
            gated(F.col("k_ga") / k).alias("recent_conceded"),
        ]
        if "corners" in stems:
            feats.append(gated(F.col("k_corners") / k).alias("corners_recent"))
        if "dangerous_attacks" in stems:
            feats.append(gated(F.col("k_dangerous_attacks") / k).alias("dangerous_attacks_recent"))
        feats += [
            # With no more than `recent` matches both means cover the same rows.
            gated(F.when(n <= recent, F.lit(0.0)).otherwise(F.col("k_xg") / k - F.col("sum_xg") / n))
            .alias("xg_momentum"),
            gated(F.col("k_streak")).cast("int").alias("win_streak"),
            gated(F.col("k_pts")).cast("int").alias("form_points"),
        ]
    rest = F.floor((F.unix_seconds(F.col("date")) - F.col("last_seen")) / F.lit(86400)).cast("long")
    # both sides of a match meet as plain totals: means take several times the room
    known = reduce(and_, [f.isNotNull() for f in [*feats, rest]])
    venue = venue.withColumn("history_known", known).repartition("match_id")
    return venue.select(
        "match_id", "side", "history_known", *feats,
        F.col("n_venue").alias("prior_venue"), F.col("n_any").alias("prior_any"),
        rest.alias("days_since_last"),
    )


def venue_and_rest_features(
    matches: DataFrame, *, min_matches: int = MIN_VENUE_MATCHES, recent: int = RECENT, with_recent: bool = True,
    with_rest: bool = True,
) -> DataFrame:
    """Per match: home_/away_ venue-history features, rest days and prior counts.

    ``home_history_known`` and ``away_history_known`` tell whether a side has all of its
    features, for jobs that go on with few of them.

    ``with_recent`` adds the last-``recent`` frame (form, streak, momentum) and
    ``with_rest`` the any-venue pass (rest days, prior_any); jobs that do not
    return them skip those shuffles.
    """
    per_side = _venue_features(team_rows(matches), min_matches=min_matches, recent=recent,
                               with_recent=with_recent, with_rest=with_rest)
    value_cols = [c for c in per_side.columns if c not in ("match_id", "side")]
    pivot = []
    for side in ("home", "away"):
        for c in value_cols:
            name = {
                "prior_venue": f"{side}_prior_{side}",
                "prior_any": f"{side}_prior_any",
                "days_since_last": f"days_since_last_{side}",
            }.get(c, f"{side}_{c}")
            pivot.append(F.max(F.when(F.col("side") == side, F.col(c))).alias(name))
    return per_side.groupBy("match_id").agg(*pivot)


def head_to_head(matches: DataFrame) -> DataFrame:
    """Earlier meetings of the two names in either orientation, from today's home side."""
    lo = F.least("home_team", "away_team")
    hi = F.greatest("home_team", "away_team")
    home_is_lo = F.col("home_team") == F.col("_lo")
    lo_goals = F.when(home_is_lo, F.col("home_goals")).otherwise(F.col("away_goals"))
    hi_goals = F.when(home_is_lo, F.col("away_goals")).otherwise(F.col("home_goals"))
    keyed = matches.select("match_id", "date", "home_team", "home_goals", "away_goals", lo.alias("_lo"), hi.alias("_hi"))
    tot = earlier_totals(
        keyed,
        ["_lo", "_hi"],
        [
            Agg("n", "count", F.col("home_goals")),
            Agg("lo_wins", "sum", (lo_goals > hi_goals).cast("long")),
            Agg("hi_wins", "sum", (hi_goals > lo_goals).cast("long")),
            Agg("draws", "sum", (lo_goals == hi_goals).cast("long")),
            Agg("lo_goals", "sum", lo_goals),
            Agg("hi_goals", "sum", hi_goals),
        ],
    )
    met = F.col("n") > 0

    def pick(if_lo: str, if_hi: str) -> Column:
        return F.when(home_is_lo, F.col(if_lo)).otherwise(F.col(if_hi))

    return tot.select(
        "match_id",
        F.when(met, pick("lo_wins", "hi_wins")).cast("long").alias("h2h_home_wins"),
        F.when(met, pick("hi_wins", "lo_wins")).cast("long").alias("h2h_away_wins"),
        F.when(met, F.col("draws")).cast("long").alias("h2h_draws"),
        F.when(met, F.col("n")).cast("long").alias("h2h_matches_played"),
        F.when(met, pick("lo_goals", "hi_goals") / F.col("n")).alias("h2h_home_goals_avg"),
        F.when(met, pick("hi_goals", "lo_goals") / F.col("n")).alias("h2h_away_goals_avg"),
        F.when(met, (F.col("lo_goals") + F.col("hi_goals")) / F.col("n")).alias("h2h_total_goals_avg"),
        F.col("n").alias("prior_meetings"),
    )


def league_average_goals(matches: DataFrame, *, default: float = 2.5, lag: int = 2) -> DataFrame:
    """Mean total goals of the league's earlier matches, leaving out the latest one.

    With ``lag`` 1 the latest one counts too.  A league may hold most matches, as those
    without a league do where it is unknown, so time is cut into slices of about equal
    numbers of matches.
    """
    keyed, _ = in_ranges(matches.select("match_id", "date", "league", "total_goals"))
    aggs = [Agg("league_prior", "count", F.lit(1)), Agg("_sum", "sum", F.col("total_goals"))]
    tot = earlier_totals(keyed, ["league"], aggs, chunk="_range")
    left_out = lag - 1
    total = F.col("_sum")
    if left_out:
        last = RecentAgg("_last", "sum", F.col("total_goals"))
        tot = last_k_totals(tot, ["league"], "league_prior", left_out, [last], chunk="_range")
        total = total - F.col("_last")
    n = F.col("league_prior")
    avg = F.when(n >= lag, total / (n - left_out)).otherwise(F.lit(default))
    return tot.select("match_id", avg.alias("league_avg_goals"), "league_prior")


def stadium_record(matches: DataFrame, *, min_matches: int = MIN_VENUE_MATCHES) -> DataFrame:
    """The home team's win share and mean goals at exactly this stadium, before this match."""
    keyed = matches.select("match_id", "date", "home_team", "stadium", "home_goals", "away_goals")
    tot = earlier_totals(
        keyed,
        ["home_team", "stadium"],
        [
            Agg("n", "count", F.col("home_goals")),
            Agg("wins", "sum", (F.col("home_goals") > F.col("away_goals")).cast("long")),
            Agg("goals", "sum", F.col("home_goals")),
        ],
    )
    ok = F.col("stadium").isNotNull() & (F.col("n") >= min_matches)
    return tot.select(
        "match_id",
        F.when(ok, F.col("wins") / F.col("n")).alias("home_at_stadium_win_pct"),
        F.when(ok, F.col("goals") / F.col("n")).alias("home_at_stadium_goals_avg"),
    )


def join_on_match(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.join(b, "match_id", "left"), frames)
