"""Reference SQL (DuckDB dialect) stating what several jobs return.

Independent restatements of the job definitions over the raw tables,
registered as views under their table names.  The test suite runs each
statement in DuckDB and compares it with the Spark job.  Shared stages are
built as common table expressions from small templates so every statement
is self-contained text.
"""

from __future__ import annotations

from matchframe.functions.parse import WHITE_SPACE

_NUM_RE = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _num(col: str) -> str:
    v = f"TRY_CAST(regexp_extract({col}, '{_NUM_RE}', 1) AS DOUBLE)"
    return f"(CASE WHEN abs({v}) < 'inf'::DOUBLE THEN {v} END)"


def _name(col: str) -> str:
    ws = WHITE_SPACE.replace("'", "''")
    t = f"trim({col}, '{ws}')"
    return f"(CASE WHEN length({t}) > 0 THEN {t} END)"


_B_NUMERIC = [
    ("game_week", "game_week"), ("home_goals", "homeGoalCount"), ("away_goals", "awayGoalCount"),
    ("pre_home_xg", "team_a_xg_prematch"), ("pre_away_xg", "team_b_xg_prematch"),
    ("pre_match_home_ppg", "pre_match_home_ppg"), ("pre_match_away_ppg", "pre_match_away_ppg"),
    ("btts_potential", "btts_potential"), ("o05_potential", "o05_potential"), ("o15_potential", "o15_potential"),
    ("o25_potential", "o25_potential"), ("o35_potential", "o35_potential"), ("o45_potential", "o45_potential"),
    ("odds_over25", "odds_ft_over25"), ("odds_ft_home_team_win", "odds_ft_1"), ("odds_ft_draw", "odds_ft_x"),
    ("odds_ft_away_team_win", "odds_ft_2"),
] + [
    (f"{side}_{stat}", f"team_{ab}_{raw}")
    for side, ab in (("home", "a"), ("away", "b"))
    for stat, raw in (("shots", "shots"), ("shots_on_target", "shotsOnTarget"), ("attacks", "attacks"),
                      ("dangerous_attacks", "dangerous_attacks"), ("corners", "corners"),
                      ("yellow_cards", "yellow_cards"), ("red_cards", "red_cards"), ("penalties_won", "penalties_won"))
]

_EPOCH = _num("date_unix")
CANONICAL_B = f"""canon AS (
  SELECT CAST(line_no AS BIGINT) AS match_id,
    CASE WHEN {_EPOCH} >= -9214560000 AND {_EPOCH} < 9214646400
         THEN make_timestamp(CAST({_EPOCH} * 1000000 AS BIGINT)) END AS date,
    {_name('home_name')} AS home_team, {_name('away_name')} AS away_team,
    coalesce(fetched_league_name, 'Unknown') AS league,
    {', '.join(f'{_num(raw)} AS {name}' for name, raw in _B_NUMERIC)}
  FROM matches_b)"""

_MARKET = """(1.0 / nullif(odds_over25, 0))"""
MARKET_B = f"""market AS (
  SELECT *, home_goals + away_goals AS total_goals, pre_home_xg + pre_away_xg AS pre_total_xg,
    {_MARKET} AS IP_OVER, 2.5 + ({_MARKET} - 0.5) AS CTMCL,
    1.0 / nullif(odds_ft_home_team_win, 0) AS odds_ft_home_team_win_prob,
    1.0 / nullif(odds_ft_draw, 0) AS odds_ft_draw_prob,
    1.0 / nullif(odds_ft_away_team_win, 0) AS odds_ft_away_team_win_prob,
    1.0 / nullif(odds_ft_home_team_win, 0) AS odds_ft_1_prob,
    1.0 / nullif(odds_ft_away_team_win, 0) AS odds_ft_2_prob,
    CASE WHEN o25_potential IS NULL OR o15_potential IS NULL THEN NULL
         ELSE least(greatest(2.5 + (o25_potential - o15_potential) / 100.0, 0.5), 6.0) END AS avg_goals_market
  FROM canon)"""

_RULES_B = [
    ("invalid_dates", "date IS NOT NULL"),
    ("missing_goals", "home_goals IS NOT NULL AND away_goals IS NOT NULL"),
    ("negative_goals", "home_goals >= 0 AND away_goals >= 0"),
    ("invalid_xg", "pre_home_xg > 0 AND pre_away_xg > 0"),
    ("invalid_ppg", "pre_match_home_ppg >= 0 AND pre_match_away_ppg >= 0"),
    ("invalid_odds", "odds_over25 > 1.01"),
    ("invalid_ctmcl", "CTMCL > 0 AND CTMCL < 10"),
    ("invalid_shots", " AND ".join(
        f"{s}_shots IS NOT NULL AND {s}_shots_on_target IS NOT NULL AND {s}_shots >= 0 AND {s}_shots_on_target >= 0"
        f" AND {s}_shots_on_target <= {s}_shots" for s in ("home", "away"))),
    ("invalid_corners", "home_corners >= 0 AND away_corners >= 0"),
    ("invalid_cards", "home_yellow_cards >= 0 AND away_yellow_cards >= 0 AND home_red_cards >= 0 "
                      "AND away_red_cards >= 0"),
    ("invalid_odds_ft_home_team_win_prob", "odds_ft_home_team_win_prob > 0 AND odds_ft_home_team_win_prob < 1"),
    ("invalid_odds_ft_draw_prob", "odds_ft_draw_prob > 0 AND odds_ft_draw_prob < 1"),
    ("invalid_odds_ft_away_team_win_prob", "odds_ft_away_team_win_prob > 0 AND odds_ft_away_team_win_prob < 1"),
    ("missing_team", "home_team IS NOT NULL AND away_team IS NOT NULL"),
]
JUDGED_B = "judged AS (SELECT *, CASE " + " ".join(
    f"WHEN NOT coalesce({cond}, false) THEN '{reason}'" for reason, cond in _RULES_B
) + " END AS reject_reason FROM market)"

_POTS = ["btts_potential", "o05_potential", "o15_potential", "o25_potential", "o35_potential", "o45_potential"]
_COUNTS = [f"{s}_{c}" for s in ("home", "away") for c in ("attacks", "dangerous_attacks", "penalties_won")]
CLEAN_B = "clean AS (SELECT * REPLACE (" + ", ".join(
    [f"coalesce({p}, 50.0) AS {p}" for p in _POTS] + [f"coalesce({c}, 0.0) AS {c}" for c in _COUNTS]
) + ") FROM judged WHERE reject_reason IS NULL)"

BASE_B = f"WITH {CANONICAL_B},\n{MARKET_B},\n{JUDGED_B},\n{CLEAN_B}"

SCORES = """latest AS (
  SELECT model, line_no, arg_max(forecast_id, (issued_at, forecast_id)) AS forecast_id,
    arg_max(pred_home_goals, (issued_at, forecast_id)) AS raw_home,
    arg_max(pred_away_goals, (issued_at, forecast_id)) AS raw_away
  FROM forecasts WHERE pred_home_goals IS NOT NULL AND pred_away_goals IS NOT NULL GROUP BY model, line_no),
scores AS (
  SELECT l.forecast_id, l.model, c.match_id, c.date, c.league, c.home_team, c.away_team, c.home_goals,
    c.away_goals, c.total_goals, c.CTMCL, c.IP_OVER, c.odds_ft_home_team_win_prob AS prob_home,
    c.odds_ft_away_team_win_prob AS prob_away, greatest(l.raw_home, 0.0) AS pred_home_goals,
    greatest(l.raw_away, 0.0) AS pred_away_goals, greatest(l.raw_home, 0.0) + greatest(l.raw_away, 0.0) AS pred_total_goals
  FROM latest l JOIN clean c ON l.line_no = c.match_id)"""


def _label(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} >= 75 THEN 'VERY HIGH' WHEN {x} >= 60 THEN 'HIGH' "
            f"WHEN {x} >= 45 THEN 'MEDIUM' WHEN {x} >= 30 THEN 'LOW' ELSE 'VERY LOW' END")


_OU = ("least(greatest(100.0 * (0.6 * least(abs(pred_total_goals - CTMCL) / 1.5, 1.0) + 0.4 * "
       "(CASE WHEN IP_OVER IS NULL THEN 0.5 WHEN (pred_total_goals > CTMCL) = (IP_OVER > 0.5) "
       "THEN 0.5 + abs(IP_OVER - 0.5) ELSE 0.0 END)), 0.0), 100.0)")
_ML = ("least(greatest(100.0 * (0.6 * least(abs(pred_home_goals - pred_away_goals) / 2.0, 1.0) + 0.4 * "
       "(CASE WHEN prob_home IS NULL OR prob_away IS NULL THEN 0.5 WHEN (pred_home_goals > pred_away_goals AND "
       "prob_home > prob_away) OR (pred_away_goals > pred_home_goals AND prob_away > prob_home) THEN 0.5 + 0.5 * "
       "abs(prob_home - prob_away) ELSE 0.0 END) - 0.3 * (CASE WHEN abs(pred_home_goals - pred_away_goals) < 0.15 "
       "THEN 1.0 ELSE 0.0 END)), 0.0), 100.0)")
GRADED = f"""g1 AS (
  SELECT *,
    CAST(pred_total_goals > CTMCL AS INTEGER) AS pred_over_ctmcl,
    CAST(total_goals > CTMCL AS INTEGER) AS actual_over_ctmcl,
    CAST((pred_total_goals > CTMCL) = (total_goals > CTMCL) AS INTEGER) AS ou_correct,
    CAST(pred_home_goals > pred_away_goals AS INTEGER) AS pred_home_win,
    CAST(pred_away_goals > pred_home_goals AS INTEGER) AS pred_away_win,
    CAST(abs(pred_home_goals - pred_away_goals) < 0.15 AS INTEGER) AS pred_draw,
    CAST(home_goals > away_goals AS INTEGER) AS actual_home_win,
    CAST(away_goals > home_goals AS INTEGER) AS actual_away_win,
    CAST(home_goals = away_goals AS INTEGER) AS actual_draw,
    CAST((pred_home_goals > pred_away_goals AND home_goals > away_goals) OR
         (pred_away_goals > pred_home_goals AND away_goals > home_goals) AS INTEGER) AS moneyline_correct,
    abs(home_goals - pred_home_goals) AS home_error, abs(away_goals - pred_away_goals) AS away_error,
    abs(total_goals - pred_total_goals) AS prediction_error, abs(pred_total_goals - CTMCL) AS diff_from_ctmcl,
    pred_total_goals - CTMCL AS ctmcl_diff, abs(pred_home_goals - pred_away_goals) AS goal_diff_pred,
    {_OU} AS ou_confidence, {_ML} AS ml_confidence
  FROM scores),
graded AS (
  SELECT *, CAST(home_error <= 0.5 AS INTEGER) AS home_accurate, CAST(away_error <= 0.5 AS INTEGER) AS away_accurate,
    least(greatest((ou_confidence + ml_confidence) / 2.0, 0.0), 100.0) AS overall_confidence,
    CASE WHEN prediction_error <= 0.2 THEN '0.0-0.2' WHEN prediction_error <= 0.4 THEN '0.2-0.4'
         WHEN prediction_error <= 0.6 THEN '0.4-0.6' WHEN prediction_error <= 0.8 THEN '0.6-0.8'
         WHEN prediction_error <= 1.0 THEN '0.8-1.0' WHEN prediction_error <= 100 THEN '1.0+' END AS delta_bucket
  FROM g1)"""

BASE_G = f"{BASE_B},\n{SCORES},\n{GRADED}"


def _sides(template: str) -> str:
    return ", ".join(template.format(s=s) for s in ("home", "away"))


_ORD = "ORDER BY date, match_id"
_ALL = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_L5 = "ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING"


def _venue(side: str, other: str) -> str:
    w = f"(PARTITION BY {side}_team {_ORD} {_ALL})"
    stats = [("xg_avg", f"pre_{side}_xg"), ("goals_avg", f"{side}_goals"), ("goals_conceded_avg", f"{other}_goals"),
             ("shots_avg", f"{side}_shots"), ("shots_on_target_avg", f"{side}_shots_on_target"),
             ("corners_avg", f"{side}_corners"), ("yellow_cards_avg", f"{side}_yellow_cards"),
             ("red_cards_avg", f"{side}_red_cards"), ("total_cards_avg", f"{side}_yellow_cards + {side}_red_cards"),
             ("attacks_avg", f"{side}_attacks"), ("dangerous_attacks_avg", f"{side}_dangerous_attacks"),
             ("penalties_won_avg", f"{side}_penalties_won")]
    n = f"count(*) OVER {w}"
    return ", ".join(f"CASE WHEN {n} >= 3 THEN avg({e}) OVER {w} END AS {side}_{o}" for o, e in stats)


def _accuracy(side: str) -> str:
    w = f"(PARTITION BY {side}_team {_ORD} {_ALL})"
    n = f"count(*) OVER {w}"
    shots = f"sum({side}_shots) OVER {w}"
    sot = f"sum({side}_shots_on_target) OVER {w}"
    return (f"CASE WHEN {n} >= 3 THEN (CASE WHEN {shots} > 0 THEN {sot} / {shots} ELSE 0.33 END) END "
            f"AS {side}_shots_accuracy_avg")


def _recent(side: str, other: str) -> str:
    w_all = f"(PARTITION BY {side}_team {_ORD} {_ALL})"
    w5 = f"(PARTITION BY {side}_team {_ORD} {_L5})"
    n = f"count(*) OVER {w_all}"
    out = []
    for o, e in [("xg_recent", f"pre_{side}_xg"), ("recent_goals", f"{side}_goals"),
                 ("recent_conceded", f"{other}_goals"), ("corners_recent", f"{side}_corners"),
                 ("dangerous_attacks_recent", f"{side}_dangerous_attacks")]:
        out.append(f"CASE WHEN {n} >= 3 THEN avg({e}) OVER {w5} END AS {side}_{o}")
    out.append(f"CASE WHEN {n} >= 3 THEN (CASE WHEN {n} <= 5 THEN 0.0 ELSE avg(pre_{side}_xg) OVER {w5} - "
               f"avg(pre_{side}_xg) OVER {w_all} END) END AS {side}_xg_momentum")
    return ", ".join(out)


def _form(side: str, other: str) -> str:
    w_all = f"(PARTITION BY {side}_team {_ORD} {_ALL})"
    w5 = f"(PARTITION BY {side}_team {_ORD} {_L5})"
    n = f"count(*) OVER {w_all}"
    pts = f"CASE WHEN {side}_goals > {other}_goals THEN 3 WHEN {side}_goals = {other}_goals THEN 1 ELSE 0 END"
    won = f"CAST({side}_goals > {other}_goals AS INTEGER)"
    streak = f"list_reduce(list_prepend(0, list({won}) OVER {w5}), lambda a, x: (a + 1) * x)"
    return (f"CASE WHEN {n} >= 3 THEN CAST({streak} AS INTEGER) END AS {side}_win_streak",
            f"CASE WHEN {n} >= 3 THEN CAST(sum({pts}) OVER {w5} AS INTEGER) END AS {side}_form_points")


_VENUE_SELECT = ", ".join([_venue("home", "away"), _venue("away", "home")])

REFERENCE_SQL: dict[str, str] = {}

REFERENCE_SQL["canonical_matches_b"] = f"WITH {CANONICAL_B} SELECT * FROM canon"
REFERENCE_SQL["market_line"] = (
    f"WITH {CANONICAL_B},\n{MARKET_B} SELECT match_id, total_goals, pre_total_xg, IP_OVER, CTMCL FROM market")
REFERENCE_SQL["implied_win_probabilities"] = (
    f"WITH {CANONICAL_B},\n{MARKET_B} SELECT match_id, odds_ft_home_team_win_prob, odds_ft_draw_prob, "
    "odds_ft_away_team_win_prob, odds_ft_1_prob, odds_ft_2_prob FROM market")
REFERENCE_SQL["market_goals_from_potentials"] = (
    f"WITH {CANONICAL_B},\n{MARKET_B} SELECT match_id, avg_goals_market FROM market")
REFERENCE_SQL["fill_optional_stats"] = f"WITH {CANONICAL_B} SELECT match_id, " + ", ".join(
    [f"coalesce({p}, 50.0) AS {p}" for p in _POTS] + [f"coalesce({c}, 0.0) AS {c}" for c in _COUNTS]) + " FROM canon"
REFERENCE_SQL["first_lines_in_file_order"] = "SELECT * FROM matches_b ORDER BY line_no LIMIT 20000"
REFERENCE_SQL["reject_reasons_b"] = f"WITH {CANONICAL_B},\n{MARKET_B},\n{JUDGED_B} SELECT match_id, reject_reason FROM judged"
REFERENCE_SQL["cleaning_ledger_b"] = f"""WITH {CANONICAL_B},\n{MARKET_B},\n{JUDGED_B},
  counted AS (SELECT coalesce(reject_reason, 'kept') AS reason, count(*) AS lines FROM judged GROUP BY 1),
  full_ledger AS (SELECT 'kept' AS reason, 0 AS lines UNION ALL SELECT reason, lines FROM counted)
SELECT reason, CAST(sum(lines) AS BIGINT) AS lines, 100.0 * sum(lines) / (SELECT count(*) FROM matches_b) AS pct_of_input
FROM full_ledger GROUP BY reason"""
REFERENCE_SQL["target_summary"] = f"""{BASE_B}
SELECT count(*) AS rows, avg(home_goals) AS home_goals_mean, stddev_samp(home_goals) AS home_goals_std,
  avg(away_goals) AS away_goals_mean, stddev_samp(away_goals) AS away_goals_std,
  avg(total_goals) AS total_goals_mean, stddev_samp(total_goals) AS total_goals_std
FROM judged WHERE reject_reason IS NULL OR reject_reason NOT IN ('invalid_dates', 'missing_goals', 'negative_goals')"""
REFERENCE_SQL["market_line_summary"] = f"""{BASE_B}
SELECT count(*) AS rows, avg(CTMCL) AS ctmcl_mean, stddev_samp(CTMCL) AS ctmcl_std, min(CTMCL) AS ctmcl_min,
  max(CTMCL) AS ctmcl_max, avg(IP_OVER) AS ip_over_mean
FROM judged WHERE reject_reason IS NULL OR reject_reason NOT IN ('invalid_dates', 'missing_goals', 'negative_goals',
  'invalid_xg', 'invalid_ppg', 'invalid_odds', 'invalid_ctmcl')"""
REFERENCE_SQL["chronological_index"] = f"{BASE_B} SELECT match_id, row_number() OVER ({_ORD}) - 1 AS idx FROM clean"
REFERENCE_SQL["venue_history_averages"] = f"{BASE_B} SELECT match_id, {_VENUE_SELECT} FROM clean"
REFERENCE_SQL["shot_accuracy_history"] = f"{BASE_B} SELECT match_id, {_accuracy('home')}, {_accuracy('away')} FROM clean"
REFERENCE_SQL["recent_form"] = (
    f"{BASE_B} SELECT match_id, {_recent('home', 'away')}, {_recent('away', 'home')} FROM clean")
_HS, _HF = _form("home", "away")
_AS, _AF = _form("away", "home")
REFERENCE_SQL["streak_and_form_points"] = f"{BASE_B} SELECT match_id, {_HS}, {_AS}, {_HF}, {_AF} FROM clean"
REFERENCE_SQL["league_average_goals"] = f"""{BASE_B}
SELECT match_id, coalesce(avg(total_goals) OVER (PARTITION BY league {_ORD}
  ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING), 2.5) AS league_avg_goals FROM clean"""
REFERENCE_SQL["rest_days"] = f"""{BASE_B},
  sides AS (SELECT match_id, date, home_team AS team, 'home' AS side FROM clean
            UNION ALL SELECT match_id, date, away_team, 'away' FROM clean),
  last_seen AS (SELECT match_id, side, date, max(date) OVER (PARTITION BY team {_ORD}, side {_ALL}) AS prev FROM sides)
SELECT match_id,
  max(CASE WHEN side = 'home' THEN CAST(floor((epoch(date) - epoch(prev)) / 86400) AS BIGINT) END) AS days_since_last_home,
  max(CASE WHEN side = 'away' THEN CAST(floor((epoch(date) - epoch(prev)) / 86400) AS BIGINT) END) AS days_since_last_away
FROM last_seen GROUP BY match_id"""
_PAIR = f"(PARTITION BY least(home_team, away_team), greatest(home_team, away_team) {_ORD} {_ALL})"
REFERENCE_SQL["head_to_head_record"] = f"""{BASE_B},
  o AS (SELECT *, home_team = least(home_team, away_team) AS home_is_lo,
    CASE WHEN home_team = least(home_team, away_team) THEN home_goals ELSE away_goals END AS lo_goals,
    CASE WHEN home_team = least(home_team, away_team) THEN away_goals ELSE home_goals END AS hi_goals FROM clean),
  t AS (SELECT match_id, home_is_lo, count(*) OVER {_PAIR} AS n,
    sum(CAST(lo_goals > hi_goals AS BIGINT)) OVER {_PAIR} AS lo_wins,
    sum(CAST(hi_goals > lo_goals AS BIGINT)) OVER {_PAIR} AS hi_wins,
    sum(CAST(lo_goals = hi_goals AS BIGINT)) OVER {_PAIR} AS draws,
    sum(lo_goals) OVER {_PAIR} AS lo_g, sum(hi_goals) OVER {_PAIR} AS hi_g FROM o)
SELECT match_id,
  CASE WHEN n > 0 THEN CASE WHEN home_is_lo THEN lo_wins ELSE hi_wins END END AS h2h_home_wins,
  CASE WHEN n > 0 THEN CASE WHEN home_is_lo THEN hi_wins ELSE lo_wins END END AS h2h_away_wins,
  CASE WHEN n > 0 THEN draws END AS h2h_draws, CASE WHEN n > 0 THEN n END AS h2h_matches_played,
  CASE WHEN n > 0 THEN (CASE WHEN home_is_lo THEN lo_g ELSE hi_g END) / n END AS h2h_home_goals_avg,
  CASE WHEN n > 0 THEN (CASE WHEN home_is_lo THEN hi_g ELSE lo_g END) / n END AS h2h_away_goals_avg,
  CASE WHEN n > 0 THEN (lo_g + hi_g) / n END AS h2h_total_goals_avg
FROM t"""
REFERENCE_SQL["prior_match_counts"] = f"""{BASE_B},
  sides AS (SELECT match_id, date, home_team AS team, 'home' AS side FROM clean
            UNION ALL SELECT match_id, date, away_team, 'away' FROM clean),
  anyv AS (SELECT match_id, side, count(*) OVER (PARTITION BY team {_ORD}, side {_ALL}) AS n FROM sides),
  anyp AS (SELECT match_id, max(CASE WHEN side = 'home' THEN n END) AS home_prior_any,
           max(CASE WHEN side = 'away' THEN n END) AS away_prior_any FROM anyv GROUP BY match_id)
SELECT c.match_id, count(*) OVER (PARTITION BY home_team {_ORD} {_ALL}) AS home_prior_home,
  count(*) OVER (PARTITION BY away_team {_ORD} {_ALL}) AS away_prior_away, a.home_prior_any, a.away_prior_any,
  count(*) OVER {_PAIR} AS prior_meetings, count(*) OVER (PARTITION BY league {_ORD} {_ALL}) AS league_prior
FROM clean c JOIN anyp a USING (match_id)"""

REFERENCE_SQL["forecast_scores"] = f"{BASE_B},\n{SCORES} SELECT * FROM scores"
REFERENCE_SQL["grade_over_under"] = f"""{BASE_G}
SELECT forecast_id, pred_over_ctmcl, actual_over_ctmcl, ou_correct,
  CASE WHEN pred_over_ctmcl = 1 THEN 'OVER' ELSE 'UNDER' END AS prediction_label,
  CASE WHEN ou_correct = 1 THEN 'CORRECT' ELSE 'WRONG' END AS result FROM graded"""
REFERENCE_SQL["grade_moneyline"] = f"""{BASE_G}
SELECT forecast_id, pred_home_win, pred_away_win, pred_draw, actual_home_win, actual_away_win, actual_draw,
  moneyline_correct, CASE WHEN pred_home_win = 1 THEN 'HOME' WHEN pred_away_win = 1 THEN 'AWAY' ELSE 'DRAW' END
  AS moneyline_prediction, CASE WHEN moneyline_correct = 1 THEN 'CORRECT' ELSE 'WRONG' END AS moneyline_result
FROM graded"""
REFERENCE_SQL["prediction_errors"] = f"""{BASE_G}
SELECT forecast_id, home_error, away_error, prediction_error, diff_from_ctmcl, ctmcl_diff, goal_diff_pred,
  home_accurate, away_accurate FROM graded"""
REFERENCE_SQL["error_buckets"] = f"""{BASE_G}
SELECT forecast_id, delta_bucket, """ + ", ".join(
    f"CASE WHEN delta_bucket = '{b}' THEN 'Yes' ELSE 'No' END AS {t}" for b, t in zip(
        ["0.0-0.2", "0.2-0.4", "0.4-0.6", "0.6-0.8", "0.8-1.0", "1.0+"],
        ["TypeA", "TypeB", "TypeC", "TypeD", "TypeE", "TypeF"])) + " FROM graded"
REFERENCE_SQL["ou_confidence"] = f"{BASE_G} SELECT forecast_id, ou_confidence, {_label('ou_confidence')} AS ou_confidence_label FROM graded"
REFERENCE_SQL["ml_confidence"] = f"{BASE_G} SELECT forecast_id, ml_confidence, {_label('ml_confidence')} AS ml_confidence_label FROM graded"
REFERENCE_SQL["overall_confidence"] = (
    f"{BASE_G} SELECT forecast_id, overall_confidence, {_label('overall_confidence')} AS overall_confidence_label "
    "FROM graded")


REFERENCE_SQL["confidence_with_track_record"] = f"""{BASE_G},
  issues AS (SELECT g.*, f.issued_at FROM graded g JOIN forecasts f USING (forecast_id)),
  past AS (SELECT i.forecast_id, i.overall_confidence,
      (SELECT avg(p.prediction_error) FROM issues p
       WHERE p.model = i.model AND p.issued_at < p.date AND p.date::DATE < i.issued_at::DATE) AS past_error
    FROM issues i),
  lowered AS (SELECT forecast_id, past_error,
      overall_confidence * coalesce(greatest(0, 1 - past_error / 2), 1) AS overall_confidence FROM past)
SELECT *, {_label('overall_confidence')} AS overall_confidence_label FROM lowered"""


def _r2(p: str, a: str) -> str:
    sse = f"sum(({p} - {a}) * ({p} - {a}))"
    sst = f"(var_pop({a}) * count({a}))"
    return f"CASE WHEN {sst} > 0 THEN 1 - {sse} / {sst} WHEN {sse} = 0 THEN 1.0 ELSE 0.0 END"


REFERENCE_SQL["regression_metrics"] = f"{BASE_G} SELECT model, count(*) AS rows, " + ", ".join(
    f"avg(abs({p} - {a})) AS {t}_mae, sqrt(avg(({p} - {a}) * ({p} - {a}))) AS {t}_rmse, {_r2(p, a)} AS {t}_r2"
    for t, p, a in (("home", "pred_home_goals", "home_goals"), ("away", "pred_away_goals", "away_goals"),
                    ("total", "pred_total_goals", "total_goals"))) + " FROM graded GROUP BY model"
REFERENCE_SQL["prediction_bias"] = f"""{BASE_G}
SELECT model, t.target, t.mean_pred, t.mean_actual, t.mean_pred - t.mean_actual AS bias FROM (
  SELECT model, [{{'target': 'home', 'mean_pred': avg(pred_home_goals), 'mean_actual': avg(home_goals)}},
                 {{'target': 'away', 'mean_pred': avg(pred_away_goals), 'mean_actual': avg(away_goals)}},
                 {{'target': 'total', 'mean_pred': avg(pred_total_goals), 'mean_actual': avg(total_goals)}}] AS l
  FROM graded GROUP BY model), unnest(l) AS u(t)"""
REFERENCE_SQL["tolerance_accuracy"] = f"""{BASE_G}
SELECT model, avg(CASE WHEN home_error <= 0.5 THEN 1.0 ELSE 0.0 END) AS home_acc_05,
  avg(CASE WHEN away_error <= 0.5 THEN 1.0 ELSE 0.0 END) AS away_acc_05 FROM graded GROUP BY model"""
REFERENCE_SQL["over_under_accuracy"] = f"""{BASE_G}
SELECT model, avg(ou_correct) AS ou_accuracy, (avg(ou_correct) - 0.5) * 100 AS ou_edge,
  CAST(sum(pred_over_ctmcl) AS BIGINT) AS pred_over, CAST(sum(actual_over_ctmcl) AS BIGINT) AS actual_over,
  sum(pred_over_ctmcl) / count(*) AS pred_over_share, sum(actual_over_ctmcl) / count(*) AS actual_over_share
FROM graded GROUP BY model"""
REFERENCE_SQL["over_under_confusion"] = f"""{BASE_G},
  c AS (SELECT model, count_if(pred_over_ctmcl = 1 AND actual_over_ctmcl = 1) AS tp,
    count_if(pred_over_ctmcl = 1 AND actual_over_ctmcl = 0) AS fp,
    count_if(pred_over_ctmcl = 0 AND actual_over_ctmcl = 0) AS tn,
    count_if(pred_over_ctmcl = 0 AND actual_over_ctmcl = 1) AS fn FROM graded GROUP BY model),
  p AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
    CASE WHEN tp + fp > 0 THEN (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END) END AS recall FROM c)
SELECT model, tp, fp, tn, fn, precision, recall,
  CASE WHEN tp + fp > 0 THEN (CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
  ELSE 0.0 END) END AS f1 FROM p"""
REFERENCE_SQL["moneyline_accuracy"] = f"""{BASE_G}
SELECT model, avg(moneyline_correct) AS ml_accuracy, (avg(moneyline_correct) - 0.333) * 100 AS ml_edge,
  CAST(sum(pred_home_win) AS BIGINT) AS pred_home_wins, CAST(sum(pred_away_win) AS BIGINT) AS pred_away_wins,
  CAST(sum(actual_home_win) AS BIGINT) AS actual_home_wins, CAST(sum(actual_away_win) AS BIGINT) AS actual_away_wins,
  CAST(sum(actual_draw) AS BIGINT) AS actual_draws FROM graded GROUP BY model"""
REFERENCE_SQL["error_distribution"] = f"""{BASE_G}
SELECT model, avg(prediction_error) AS avg_error, median(prediction_error) AS median_error,
  stddev_pop(prediction_error) AS std_error, min(prediction_error) AS min_error, max(prediction_error) AS max_error
FROM graded GROUP BY model"""
REFERENCE_SQL["type_a_report"] = f"""{BASE_G}
SELECT model, count_if(prediction_error <= 0.2) AS type_a_count,
  100.0 * count_if(prediction_error <= 0.2) / count(*) AS type_a_pct,
  coalesce(avg(CASE WHEN prediction_error <= 0.2 THEN ou_correct END), 0.0) AS type_a_ou_accuracy,
  avg(CASE WHEN prediction_error <= 0.2 THEN prediction_error END) AS type_a_mean_delta FROM graded GROUP BY model"""
REFERENCE_SQL["bucket_distribution"] = f"""{BASE_G},
  m AS (SELECT model, count(*) AS n FROM graded GROUP BY model),
  b AS (SELECT unnest(['0.0-0.2', '0.2-0.4', '0.4-0.6', '0.6-0.8', '0.8-1.0', '1.0+']) AS delta_bucket),
  c AS (SELECT model, delta_bucket, count(*) AS cnt FROM graded WHERE delta_bucket IS NOT NULL GROUP BY ALL)
SELECT m.model, b.delta_bucket, CAST(coalesce(c.cnt, 0) AS BIGINT) AS count, 100.0 * coalesce(c.cnt, 0) / m.n AS pct
FROM m, b LEFT JOIN c ON c.model = m.model AND c.delta_bucket = b.delta_bucket"""
REFERENCE_SQL["confidence_summary"] = f"""{BASE_G},
  m AS (SELECT model, count(*) AS n, avg(ou_confidence) AS mean_ou_confidence, avg(ml_confidence) AS mean_ml_confidence,
        avg(overall_confidence) AS mean_overall_confidence FROM graded GROUP BY model),
  l AS (SELECT unnest(['VERY HIGH', 'HIGH', 'MEDIUM', 'LOW', 'VERY LOW']) AS label),
  c AS (SELECT model, {_label('overall_confidence')} AS label, count(*) AS cnt FROM graded GROUP BY ALL)
SELECT m.model, l.label, CAST(coalesce(c.cnt, 0) AS BIGINT) AS count, 100.0 * coalesce(c.cnt, 0) / m.n AS pct,
  m.mean_ou_confidence, m.mean_ml_confidence, m.mean_overall_confidence
FROM m, l LEFT JOIN c ON c.model = m.model AND c.label = l.label"""
REFERENCE_SQL["confidence_calibration"] = f"""{BASE_G},
  b AS (SELECT *, CASE WHEN overall_confidence >= 0 AND overall_confidence < 45 THEN '0-45%'
    WHEN overall_confidence >= 45 AND overall_confidence < 60 THEN '45-60%'
    WHEN overall_confidence >= 60 AND overall_confidence < 75 THEN '60-75%'
    WHEN overall_confidence >= 75 AND overall_confidence < 100 THEN '75-100%' END AS band FROM graded)
SELECT model, band, count(*) AS count, avg(ou_correct) AS ou_accuracy FROM b WHERE band IS NOT NULL GROUP BY ALL"""
REFERENCE_SQL["confidence_cohorts"] = f"""{BASE_G},
  m AS (SELECT model, count(*) AS n FROM graded GROUP BY model),
  x AS (SELECT model, 'high_60' AS cohort, * EXCLUDE (model) FROM graded WHERE overall_confidence >= 60
        UNION ALL SELECT model, 'very_high_75', * EXCLUDE (model) FROM graded WHERE overall_confidence >= 75
        UNION ALL SELECT model, 'low_45', * EXCLUDE (model) FROM graded WHERE overall_confidence < 45)
SELECT x.model, cohort, count(*) AS count, 100.0 * count(*) / any_value(m.n) AS pct, avg(ou_correct) AS ou_accuracy,
  avg(moneyline_correct) AS ml_accuracy, avg(overall_confidence) AS mean_confidence
FROM x JOIN m USING (model) GROUP BY x.model, cohort"""
REFERENCE_SQL["confidence_bands"] = f"""{BASE_G},
  b AS (SELECT *, CASE WHEN overall_confidence >= 75 THEN 'high' WHEN overall_confidence >= 50 THEN 'medium'
    WHEN overall_confidence < 50 THEN 'low' END AS band FROM graded),
  u AS (SELECT * FROM b WHERE band IS NOT NULL UNION ALL SELECT * REPLACE ('overall' AS band) FROM b)
SELECT model, band, count(*) AS count, avg(home_accurate) AS home_accuracy, avg(away_accurate) AS away_accuracy,
  avg(ou_correct) AS ou_accuracy, avg(moneyline_correct) AS ml_accuracy FROM u GROUP BY model, band"""
REFERENCE_SQL["error_bucket_report"] = f"""{BASE_G},
  m AS (SELECT model, count(*) AS n FROM graded GROUP BY model),
  b AS (SELECT *, CASE WHEN prediction_error >= 0 AND prediction_error < 0.2 THEN 'TypeA'
    WHEN prediction_error >= 0.2 AND prediction_error < 0.4 THEN 'TypeB'
    WHEN prediction_error >= 0.4 AND prediction_error < 0.6 THEN 'TypeC'
    WHEN prediction_error >= 0.6 AND prediction_error < 0.8 THEN 'TypeD'
    WHEN prediction_error >= 0.8 AND prediction_error < 1.0 THEN 'TypeE'
    WHEN prediction_error >= 1.0 AND prediction_error < 100 THEN 'TypeF' END AS bucket FROM graded)
SELECT b.model, bucket, count(*) AS count, 100.0 * count(*) / any_value(m.n) AS pct, avg(ou_correct) AS ou_accuracy,
  avg(moneyline_correct) AS ml_accuracy, avg(CTMCL) AS mean_ctmcl, avg(prediction_error) AS mean_delta
FROM b JOIN m USING (model) WHERE bucket IS NOT NULL GROUP BY b.model, bucket"""
_COMPARE = f"""cmp AS (SELECT model, avg(abs(pred_total_goals - total_goals)) AS total_mae,
  sqrt(avg((pred_total_goals - total_goals) * (pred_total_goals - total_goals))) AS total_rmse,
  {_r2('pred_total_goals', 'total_goals')} AS total_r2,
  avg(abs(pred_home_goals - home_goals)) AS home_mae, avg(abs(pred_away_goals - away_goals)) AS away_mae,
  avg(CASE WHEN home_error <= 0.5 THEN 1.0 ELSE 0.0 END) AS home_acc_05,
  avg(CASE WHEN away_error <= 0.5 THEN 1.0 ELSE 0.0 END) AS away_acc_05,
  avg(ou_correct) AS ou_accuracy, (avg(ou_correct) - 0.5) * 100 AS ou_edge,
  avg(moneyline_correct) AS ml_accuracy, (avg(moneyline_correct) - 0.333) * 100 AS ml_edge,
  avg(prediction_error) AS avg_error, median(prediction_error) AS median_error,
  count_if(prediction_error <= 0.2) AS type_a_count,
  coalesce(avg(CASE WHEN prediction_error <= 0.2 THEN ou_correct END), 0.0) AS type_a_accuracy
  FROM graded GROUP BY model)"""
REFERENCE_SQL["compare_models"] = f"{BASE_G},\n{_COMPARE} SELECT * FROM cmp"
REFERENCE_SQL["rank_models"] = (
    f"{BASE_G},\n{_COMPARE} SELECT model, CAST(row_number() OVER (ORDER BY total_mae, model) AS INTEGER) AS rank, "
    "total_mae FROM cmp")
REFERENCE_SQL["champion_model"] = (
    f"{BASE_G},\n{_COMPARE} SELECT model, 1 AS rank, total_mae FROM cmp ORDER BY total_mae, model LIMIT 1")
REFERENCE_SQL["sample_predictions"] = f"""{BASE_B},\n{SCORES}
SELECT model, rank, forecast_id, match_id FROM (SELECT model, CAST(row_number() OVER (PARTITION BY model
  ORDER BY date, match_id) AS INTEGER) AS rank, forecast_id, match_id FROM scores) WHERE rank <= 5"""
REFERENCE_SQL["league_over_under_form"] = f"""{BASE_B},
  f AS (SELECT league, CTMCL, total_goals,
    CASE WHEN count(*) OVER (PARTITION BY home_team {_ORD} {_ALL}) >= 3
         THEN avg(home_goals) OVER (PARTITION BY home_team {_ORD} {_ALL}) END AS hg,
    CASE WHEN count(*) OVER (PARTITION BY away_team {_ORD} {_ALL}) >= 3
         THEN avg(away_goals) OVER (PARTITION BY away_team {_ORD} {_ALL}) END AS ag FROM clean)
SELECT league, count(*) AS matches, avg(CASE WHEN (hg + ag > CTMCL) = (total_goals > CTMCL) THEN 1.0 ELSE 0.0 END)
  AS ou_accuracy, (avg(CASE WHEN (hg + ag > CTMCL) = (total_goals > CTMCL) THEN 1.0 ELSE 0.0 END) - 0.5) * 100
  AS ou_edge FROM f WHERE hg IS NOT NULL AND ag IS NOT NULL GROUP BY league"""

# ---------------------------------------------------------------- modelling rows on history-free features

_BASE_FEATURES = [
    ("CTMCL", "CTMCL"), ("avg_goals_market", "avg_goals_market"), ("team_a_xg_prematch", "pre_home_xg"),
    ("team_b_xg_prematch", "pre_away_xg"), ("pre_match_home_ppg", "pre_match_home_ppg"),
    ("pre_match_away_ppg", "pre_match_away_ppg"), ("o25_potential", "o25_potential"),
    ("o35_potential", "o35_potential"), ("odds_ft_1_prob", "odds_ft_1_prob"), ("odds_ft_2_prob", "odds_ft_2_prob"),
]
_BASE_WEIGHTS = {"CTMCL": 2.0, "avg_goals_market": 1.4, "team_a_xg_prematch": 1.3, "team_b_xg_prematch": 1.3,
                 "odds_ft_1_prob": 1.3, "odds_ft_2_prob": 1.3, "pre_match_home_ppg": 1.2, "pre_match_away_ppg": 1.2,
                 "o25_potential": 1.1, "o35_potential": 1.0}
_NOT_NULL = " AND ".join(f"{src} IS NOT NULL" for _, src in _BASE_FEATURES)
_SPLIT = f"""r AS (SELECT *, row_number() OVER ({_ORD}) - 1 AS pos, count(*) OVER () AS n FROM clean WHERE {_NOT_NULL}),
  s AS (SELECT *, CASE WHEN pos < (n * 600) // 1000 THEN 'train' WHEN pos < (n * 800) // 1000 THEN 'validation'
    ELSE 'test' END AS split FROM r)"""
REFERENCE_SQL["time_split"] = f"{BASE_B},\n{_SPLIT} SELECT match_id, pos, split FROM s"
REFERENCE_SQL["split_summary"] = f"""{BASE_B},\n{_SPLIT}
SELECT split, count(*) AS rows, count(*) / any_value(n) AS share, min(date) AS first_date, max(date) AS last_date
FROM s GROUP BY split"""
REFERENCE_SQL["standardize_features"] = f"{BASE_B},\n{_SPLIT}\n" + " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {_BASE_WEIGHTS[name]} AS weight, avg({_BASE_WEIGHTS[name]} * {src}) AS mean, "
    f"coalesce(nullif(stddev_pop({_BASE_WEIGHTS[name]} * {src}), 0), 1.0) AS scale FROM s WHERE split = 'train'"
    for name, src in _BASE_FEATURES)
_GATE = f"""gate AS (SELECT match_id, date,
    count(*) OVER (PARTITION BY home_team {_ORD} {_ALL}) AS hh,
    count(*) OVER (PARTITION BY away_team {_ORD} {_ALL}) AS aa,
    count(*) OVER {_PAIR} AS mm FROM clean),
  kept AS (SELECT match_id, date FROM gate WHERE hh >= 3 AND aa >= 3 AND mm >= 1)"""
REFERENCE_SQL["complete_history_filter"] = f"{BASE_B},\n{_GATE} SELECT match_id FROM kept"
REFERENCE_SQL["skip_warmup"] = f"""{BASE_B},\n{_GATE}
SELECT match_id FROM (SELECT match_id, row_number() OVER ({_ORD}) AS k, count(*) OVER () AS n FROM kept)
WHERE n <= 30 OR k > 30"""

# ---------------------------------------------------------------- layout A

_A_NUMERIC = [
    ("game_week", "game_week"), ("home_goals", "home_team_goal_count"), ("away_goals", "away_team_goal_count"),
    ("pre_home_xg", "home_team_pre_match_xg"), ("pre_away_xg", "away_team_pre_match_xg"),
    ("pre_match_home_ppg", "pre_match_ppg_home"), ("pre_match_away_ppg", "pre_match_ppg_away"),
    ("avg_goals_market", "average_goals_per_match_pre_match"), ("btts_pct", "btts_percentage_pre_match"),
    ("over15_pct", "over_15_percentage_pre_match"), ("over25_pct", "over_25_percentage_pre_match"),
    ("over35_pct", "over_35_percentage_pre_match"), ("odds_over25", "odds_ft_over25"),
    ("odds_ft_home_team_win", "odds_ft_home_team_win"), ("odds_ft_draw", "odds_ft_draw"),
    ("odds_ft_away_team_win", "odds_ft_away_team_win"),
] + [
    (f"{side}_{stat}", f"{side}_team_{raw}") for side in ("home", "away")
    for stat, raw in (("shots", "shots"), ("shots_on_target", "shots_on_target"), ("corners", "corner_count"),
                      ("yellow_cards", "yellow_cards"), ("red_cards", "red_cards"))
]
_KICK = r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4} - [0-9]{1,2}:[0-9]{2}[AaPp][Mm]$"
CANONICAL_A = f"""canon AS (
  SELECT CAST(line_no AS BIGINT) AS match_id,
    CASE WHEN regexp_matches(date_gmt, '{_KICK}') THEN try_strptime(date_gmt, '%b %d %Y - %I:%M%p') END AS date,
    {_name('home_team_name')} AS home_team, {_name('away_team_name')} AS away_team,
    league_name AS league, stadium_name AS stadium,
    {', '.join(f'{_num(raw)} AS {name}' for name, raw in _A_NUMERIC)}
  FROM matches_a)"""
MARKET_A = f"""market AS (
  SELECT *, home_goals + away_goals AS total_goals, pre_home_xg + pre_away_xg AS pre_total_xg,
    {_MARKET} AS IP_OVER, 2.5 + ({_MARKET} - 0.5) AS CTMCL,
    1.0 / nullif(odds_ft_home_team_win, 0) AS odds_ft_home_team_win_prob,
    1.0 / nullif(odds_ft_draw, 0) AS odds_ft_draw_prob,
    1.0 / nullif(odds_ft_away_team_win, 0) AS odds_ft_away_team_win_prob
  FROM canon)"""
_RULES_A = []
for _reason, _cond in _RULES_B:
    if _reason == "invalid_ppg":
        _RULES_A.append(("invalid_market_features",
                         "avg_goals_market > 0 AND pre_match_home_ppg >= 0 AND pre_match_away_ppg >= 0"))
    else:
        _RULES_A.append((_reason, _cond))
    if _reason == "invalid_ctmcl":
        _RULES_A.append(("invalid_ou_percentages", "btts_pct IS NOT NULL AND over15_pct IS NOT NULL AND "
                                                   "over25_pct IS NOT NULL AND over35_pct IS NOT NULL"))
JUDGED_A = "judged AS (SELECT *, CASE " + " ".join(
    f"WHEN NOT coalesce({cond}, false) THEN '{reason}'" for reason, cond in _RULES_A
) + " END AS reject_reason FROM market)"
BASE_A = f"WITH {CANONICAL_A},\n{MARKET_A},\n{JUDGED_A}"

REFERENCE_SQL["canonical_matches_a"] = f"WITH {CANONICAL_A} SELECT * FROM canon"
REFERENCE_SQL["reject_reasons_a"] = f"{BASE_A} SELECT match_id, reject_reason FROM judged"
REFERENCE_SQL["cleaning_ledger_a"] = f"""{BASE_A},
  counted AS (SELECT coalesce(reject_reason, 'kept') AS reason, count(*) AS lines FROM judged GROUP BY 1),
  full_ledger AS (SELECT 'kept' AS reason, 0 AS lines UNION ALL SELECT reason, lines FROM counted)
SELECT reason, CAST(sum(lines) AS BIGINT) AS lines, 100.0 * sum(lines) / (SELECT count(*) FROM matches_a) AS pct_of_input
FROM full_ledger GROUP BY reason"""
REFERENCE_SQL["essentials_filter_top6"] = f"""WITH {CANONICAL_A},\n{MARKET_A}
SELECT match_id, coalesce(odds_over25 > 1.01 AND CTMCL > 0 AND CTMCL < 10 AND date IS NOT NULL
  AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_goals IS NOT NULL AND away_goals IS NOT NULL
  AND pre_home_xg > 0 AND pre_away_xg > 0 AND pre_match_home_ppg > 0 AND pre_match_away_ppg > 0
  AND avg_goals_market > 0 AND btts_pct > 0 AND over15_pct > 0 AND over25_pct > 0 AND over35_pct > 0, false) AS kept
FROM market"""
_STADIUM = f"(PARTITION BY home_team, stadium {_ORD} {_ALL})"
REFERENCE_SQL["stadium_record"] = f"""{BASE_A},
  clean AS (SELECT * FROM judged WHERE reject_reason IS NULL),
  t AS (SELECT match_id, stadium, count(*) OVER {_STADIUM} AS n,
    sum(CAST(home_goals > away_goals AS BIGINT)) OVER {_STADIUM} AS wins, sum(home_goals) OVER {_STADIUM} AS goals
    FROM clean)
SELECT match_id, CASE WHEN stadium IS NOT NULL AND n >= 3 THEN wins / n END AS home_at_stadium_win_pct,
  CASE WHEN stadium IS NOT NULL AND n >= 3 THEN goals / n END AS home_at_stadium_goals_avg FROM t"""

_CANON_B_COLUMNS = ["date", "home_team", "away_team", "league"] + [name for name, _ in _B_NUMERIC]
REFERENCE_SQL["null_profile"] = f"WITH {CANONICAL_B},\n  n AS (SELECT count(*) AS rows, " + ", ".join(
    f"count_if({c} IS NULL) AS {c}" for c in _CANON_B_COLUMNS
) + " FROM canon)\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS nulls, 100.0 * {c} / rows AS null_pct FROM n" for c in _CANON_B_COLUMNS
) + " UNION ALL SELECT '*', " + " + ".join(_CANON_B_COLUMNS) + f", 100.0 * ({' + '.join(_CANON_B_COLUMNS)}) / " \
    f"(rows * {len(_CANON_B_COLUMNS)}) FROM n"
