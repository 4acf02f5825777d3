"""Feed jobs against a plain-Python reading of the same rules, document by document."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from matchframe.plans import queries as Q

NUMBER = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")
ALTERNATIVES = [("xg_home_raw", "team_a_xg_prematch", "homeTeamXG"), ("xg_away_raw", "team_b_xg_prematch", "awayTeamXG"),
                ("odds_over25_raw", "odds_ft_over25", "odds_over_25"), ("ppg_home_raw", "home_ppg", None),
                ("ppg_away_raw", "away_ppg", None), ("shots_home_raw", "home_shots", "homeShots"),
                ("shots_away_raw", "away_shots", "awayShots")]


def numeric(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        m = NUMBER.match(v)
        if m:
            x = float(m.group(1))
            return x if math.isfinite(x) else None
    return None


def truthy(rec, key):
    if key not in rec:
        return False
    v = rec[key]
    if v is None or v is False or v == "":
        return False
    if isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0:
        return False
    return True


def expected_records(folder):
    files = pq.read_table(f"{folder}/feed_files.parquet").to_pylist()
    names = {r["league_id"]: r["league_name"] for r in pq.read_table(f"{folder}/league_profiles.parquet").to_pylist()}
    out = []
    for f in files:
        try:
            doc = json.loads(f["body"])
        except (ValueError, TypeError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
            continue
        for pos, rec in enumerate(doc["data"][:300]):
            if not isinstance(rec, dict):
                continue
            status = rec.get("status")
            if not isinstance(status, str) or status.lower() not in ("complete", "finished", "ft"):
                continue
            hg, ag = numeric(rec.get("homeGoalCount")), numeric(rec.get("awayGoalCount"))
            if hg is None or ag is None:
                continue
            if any(k in rec and rec[k] is None for k in ("home_name", "away_name", "game_week")):
                continue
            seconds = numeric(rec.get("date_unix"))
            date = None
            if seconds is not None and -9214560000 <= seconds < 9214646400:
                date = datetime.fromtimestamp(seconds, tz=timezone.utc).replace(tzinfo=None, second=0, microsecond=0)
            row = {
                "file_name": f["file_name"], "pos": pos, "record_id": rec.get("id"),
                "league": names.get(f["league_id"]) or "Unknown", "date": date,
                "home_team": rec["home_name"].strip() if "home_name" in rec else "",
                "away_team": rec["away_name"].strip() if "away_name" in rec else "",
                "game_week": numeric(rec["game_week"]) if "game_week" in rec else 1.0,
                "stadium": rec.get("venue") if rec.get("venue") is not None else "Unknown Stadium",
                "home_goals": hg, "away_goals": ag,
            }
            for name, key, alt in ALTERNATIVES:
                value = None
                if truthy(rec, key):
                    value = numeric(rec[key])
                elif alt and truthy(rec, alt):
                    value = numeric(rec[alt])
                row[name] = value
            out.append(row)
    return out


def _key(row):
    return (row["file_name"], row["pos"])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_canonical_records_match_python_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    want = sorted(expected_records(folder), key=_key)
    got = sorted((r.asDict() for r in Q.feed_records_canonical(spark, folder).collect()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for k, v in w.items():
            if isinstance(v, float):
                assert g[k] == pytest.approx(v, abs=1e-9), (k, g, w)
            else:
                assert g[k] == v, (k, g[k], v)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_provenance_matches_python_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = expected_records(folder)
    filled = sum(
        2 * (r["xg_home_raw"] is None or r["xg_away_raw"] is None)
        + (r["odds_over25_raw"] is None or r["odds_over25_raw"] <= 1.0)
        + (r["ppg_home_raw"] is None) + (r["ppg_away_raw"] is None)
        + (r["shots_home_raw"] is None) + (r["shots_away_raw"] is None)
        for r in rows
    )
    got = Q.provenance_report(spark, folder).collect()[0]
    assert (got["matches"], got["backfilled_values"], got["real_values"]) == (len(rows), filled, 7 * len(rows) - filled)
