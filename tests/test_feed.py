"""Feed documents: explosion, truthiness rules, backfills and restartable streaming."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pytest

from matchframe.operators import feed as FD
from matchframe.plans.pipeline import ingest_feed
from matchframe.sources.feed import explode_documents, feed_records
from matchframe.sources.tables import read_table
from matchframe.streaming.feed_stream import run_until_caught_up, start_feed_stream

FILES = "file_name string, league_id long, fetched_at timestamp, body string"
PROFILES = ("league_id long, league_name string, goals_home double, goals_away double, goals_total double, "
            "btts_rate double, over25_rate double, shots_home double, shots_away double, corners_home double, "
            "corners_away double")


def _files(spark, bodies, league_id=1):
    now = datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(f"league_id={league_id}/f{i}.json", league_id, now, b) for i, b in enumerate(bodies)], FILES
    )


def _profiles(spark):
    return spark.createDataFrame(
        [(1, "Test League", 1.6, 1.2, 2.8, 0.5, 0.6, 13.2, 10.8, 6.1, 4.9), (2, "Empty", *[None] * 9)], PROFILES
    )


def test_bad_bodies_yield_no_records(spark):
    # made-up payloads: an error object, an empty list, truncated JSON, an empty string, a non-object
    bodies = ['{"success": false, "error": "x"}', '{"data": []}', '{"data": [{"id": 1}', "", "[1, 2]",
              json.dumps({"data": [{"id": i} for i in range(350)]})]
    out = feed_records(_files(spark, bodies))
    assert out.count() == 300
    assert sorted(r["pos"] for r in out.collect()) == list(range(300))


@pytest.mark.parametrize("rest", ["]", "] x", "], [", " x", "}", ', {"data": []}', ', "c": 1', "]]"])
def test_bodies_with_something_after_them_yield_no_records(spark, rest):
    # made-up damage: a sound document, and what a broken transfer might leave behind it
    body = '{"data": [{"id": 4}]}'
    assert feed_records(_files(spark, [body + rest])).count() == 0
    assert feed_records(_files(spark, [f" {body}\n"])).count() == 1


def _canonical(spark, records):
    body = json.dumps({"success": True, "data": records})
    return FD.canonical_records(explode_documents(_files(spark, [body])), _profiles(spark))


def test_completed_records_and_truthy_alternatives(spark):
    # made-up feed records covering the loose typing of the feed
    recs = [
        {"id": 1, "status": "complete", "homeGoalCount": 2, "awayGoalCount": "0", "date_unix": 1700000059,
         "home_name": "  A ", "away_name": "B", "team_a_xg_prematch": 0, "homeTeamXG": 1.5,
         "team_b_xg_prematch": "0", "home_ppg": "", "away_ppg": None, "home_shots": "12"},
        {"id": 2, "status": " complete", "homeGoalCount": 1, "awayGoalCount": 1},
        {"id": 3, "status": "FT", "homeGoalCount": 1, "awayGoalCount": None},
        {"id": 4, "status": "Finished", "homeGoalCount": 0, "awayGoalCount": 0, "home_name": None},
        {"id": 5, "status": "ft", "homeGoalCount": 0, "awayGoalCount": 3, "venue": None},
        "not an object",
    ]
    rows = {r["record_id"]: r for r in _canonical(spark, recs).collect()}
    assert sorted(rows) == [1, 5]
    a = rows[1]
    assert (a["home_team"], a["away_team"], a["game_week"], a["stadium"]) == ("A", "B", 1.0, "Unknown Stadium")
    assert a["xg_home_raw"] == 1.5 and a["xg_away_raw"] == 0.0
    assert a["ppg_home_raw"] is None and a["ppg_away_raw"] is None and a["shots_home_raw"] == 12.0
    assert a["date"] == datetime(2023, 11, 14, 22, 14) and a["league"] == "Test League"
    assert rows[5]["home_team"] == "" and rows[5]["stadium"] == "Unknown Stadium"


def test_backfills_use_profile_not_score(spark):
    recs = [{"id": 1, "status": "complete", "homeGoalCount": 9, "awayGoalCount": 9, "team_a_xg_prematch": 1.1,
             "odds_ft_over25": 1.0, "away_shots": 7.9, "team_a_corners": 0}]
    canon = _canonical(spark, recs)
    filled = FD.backfill(canon, FD.league_profiles(_profiles(spark), canon.select("league_id"))).collect()[0]
    assert filled["xg_imputed"] and filled["pre_home_xg"] == pytest.approx(1.76)
    assert filled["pre_away_xg"] == pytest.approx(1.08)
    assert filled["odds_over25"] == 2.1 and filled["odds_over25_imputed"]
    assert (filled["pre_match_home_ppg"], filled["pre_match_away_ppg"]) == (1.5, 1.2)
    assert (filled["home_shots"], filled["away_shots"]) == (13, 7)
    assert filled["home_corners"] == 0.0 and filled["away_corners"] == 4.0
    report = FD.provenance_report(
        FD.backfill(canon, FD.league_profiles(_profiles(spark), canon.select("league_id")))
    ).collect()[0]
    assert (report["matches"], report["backfilled_values"], report["real_values"]) == (1, 6, 1)


def test_stream_survives_a_restart(spark, small):
    files = read_table(spark, small, "feed_files", spread=False)
    ids = sorted({r["file_name"] for r in files.select("file_name").collect()})
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-")
    half = len(ids) // 2
    files.where(files.file_name.isin(ids[:half])).write.parquet(os.path.join(landing, "batch1"))
    q = start_feed_stream(spark, f"{landing}/*", f"{out}/records", f"{out}/ck", feed_records)
    run_until_caught_up(q)
    files.where(~files.file_name.isin(ids[:half])).write.parquet(os.path.join(landing, "batch2"))
    q = start_feed_stream(spark, f"{landing}/*", f"{out}/records", f"{out}/ck", feed_records)
    run_until_caught_up(q)
    got = spark.read.parquet(f"{out}/records")
    expected = feed_records(files)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_landed_copies_get_ids_of_their_own_also_after_a_restart(spark, tmp_path):
    # made-up documents; the first one lands four times
    files = _files(spark, [json.dumps({"data": [{"id": i, "status": "complete", "homeGoalCount": 1, "awayGoalCount": 0}] * 2}) for i in (1, 2)])
    first = files.where("file_name LIKE '%f0.json'")
    profiles = _profiles(spark)
    for landed in (files.unionByName(first), first.unionByName(first)):
        landed.write.mode("append").parquet(f"{tmp_path}/landing")
        q = start_feed_stream(
            spark, f"{tmp_path}/landing", f"{tmp_path}/matches", f"{tmp_path}/ck", lambda new: ingest_feed(new, profiles)
        )
        run_until_caught_up(q)
    streamed = spark.read.parquet(f"{tmp_path}/matches")
    batch = ingest_feed(spark.read.parquet(f"{tmp_path}/landing"), profiles)
    assert streamed.select("match_id").distinct().count() == streamed.count() == 10
    assert streamed.exceptAll(batch).count() == 0 == batch.exceptAll(streamed).count()


def test_stream_ingest_equals_batch_ingest(spark, small):
    from matchframe.plans import queries as Q

    streamed = Q.feed_landing_stream(spark, small)
    batch = Q.feed_landing_ingest(spark, small)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
