"""Whole inputs, pruned scans, odd documents and exports without odds.

Lines and documents in this file are made up for the tests.
"""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from matchframe.operators import cleaning as CL
from matchframe.plans import matches as M
from matchframe.plans import pipeline as P
from matchframe.plans import queries as Q
from matchframe.sources.feed import explode_documents, feed_records


def read_columns(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [len(m.split(",")) for m in re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))] or plan


def test_scans_read_only_what_is_needed(spark, small):
    for job, columns in (
        (Q.market_line, 6), (Q.implied_win_probabilities, 4), (Q.market_goals_from_potentials, 3),
        (Q.reject_reasons_b, 38), (Q.chronological_index, 24),
    ):
        assert max(read_columns(job(spark, small))) <= columns, job.__name__


def files(spark, *bodies):
    rows = [(f"f{i}", 1, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, league_id long, body string").withColumn("fetched_at", F.current_timestamp())


def test_documents_with_repeated_keys_or_trailing_text(spark):
    twice = '{"data": [{"id": 1, "id": 2}, {"id": 3}]}'
    rows = feed_records(files(spark, twice, '{"data": [{"id": 4}]} x', '{"data": [{"id": 5}]}, {}', "[1]", "", None)).collect()
    assert [(r.file_name, json.loads(r.record)["id"]) for r in rows] == [("f0", 2), ("f0", 3)]


def test_no_record_of_a_long_document_is_lost(spark):
    long = files(spark, json.dumps({"data": [{"id": i} for i in range(450)]}))
    assert explode_documents(long, limit=None).count() == 450
    assert feed_records(long).count() == 300


def test_feed_names_and_ids(spark, small):
    record = {"id": 9007199254740993, "status": "complete", "homeGoalCount": 1, "awayGoalCount": 0, "home_name": " \tAda \t", "away_name": "Bo", "date_unix": 1500000000}
    profiles = spark.read.parquet(f"{small}/league_profiles.parquet")
    row = P.ingest_feed(files(spark, json.dumps({"data": [record]})), profiles).first()
    assert (row.record_id, row.home_team) == (9007199254740993, "Ada")


def test_ledger_of_an_empty_table(spark):
    row = CL.cleaning_ledger(spark.createDataFrame([], "reject_reason string")).first()
    assert (row.reason, row.lines, row.pct_of_input) == ("kept", 0, None)


def test_layout_b_without_odds(spark, small):
    raw = M.raw_matches_b(spark, small)
    usual = M.judged_b(raw).where("reject_reason IS NULL OR reject_reason RLIKE '^invalid_odds|ctmcl'")
    without = M.clean_b(raw.drop("odds_ft_over25"))
    assert without.where("CTMCL <> 2.5 OR IP_OVER IS NOT NULL").count() == 0
    assert without.count() >= usual.where("reject_reason IS NULL").count() > 0
