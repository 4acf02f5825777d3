"""Physical plans of the main jobs: no pair-producing joins, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from matchframe.operators import models
from matchframe.plans import queries as Q
from matchframe.session import cut_lineage

JOBS = [
    "canonical_matches_b", "reject_reasons_b", "cleaning_ledger_b", "venue_history_averages", "recent_form",
    "head_to_head_record", "rest_days", "league_average_goals", "prior_match_counts", "chronological_index",
    "forecast_scores", "bucket_distribution", "confidence_summary", "confidence_bands", "sample_predictions",
    "feed_records_canonical", "provenance_report", "predict_goals",
]


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, small, name):
    plan = getattr(Q, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_n_per_model_limits_before_the_shuffle(spark, small):
    plan = Q.sample_predictions(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_fits_without_history_parse_only_their_columns(spark, small, monkeypatch):
    written = {}

    def record(df, name):
        written[name] = df.columns
        return cut_lineage(df, name)

    monkeypatch.setattr(Q, "cut_lineage", record)
    Q.fit_bayesian_ridge(spark, small)
    assert set(written["clean_b"]) == {"match_id", "date", *Q.BASE_COLUMNS}
