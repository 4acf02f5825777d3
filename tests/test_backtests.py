"""Season backtest, betting returns and the merged history against plain readings of their rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from matchframe.operators import cleaning as CL
from matchframe.operators import feed as FD
from matchframe.plans import matches as M
from matchframe.plans import pipeline as P
from matchframe.plans.merged_history import merged_match_history


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_merged_history(spark, folder):
    feed = P.feed_matches(spark, folder).where(CL.reject_reason(FD.feed_rules()).isNull())
    inputs = [("layout_b", 3, r, (r.match_id,)) for r in M.clean_matches_b(spark, folder).collect()]
    inputs += [("layout_a", 2, r, (r.match_id,)) for r in M.clean_matches_a(spark, folder).collect()]
    inputs += [("feed", 1, r, (r.fetched_at, r.file_name, r.pos)) for r in feed.collect() if r.home_team and r.away_team]
    groups = defaultdict(list)
    for source, rank, r, order in inputs:
        minute = r.date.replace(second=0, microsecond=0)
        groups[minute, r.home_team.lower(), r.away_team.lower()].append((rank, order, source, r))
    expected = Counter()
    for (minute, *_), rows in groups.items():
        *_, source, r = max(rows, key=lambda x: x[:2])
        expected[minute, r.home_team, r.away_team, r.league or "Unknown", r.home_goals, r.away_goals, source, len(rows)] += 1
    assert Counter(map(tuple, merged_match_history(spark, folder).collect())) == expected
