"""Each job with reference SQL returns the same rows as the SQL run in DuckDB."""

from __future__ import annotations

import pytest

from matchframe.plans import queries as Q
from matchframe.plans.reference_sql import REFERENCE_SQL
from tests.compare import duck, same_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    result = getattr(Q, name)(spark, folder)
    con = duck(folder)
    expected = con.execute(REFERENCE_SQL[name])
    sql_cols = [d[0] for d in expected.description]
    sql_rows = expected.fetchall()
    assert [c.lower() for c in result.columns] == [c.lower() for c in sql_cols]
    same_rows(result.collect(), sql_rows, result.columns)
