"""Every query with a plain-SQL statement returns exactly what the statement gives."""

from __future__ import annotations

import pytest

from scholarlake import entrypoints
from scholarlake.plans.statements import statement_names, statement_sql
from tests.conftest import duckdb_over, normalise


@pytest.mark.parametrize("name", statement_names())
def test_query_matches_statement_sql(spark, folder, name):
    df = getattr(entrypoints, name)(spark, folder)
    got = normalise(df.collect())
    result = duckdb_over(folder).execute(statement_sql(name))
    want = normalise(result.fetchall())
    assert df.columns == [d[0] for d in result.description]
    assert got == want


def test_statement_results_are_not_empty(folder):
    con = duckdb_over(folder)
    empty = [n for n in statement_names() if not con.execute(statement_sql(n)).fetchall()]
    assert empty == []
