"""Each query that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from stackspark.plans import queries as Q
from stackspark.plans import reference_sql
from tests.compare import diff, duckdb_rows, spark_rows

NAMES = sorted(reference_sql.all_sql())


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, small_tables, name):
    df = getattr(Q, name)(spark, small_tables)
    got = spark_rows(df)
    want = duckdb_rows(small_tables, reference_sql.all_sql()[name], df.columns)
    assert got == want, diff(got, want)
