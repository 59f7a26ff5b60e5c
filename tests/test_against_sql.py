"""Every job stated in plain SQL gives the same rows as DuckDB running that SQL on the same tables."""

import pytest

from complaintlake import jobs
from complaintlake.operators import buildings_sql, versions_sql
from complaintlake.plans import reports_sql, stages_sql
from complaintlake.streaming import streams_sql
from helpers import duckdb_rows, same_rows, spark_rows

APPROXIMATE = {"approx_distinct_buildings_by_zip", "approx_distinct_complaints_by_year"}


def _cases():
    seen = {}
    for module in (stages_sql, reports_sql, versions_sql, buildings_sql, streams_sql):
        for name in dir(module):
            if name.endswith("_SQL") and name[:-4].lower() not in seen:
                seen[name[:-4].lower()] = getattr(module, name)
    return sorted(seen.items())


CASES = _cases()


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_its_sql(spark, small_tables, name, sql):
    df = getattr(jobs, name)(spark, small_tables)
    cols, expected = duckdb_rows(sql, small_tables)
    got = spark_rows(df)
    assert df.columns == cols
    if name in APPROXIMATE:
        exact = {row[:-1]: row[-1] for row in expected}
        for row in got:
            truth = exact[row[:-1]]
            assert abs(row[-1] - truth) <= max(1, 0.05 * truth)
        assert len(got) == len(expected)
        return
    ok, diff = same_rows(got, expected)
    assert ok, diff


def test_every_job_with_sql_exists():
    assert all(hasattr(jobs, name) for name, _ in CASES)
