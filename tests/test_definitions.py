"""Test that every job with a SQL definition returns the same result as that query."""

import pytest

from runledger.definitions import list_definitions, get_sql_definition
from runledger.jobs import JOBS
from tests.helpers import assert_matches_sql, run_duckdb_query

DEFINED_JOBS = [name for name in JOBS if name in list_definitions()]


@pytest.mark.parametrize("name", DEFINED_JOBS)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_job_matches_sql_definition(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(JOBS[name](spark, data_dir), get_sql_definition(name), data_dir)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_sql_definition_returns_rows_on_edge_case_tables(awkward_dir, name):
    _, rows = run_duckdb_query(get_sql_definition(name), awkward_dir)
    assert rows
