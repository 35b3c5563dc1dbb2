"""Test each built-in query that has an exact result against its reference SQL."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from instep.cli import discover_queries
from instep.queries import list_sql_names
from tests.helpers import (
    LARGE_TABLE_CONF,
    collect_row_counts,
    run_reference_sql,
    settings,
)
from tests.odd_tables import generate_edge_case_rows, write_edge_case_tables

QUERIES = discover_queries()
EXACT_QUERIES = sorted(QUERIES.keys() & list_sql_names())
INEXACT_QUERIES = sorted(QUERIES.keys() - list_sql_names())


class ConcurrentQueryRunner:
    """Run the queries for all selected tests that use the requesting fixture.

    Queries run concurrently because one query cannot keep all cores busy on tables this small.
    """

    def __init__(self, request, spark, data_dir):
        def run_query(name):
            result_df = QUERIES[name](spark, str(data_dir))
            return result_df.columns, collect_row_counts(result_df)

        tests = [
            test
            for test in request.session.items
            if request.fixturename in test.fixturenames
        ]
        query_names = sorted({test.callspec.params["name"] for test in tests})
        with ThreadPoolExecutor(6) as pool:
            self._outcomes = {
                name: pool.submit(run_query, name) for name in query_names
            }
        self._data_dir = data_dir

    def rows(self, name):
        return self._outcomes[name].result()[1]

    def assert_equal_to_sql(self, name):
        columns, expected_rows = run_reference_sql(name, self._data_dir)
        assert self._outcomes[name].result() == (columns, Counter(expected_rows))


@pytest.fixture(scope="module")
def on_sample(request, spark, data_root):
    return ConcurrentQueryRunner(request, spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_dir):
    with settings(spark, LARGE_TABLE_CONF):
        return ConcurrentQueryRunner(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    """Run queries with all tables empty except the parameter tables that set the run mode."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(
        data_dir,
        {
            name: generate_edge_case_rows()[name]
            for name in ("run_params", "param_defs")
        },
    )
    return ConcurrentQueryRunner(request, spark, data_dir)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_sample_tables(on_sample, name):
    on_sample.assert_equal_to_sql(name)
    assert on_sample.rows(name)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_skewed_edge_case_tables(on_odd, name):
    on_odd.assert_equal_to_sql(name)
    assert on_odd.rows(name)


@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_inexact_query_handles_empty_tables(on_empty, name):
    expected = {("all", "all", 0): 1} if name == "approx_drifting_persons" else {}
    assert on_empty.rows(name) == expected


@pytest.mark.parametrize(
    ("name", "columns", "zeros"),
    [("scan_table", 18, (0, 0, None)), ("broken_references", 8, (0, 0, 0))],
)
def test_query_returns_one_row_per_column_on_empty_tables(
    on_empty, name, columns, zeros
):
    assert Counter(row[2:] for row in on_empty.rows(name))[zeros] == columns
