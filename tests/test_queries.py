"""Test every query against its reference SQL and on empty logs."""

import pytest

from storepulse.cli import find_queries
from storepulse.queries.operations import TYPED_LOGS
from tests.statements import SQL_BY_QUERY
from tests.support import assert_matches_sql, run_concurrently, tiny_thresholds

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def assert_query_matches_sql(spark, query, data_dir: str) -> int:
    return assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.fixture(scope="module")
def on_odd_logs(request, spark, odd_dir):
    with tiny_thresholds(spark):
        return run_concurrently(
            request,
            "query",
            lambda query: assert_query_matches_sql(spark, query, odd_dir),
        )


@pytest.fixture(scope="module")
def on_sample_logs(request, spark, sample_dir):
    return run_concurrently(
        request,
        "query",
        lambda query: assert_query_matches_sql(spark, query, sample_dir),
    )


@pytest.fixture(scope="module")
def on_empty_logs(request, spark, empty_dir):
    return run_concurrently(
        request, "name", lambda name: find_queries()[name](spark, empty_dir).collect()
    )


@parametrize_queries
def test_query_matches_sql_on_edge_case_logs(on_odd_logs, query):
    assert on_odd_logs[query].result() > 0


@pytest.mark.exhaustive
@parametrize_queries
def test_query_matches_sql_on_sample_logs(on_sample_logs, query):
    assert on_sample_logs[query].result() > 0


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", find_queries())
def test_query_runs_on_empty_logs(on_empty_logs, name):
    num_logs = len(TYPED_LOGS)
    expected_row_counts = {
        "disorder_audit": num_logs,
        "delays_needed": num_logs,
        "click_limit_backtest": 1,
    }
    assert len(on_empty_logs[name].result()) == expected_row_counts.get(name, 0)
