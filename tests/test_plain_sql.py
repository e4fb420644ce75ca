"""Test queries against their reference SQL on generated, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest

from tellerlake import catalog, plain_sql
from tests.support.awkward import generate_edge_case_tables
from tests.support.bank import Bank
from tests.support.compare import assert_same_rows, run_reference_sql, sorted_values
from tests.support.settings import LARGE_DATA_CONF, session_settings

QUERIES = catalog.queries()

# Queries whose reference SQL has a different name because it returns more or fewer columns.
_STATEMENT_OVERRIDES = {
    "cdc_land_stream": "change_events",
    "card_history_scd2": "card_versions",
    "stream_card_history": "card_versions",
    "card_history_merge": "merged_card_versions",
}
STATEMENT_BY_QUERY = {
    name: name for name in QUERIES if name in plain_sql.names()
} | _STATEMENT_OVERRIDES


@dataclass
class QueryResultCache:
    """Cached query results and exceptions for one data directory."""

    folder: str
    by_query: dict[str, Future[pa.Table]]

    @classmethod
    def of(cls, spark, folder: str, request: pytest.FixtureRequest) -> QueryResultCache:
        """Concurrently run the queries for all selected tests that use the fixture."""

        def run_query(name: str) -> pa.Table:
            return QUERIES[name](spark, folder).toArrow()

        tests = [
            test
            for test in request.session.items
            if request.fixturename in test.fixturenames
        ]
        query_names = [test.callspec.params["name"] for test in tests]
        with ThreadPoolExecutor(max_workers=4) as pool:
            return cls(
                folder, {name: pool.submit(run_query, name) for name in query_names}
            )

    def check(self, name: str) -> int:
        """Assert that a query matches its reference SQL, if any, and return its row count."""
        actual = self.by_query[name].result()
        if "card_sk" in actual.column_names:
            assert (
                len(set(sorted_values(actual, "card_sk")) - {None}) == actual.num_rows
            )
            actual = actual.drop_columns("card_sk")
        if name in STATEMENT_BY_QUERY:
            expected = run_reference_sql(self.folder, STATEMENT_BY_QUERY[name])
            columns = [
                column for column in expected.column_names if column != "broker_ts"
            ]
            assert_same_rows(actual, expected.select(columns))
        return actual.num_rows


@pytest.fixture(scope="module")
def on_generated(spark, data, request) -> QueryResultCache:
    return QueryResultCache.of(spark, str(data / "sf0.01"), request)


@pytest.fixture(scope="module")
def on_awkward(spark, tmp_path_factory, request) -> QueryResultCache:
    source = Bank(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1))
    with session_settings(spark, LARGE_DATA_CONF):
        return QueryResultCache.of(spark, source.folder, request)


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory, request) -> QueryResultCache:
    return QueryResultCache.of(
        spark, Bank(tmp_path_factory.mktemp("empty")).folder, request
    )


@pytest.mark.parametrize("name", STATEMENT_BY_QUERY)
def test_query_matches_reference_sql_on_generated_tables(on_generated, name):
    assert on_generated.check(name) > 0


@pytest.mark.parametrize("name", STATEMENT_BY_QUERY)
def test_large_data_plan_matches_reference_sql_on_edge_cases(on_awkward, name):
    assert on_awkward.check(name) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty, name):
    row_count = on_empty.check(name)
    assert name in STATEMENT_BY_QUERY or row_count == 0
