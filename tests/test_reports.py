"""Test approximate aggregates against exact results, and paginated lists against full lists."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from tellerlake import plain_sql
from tellerlake.monitoring.queries import approx_cdc_delay
from tellerlake.reports import queries
from tellerlake.schemas import TRANSACTION
from tests.support.awkward import generate_edge_case_tables
from tests.support.bank import Bank, transaction
from tests.support.compare import sorted_rows, run_sql


@pytest.fixture(scope="module", params=["generated", "awkward"])
def source(request, data, tmp_path_factory) -> str:
    if request.param == "generated":
        return str(data / "sf0.1")
    return Bank(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=4)
    ).folder


def query_reference_result(source: str, statement: str, query: str) -> list[tuple]:
    """Run ``query`` with the named reference SQL statement available as the ``given`` CTE."""
    return sorted_rows(
        run_sql(
            source, f"WITH given AS ({plain_sql.build_statement(statement)}) {query}"
        )
    )


def assert_within_rank_tolerance(
    estimates, probabilities, ordered_values: list
) -> None:
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = max(math.floor((probability - 0.005) * len(ordered_values)), 1)
        max_rank = min(
            math.ceil((probability + 0.005) * len(ordered_values)) + 1,
            len(ordered_values),
        )
        assert ordered_values[min_rank - 1] <= estimate <= ordered_values[max_rank - 1]


def test_active_card_estimates_are_within_five_percent(spark, source):
    query = """
        , uses AS (FROM given JOIN bank_terminal USING (terminal_id))
        SELECT DISTINCT
            country, txn_dt, count(*) OVER day, count(DISTINCT card_id) OVER day,
            count(DISTINCT card_id) OVER (
                PARTITION BY country ORDER BY txn_dt RANGE INTERVAL 29 DAYS PRECEDING
            ) AS trailing
        FROM uses WINDOW day AS (PARTITION BY country, txn_dt)
    """
    approx_rows = sorted_rows(queries.approx_active_cards(spark, source))
    exact_rows = query_reference_result(source, "timed_transactions", query)
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_amount_quantiles_are_within_rank_tolerance(spark, source):
    query = """
        SELECT currency_code, ym, list(amount ORDER BY amount)
        FROM given WHERE is_withdrawal GROUP BY ALL
    """
    groups = query_reference_result(source, "timed_transactions", query)
    approx_rows = sorted_rows(queries.approx_amount_quantiles(spark, source))
    for row, (currency, month, amounts) in zip(approx_rows, groups, strict=True):
        assert row[:3] == (currency, month, len(amounts))
        assert_within_rank_tolerance(row[3:], (0.01, 0.5, 0.9, 0.99), amounts)


def test_amount_quantiles_preserve_decimal_precision(spark, tmp_path):
    max_amount = Decimal("9999999999999999.99")
    source = Bank(tmp_path, {TRANSACTION: [transaction(1, amount=max_amount)]})
    quantiles = queries.approx_amount_quantiles(spark, source.folder)
    assert sorted_rows(quantiles, "p01", "p99") == [(max_amount, max_amount)]


def test_cdc_delay_quantiles_are_within_rank_tolerance(spark, source):
    query = """
        SELECT kind, broker_ts::DATE, list_sort(list(epoch_ms(broker_ts) - epoch_ms(src_ts)))
        FROM given GROUP BY ALL
    """
    groups = query_reference_result(source, "change_events", query)
    approx_rows = sorted_rows(approx_cdc_delay(spark, source))
    for (*group, median, p99, max_delay), (kind, day, delays) in zip(
        approx_rows, groups, strict=True
    ):
        assert (*group, max_delay) == (kind, day, len(delays), delays[-1])
        assert_within_rank_tolerance((median, p99), (0.5, 0.99), delays)


def test_all_heavy_hitters_are_detected_within_error_bounds(spark, source):
    query = """
        SELECT ym, kind, id, count(*), month_cnt
        FROM (
            SELECT ym, unnest(['card', 'terminal']) AS kind, unnest([card_id, terminal_id]) AS id,
                count(*) OVER (PARTITION BY ym) AS month_cnt
            FROM given
        )
        WHERE id IS NOT NULL GROUP BY ALL
    """
    exact_counts = {
        row[:3]: row[3:]
        for row in query_reference_result(source, "timed_transactions", query)
    }
    approx_counts = {
        row[:3]: row[3:]
        for row in sorted_rows(queries.approx_heavy_hitters(spark, source))
    }
    assert {
        key for key, (count, total) in exact_counts.items() if count >= 0.005 * total
    } <= set(approx_counts)
    for key, (estimate, total) in approx_counts.items():
        count, exact_total = exact_counts[key]
        assert total == exact_total
        assert count >= 0.004 * total
        assert abs(estimate - count) <= 0.001 * total


def test_concatenated_pages_match_full_series(spark, tmp_path, as_if_large):
    data_dir = Bank(tmp_path, generate_edge_case_tables(seed=4)).folder
    pages = queries.card_event_series(spark, data_dir, page_size=7)
    ids_by_card_day = {}
    for card_id, day, _, ids in sorted_rows(
        pages, "card_id", "txn_dt", "page_no", "txn_ids"
    ):
        assert len(ids) <= 7
        ids_by_card_day.setdefault((card_id, day), []).extend(ids)
    full_series = sorted_rows(
        queries.card_event_series(spark, data_dir), "card_id", "txn_dt", "txn_ids"
    )
    assert [(*key, ids) for key, ids in ids_by_card_day.items()] == full_series
