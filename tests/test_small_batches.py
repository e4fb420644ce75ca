"""Test that small batches write only changed keys and scan only nearby time ranges."""

from __future__ import annotations

import pytest

from tellerlake.cdc.queries import card_history_merge
from tellerlake.fraud.rules import RapidWithdrawals
from tellerlake.functions.times import merge_periods
from tellerlake.schemas import CARD, CDC_MESSAGE, TERMINAL, TRANSACTION
from tellerlake.streaming import queries
from tellerlake.warehouse import tables
from tellerlake.warehouse.table import Table
from tests.support import bank
from tests.support.bank import DAY, Bank, at
from tests.support.compare import assert_same_rows, sorted_values

CARD_IDS = range(1, 21)
ONE_ALERT_PER_TABLE = {layout: 1 for layout in tables.ALERTS.values()}

# Number of rows each query writes per table after one new fraud incident on a single card.
EXPECTED_WRITE_COUNTS = {
    queries.stream_card_current: {tables.LIVE_CARDS: 1},
    queries.stream_card_history: {tables.CARD_HISTORY: 2},
    card_history_merge: {tables.CARD_HISTORY: 2},
    queries.stream_terminal_hourly: {tables.LIVE_TERMINAL_HOURS: 3},
    **{
        getattr(queries, f"stream_{name}"): {layout: 1}
        for name, layout in tables.ALERTS.items()
    },
    queries.stream_fraud_daily: {
        tables.LIVE_TRANSACTIONS: 7,
        tables.CARD_HISTORY: 2,
        **ONE_ALERT_PER_TABLE,
    },
}


def make_fraud_incident(card_id: int, first_id: int, seconds: int) -> dict:
    """Build a card block event followed by transactions that trigger all three fraud rules."""
    attempts = [(1, "approved")] * 3 + [(9000, "approved")] + [(50, "declined")] * 3
    transactions = [
        bank.transaction(first_id + n, card_id, seconds, n % 3, *attempt)
        for n, attempt in enumerate(attempts)
    ]
    block_event = bank.card_change(
        first_id, card_id, seconds - 1, "blocked", broker_ts=at(30 * DAY)
    )
    txn_events = [bank.transaction_event(row["txn_id"], row) for row in transactions]
    return {TRANSACTION: transactions, CDC_MESSAGE: [block_event, *txn_events]}


@pytest.fixture
def source(tmp_path) -> Bank:
    incidents = [
        make_fraud_incident(card_id, 10 * card_id, card_id * DAY)
        for card_id in CARD_IDS
    ]
    incident_rows = {
        table: [row for incident in incidents for row in incident[table]]
        for table in incidents[0]
    }
    dimension_rows = {
        CARD: map(bank.card, CARD_IDS),
        TERMINAL: map(bank.terminal, range(3)),
    }
    return Bank(tmp_path, incident_rows | dimension_rows)


@pytest.mark.parametrize("query", EXPECTED_WRITE_COUNTS)
def test_only_changed_keys_are_written_and_compaction_merges_them(
    spark, source, warehouse, query
):
    query(spark, source.folder, warehouse.location)
    initial_versions = {
        layout: warehouse[layout].version().number
        for layout in EXPECTED_WRITE_COUNTS[query]
    }
    for table, rows in make_fraud_incident(7, 1000, -DAY).items():
        source.deliver(table, rows)
    query(spark, source.folder, warehouse.location)

    for layout, row_count in EXPECTED_WRITE_COUNTS[query].items():
        table = warehouse[layout]
        assert table.read_written_after(initial_versions[layout]).count() == row_count
        assert_same_rows(table.read(), table.compact().read_written_after(0))


def test_late_arriving_row_does_not_widen_scan(spark, source, warehouse, monkeypatch):
    def collect_alerted_card_ids():
        rule = RapidWithdrawals(min_withdrawals=5)
        query = queries.stream_rapid_withdrawals
        alerts_df = query(spark, source.folder, warehouse.location, rule=rule)
        return sorted_values(alerts_df, "card_id")

    scanned_period_lengths = []
    original_read_periods = Table.read_periods

    def spy_read_periods(table, periods):
        scanned_period_lengths.extend(end - start for start, end in periods)
        return original_read_periods(table, periods)

    assert collect_alerted_card_ids() == []
    monkeypatch.setattr(Table, "read_periods", spy_read_periods)
    late_txn = bank.transaction(1000, 1, DAY)
    on_time_txn = bank.transaction(1001, 2, 25 * DAY)
    source.deliver(TRANSACTION, [late_txn, on_time_txn])
    assert collect_alerted_card_ids() == [1]
    assert scanned_period_lengths == [2400, 2400]


def test_merge_periods_merges_overlaps_then_smallest_gaps():
    periods = [(50, 51), (0, 10), (2, 3), (10, 12), (20, 21)]
    assert merge_periods(periods, 9) == [(0, 12), (20, 21), (50, 51)]
    assert merge_periods(periods, 2) == [(0, 21), (50, 51)]
    assert merge_periods([], 2) == []
