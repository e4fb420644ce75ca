"""Test that streams match batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

from pathlib import Path
from queue import Queue
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from tellerlake.schemas import CARD, CDC_MESSAGE, TERMINAL, TRANSACTION
from tellerlake.sources.parquet import stream_table
from tellerlake.streaming import loads, queries
from tellerlake.streaming.job import StreamJob
from tellerlake.warehouse import Warehouse, tables
from tests.support import bank
from tests.support.awkward import generate_edge_case_tables
from tests.support.bank import DAY, Bank, at
from tests.support.compare import (
    assert_same_rows,
    sorted_rows,
    run_reference_sql,
    sorted_values,
)
from tests.support.stops import stopping_at

# Each case is (stream, reference SQL name, table at which to inject a failure after other writes).
STREAM_CASES = [
    (queries.cdc_land_stream, "change_events", tables.LANDED_TRANSACTION_EVENTS),
    (queries.stream_card_current, "stream_card_current", tables.LIVE_CARDS),
    (queries.stream_card_history, "card_versions", tables.CARD_HISTORY),
    (queries.stream_fact_load, "stream_fact_load", tables.FACT),
    (
        queries.stream_terminal_hourly,
        "stream_terminal_hourly",
        tables.LIVE_TERMINAL_HOURS,
    ),
    *[
        (getattr(queries, f"stream_{fraud_type}"), f"fraud_{fraud_type}", layout)
        for fraud_type, layout in tables.ALERTS.items()
    ],
]


def run_stream_with_restart(spark, data_dir, warehouse, stream, stop_at):
    """Stream shuffled edge-case data in three batches, restarting after a failure in the second."""
    rows_by_table = generate_edge_case_tables(seed=2)
    streamed_rows = {
        table: rows_by_table.pop(table) for table in (TRANSACTION, CDC_MESSAGE)
    }
    for rows in streamed_rows.values():
        Random(0).shuffle(rows)
    source = Bank(
        data_dir,
        rows_by_table | {table: rows[::3] for table, rows in streamed_rows.items()},
    )

    def run_stream():
        return stream(spark, source.folder, warehouse.location, files_per_batch=1)

    run_stream()
    for table, rows in streamed_rows.items():
        source.deliver(table, rows[1::3])
        source.deliver(table, rows[2::3])
    with stopping_at(stop_at):
        run_stream()
    return run_stream()


@pytest.mark.parametrize(
    ("stream", "name", "stop_at"), STREAM_CASES, ids=[case[1] for case in STREAM_CASES]
)
def test_stream_matches_reference_sql(
    spark, tmp_path, warehouse, stream, name, stop_at
):
    result = run_stream_with_restart(spark, tmp_path, warehouse, stream, stop_at).drop(
        "card_sk"
    )
    assert_same_rows(result, run_reference_sql(tmp_path, name).select(result.columns))
    assert not result.isEmpty()


def test_stream_matches_reference_sql_with_large_data_plans(
    spark, tmp_path, warehouse, as_if_large
):
    history = run_stream_with_restart(
        spark, tmp_path, warehouse, queries.stream_card_history, tables.CARD_HISTORY
    ).drop("card_sk")
    assert_same_rows(
        history, run_reference_sql(tmp_path, "card_versions").select(history.columns)
    )


def test_batch_of_unknown_size_is_staged_and_cleaned_up(spark, warehouse):
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 3).load()
    )
    batch_files = Queue()
    job = StreamJob(
        warehouse,
        "ticks",
        rate_df,
        lambda batch, _: batch_files.put(batch.inputFiles()),
    )
    streaming_query = job.start("100 milliseconds")
    try:
        first_batch_files = batch_files.get(timeout=120)
        _ = batch_files.get(timeout=120)
    finally:
        streaming_query.stop()
    assert first_batch_files
    assert not any(Path(urlparse(file).path).exists() for file in first_batch_files)


def test_late_card_changes_create_update_and_retract_alert(spark, tmp_path, warehouse):
    attempts = [
        bank.transaction(id_, seconds=id_ * 10, status="declined")
        for id_ in range(1, 5)
    ]
    source = Bank(tmp_path, {CARD: [bank.card(1)], TRANSACTION: attempts})

    def collect_alerted_txn_ids():
        alerts_df = queries.stream_blocked_card_attempts(
            spark, source.folder, warehouse.location
        )
        return sorted_values(alerts_df, "fraud_txn_id")

    assert collect_alerted_txn_ids() == []
    steps = [
        ([bank.card_change(0, 1, -40 * DAY, "blocked")], [1]),
        (
            [bank.card_change(1, 1, 5, "active"), bank.card_change(2, 1, 15, "closed")],
            [2],
        ),
        ([bank.card_change(3, 1, 40, "active")], []),
    ]
    for changes, expected in steps:
        source.deliver(CDC_MESSAGE, changes)
        assert collect_alerted_txn_ids() == expected


def test_correcting_transaction_card_and_time_retracts_alert(
    spark, tmp_path, warehouse
):
    burst = [bank.transaction(id_, 1, id_, id_ % 3) for id_ in range(4)]
    rows_by_table = {
        CARD: map(bank.card, [1, 2]),
        TERMINAL: map(bank.terminal, range(3)),
        CDC_MESSAGE: map(bank.transaction_event, range(4), burst),
    }
    source = Bank(tmp_path, rows_by_table)

    def refresh_fraud_mart():
        return sorted_rows(
            queries.stream_fraud_daily(spark, source.folder, warehouse.location)
        )

    assert refresh_fraud_mart() == [(at(0).date(), "rapid_withdrawals", 1)]
    corrected_txn = bank.transaction(3, card_id=2, seconds=40 * DAY)
    source.deliver(CDC_MESSAGE, [bank.transaction_event(4, corrected_txn, sent=1)])
    with stopping_at(tables.ALERTS["rapid_withdrawals"]):
        refresh_fraud_mart()
    assert refresh_fraud_mart() == []


def test_running_stream_updates_hourly_counts_incrementally(spark, tmp_path, warehouse):
    source = Bank(tmp_path, {TRANSACTION: [bank.transaction(1, seconds=3599.5)]})
    job = loads.terminal_hour_stream(
        warehouse, stream_table(spark, source.folder, TRANSACTION)
    )
    streaming_query = job.start("100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        late_txn = bank.transaction(3, seconds=0, status="declined")
        source.deliver(TRANSACTION, [bank.transaction(2, seconds=3600), late_txn])
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert sorted_rows(warehouse[tables.LIVE_TERMINAL_HOURS].read()) == [
        (1, at(0), 2, 1, at(3599.5)),
        (1, at(3600), 1, 0, at(3600)),
    ]


def test_stream_fails_when_checkpoint_is_lost(spark, tmp_path, warehouse, monkeypatch):
    source = Bank(tmp_path, {TRANSACTION: [bank.transaction(1)]})
    queries.stream_terminal_hourly(spark, source.folder, warehouse.location)
    monkeypatch.setattr(
        Warehouse, "checkpoint_location", lambda *_: str(tmp_path / "another")
    )
    with pytest.raises(
        StreamingQueryException, match="no longer belongs to this table"
    ):
        queries.stream_terminal_hourly(spark, source.folder, warehouse.location)


def test_only_subscribed_topics_are_ingested(spark, data):
    data_dir = str(data / "sf0.001")
    landed_df = queries.cdc_land_stream(spark, data_dir, topics=f" {bank.CARD_TOPIC}, ")
    assert set(sorted_values(landed_df, "kind")) == {"card"}
    with pytest.raises(ValueError, match="at least one topic"):
        queries.cdc_land_stream(spark, data_dir, topics=[])
