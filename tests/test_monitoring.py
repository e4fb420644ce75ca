"""Test consumer lag metrics, alarms and offset gap detection."""

from __future__ import annotations

from tellerlake.monitoring import health, queries
from tellerlake.schemas import BROKER_OFFSET, CDC_MESSAGE, CONNECTOR_PROBE
from tellerlake.warehouse import tables
from tests.support.bank import Bank, at, message
from tests.support.compare import sorted_rows, sorted_values
from tests.support.stops import stopping_at


def make_offset_record(
    seconds: int, partition: int, end_offset: int, committed_offset: int | None
) -> dict:
    key_fields = {"polled_at": at(seconds), "topic": "t", "kafka_partition": partition}
    return {
        **key_fields,
        "end_offset": end_offset,
        "committed_offset": committed_offset,
    }


def test_lag_is_non_negative_and_alarms_only_above_limit(spark, tmp_path):
    offsets = [
        make_offset_record(0, 0, 10, 4),
        make_offset_record(0, 1, 5, None),
        make_offset_record(0, 2, 3, 7),
    ]
    source = Bank(
        tmp_path, {BROKER_OFFSET: [*offsets, *offsets, make_offset_record(1, 0, 12, 0)]}
    )
    metrics = queries.cdc_monitoring_run(
        spark, source.folder, lag_limit=11, consumer_group="us"
    )
    assert sorted_rows(metrics, "ts", "subject", "value", "alarm", "labels") == [
        (at(0), "t:0", 6, False, '{"partition": 0, "topic": "t"}'),
        (at(0), "t:1", 5, False, '{"partition": 1, "topic": "t"}'),
        (at(0), "t:2", 0, False, '{"partition": 2, "topic": "t"}'),
        (at(0), "us", 11, False, '{"group": "us"}'),
        (at(1), "t:0", 12, False, '{"partition": 0, "topic": "t"}'),
        (at(1), "us", 12, True, '{"group": "us"}'),
    ]


def test_each_poll_is_recorded_and_reported_once(spark, tmp_path, warehouse):
    # Synthetic response whose JSON body is truncated after the connector state.
    truncated_response = {
        "connector": "cards",
        "http_status": 200,
        "body": '{"connector":{"state":"RUNNING"}',
    }
    source = Bank(tmp_path, {BROKER_OFFSET: [make_offset_record(0, 0, 1, 0)]})

    def collect_new_metrics():
        metrics = queries.cdc_monitoring_run(spark, source.folder, warehouse.location)
        return sorted_rows(metrics, "subject", "alarm")

    assert collect_new_metrics() == [("t:0", False), ("warehouse", False)]
    source.deliver(BROKER_OFFSET, [make_offset_record(300, 0, 2, 0)])
    source.deliver(CONNECTOR_PROBE, [{"polled_at": at(300), **truncated_response}])
    assert collect_new_metrics() == [("cards", True)]
    assert collect_new_metrics() == []
    assert warehouse[tables.METRICS].read().count() == 3


def test_alarm_survives_restart_and_is_not_repeated_after_compaction(
    spark, tmp_path, warehouse
):
    source = Bank(tmp_path, {BROKER_OFFSET: [make_offset_record(0, 0, 9000, 0)]})

    def collect_alarm_timestamps():
        metrics = queries.cdc_monitoring_run(spark, source.folder, warehouse.location)
        return sorted_values(metrics.filter("alarm"), "ts")

    with stopping_at(tables.REPORTED_POLLS):
        collect_alarm_timestamps()
    assert collect_alarm_timestamps() == [at(0)]
    warehouse[tables.METRICS].compact()
    assert collect_alarm_timestamps() == []


def test_only_new_and_late_polls_are_processed(spark, tmp_path, warehouse, monkeypatch):
    source = Bank(
        tmp_path,
        {BROKER_OFFSET: [make_offset_record(seconds, 0, 1, 0) for seconds in (0, 300)]},
    )
    queries.cdc_monitoring_run(spark, source.folder, warehouse.location)
    source.deliver(
        BROKER_OFFSET, [make_offset_record(seconds, 0, 1, 0) for seconds in (-300, 600)]
    )
    processed_polls = []
    original_partition_lags = health.partition_lags

    def spy_partition_lags(offsets_df):
        processed_polls.extend(sorted_values(offsets_df, "polled_at"))
        return original_partition_lags(offsets_df)

    monkeypatch.setattr(health, "partition_lags", spy_partition_lags)
    assert (
        queries.cdc_monitoring_run(spark, source.folder, warehouse.location).count()
        == 4
    )
    assert processed_polls == [at(-300), at(600)]


def test_consumer_offsets_include_dropped_messages_and_commit_after_landing(
    spark, tmp_path, warehouse
):
    messages = [message(offset, None, broker_ts=at(offset)) for offset in (3, 4, 10)]
    data_dir = Bank(
        tmp_path, {CDC_MESSAGE: [*messages, message(1, None, "other")]}
    ).folder

    def run_lag_query():
        return queries.cdc_consumer_lag(
            spark, data_dir, warehouse.location, at(4), lag_limit=8
        )

    with stopping_at(tables.LANDED_CARD_EVENTS):
        run_lag_query()
    assert not warehouse[tables.CONSUMER_OFFSETS].exists()
    columns = ("poll_no", "committed_offset", "partition_lag", "total_lag", "alarm")
    assert sorted_rows(run_lag_query(), *columns) == [
        (1, 4, 7, 9, True),
        (1, None, 2, 9, True),
        (2, 2, 0, 0, False),
        (2, 11, 0, 0, False),
    ]
    assert sorted_values(warehouse[tables.METRICS].read(), "value") == [
        0,
        0,
        0,
        2,
        7,
        9,
    ]


def test_detects_gaps_across_offset_blocks(spark, tmp_path):
    offsets = [5, *range(62, 127), 128, 128, 2**62]
    source = Bank(
        tmp_path, {CDC_MESSAGE: [message(offset, None) for offset in offsets]}
    )
    gaps = queries.cdc_offset_gaps(spark, source.folder)
    assert sorted_rows(gaps, "gap_start", "gap_end") == [
        (6, 61),
        (127, 127),
        (129, 2**62 - 1),
    ]
