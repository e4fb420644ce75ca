"""Test CDC message parsing with synthetic messages, many of them deliberately malformed."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tellerlake.cdc import queries
from tellerlake.cdc.envelope import dead_letters, parse_events
from tellerlake.functions.times import END_OF_TIME
from tellerlake.schemas import CDC_MESSAGE, TRANSACTION
from tellerlake.sources.parquet import read_table
from tests.support import bank
from tests.support.bank import CARD_TOPIC, DAY, Bank, at, message
from tests.support.compare import sorted_rows, sorted_values

INSERT_MESSAGE = '{"op":"c","after":{"txn_id":7}}'

MESSAGE_VALIDATION_CASES = [
    (INSERT_MESSAGE, None),
    (f' {{"schema": {{"op": "d"}},\n "payload": {INSERT_MESSAGE}}}\n', None),
    ('{"op":"r","after":{"note":"payload","txn_id":-7}}', None),
    ('{"op":"c","after":{"txn_id":0}}', None),
    ('{"op":"c","after":[1],"before":{"txn_id":7}}', None),
    (None, "no_envelope"),
    ("", "no_envelope"),
    ("null", "no_envelope"),
    ("not json", "no_envelope"),
    (INSERT_MESSAGE[:-1], "no_envelope"),
    (f"{INSERT_MESSAGE} trailing", "no_envelope"),
    (f"{INSERT_MESSAGE},{INSERT_MESSAGE}", "no_envelope"),
    (f"{INSERT_MESSAGE}]}}", "no_envelope"),
    (f"[{INSERT_MESSAGE}]", "no_envelope"),
    (INSERT_MESSAGE.replace('"', "'"), "no_envelope"),
    ('{"op":"c","after":{"txn_id":7,"amount":NaN}}', "no_envelope"),
    ('{"op":"c","source":{"a":tru},"after":{"txn_id":7}}', "no_envelope"),
    ('{"payload":null,"op":"c","after":{"txn_id":7}}', "no_envelope"),
    ('{"payload":[],"op":"c","after":{"txn_id":7}}', "no_envelope"),
    ('{"payload":"","op":"c","after":{"txn_id":7}}', "no_envelope"),
    (json.dumps({"payload": INSERT_MESSAGE}), "no_envelope"),
    ("{}", "no_op"),
    ('{"payload":{},"op":"c","after":{"txn_id":7}}', "no_op"),
    ('{"op":null,"after":{"txn_id":7}}', "no_op"),
    ('{"OP":"c","after":{"txn_id":7}}', "no_op"),
    ('{"op":"C","after":{"txn_id":7}}', "op_not_allowed"),
    ('{"op":"u","after":{"txn_id":7}}', "op_not_allowed"),
    ('{"op":1,"after":{"txn_id":7}}', "op_not_allowed"),
    ('{"op":"c"}', "no_key"),
    ('{"op":"c","after":{"card_id":7}}', "no_key"),
    ('{"op":"c","after":{"txn_id":"7"}}', "no_key"),
    ('{"op":"c","after":{"txn_id":7.5}}', "no_key"),
    ('{"op":"c","after":{"txn_id":9223372036854775808}}', "no_key"),
    ('{"op":"c","after":{"inner":{"txn_id":7}}}', "no_key"),
]

FIELD_PARSING_CASES = [
    ("amount", "1.25E7", Decimal("12500000.00")),
    ("amount", "0.285", Decimal("0.29")),
    ("amount", "-1.005", Decimal("-1.01")),
    ("amount", "10.00499999999999999999", Decimal("10.00")),
    ("amount", "9999999999999999.99", Decimal("9999999999999999.99")),
    ("amount", "1.234567890123456785e15", Decimal("1234567890123456.79")),
    ("amount", "1e16", None),
    ("amount", "1e999", None),
    ("amount", "true", None),
    ("amount", '"much"', None),
    ("amount", '"12,50"', None),
    ("amount", '"1,2,3"', None),
    ("amount", '"12.50"', Decimal("12.50")),
    ("card_id", "3000000000", 3_000_000_000),
    ("card_id", "99999999999999999999", None),
    ("card_id", '{"id": [1]}', None),
    ("txn_ts", '"2026-01-15T15:00:00.000001+03:00"', at(0.000001)),
    ("txn_ts", '"2026-01-15T12:00:00Z"', at(0)),
    ("txn_ts", '"2026-01-15T12:00Z"', at(0)),
    ("txn_ts", '"2026-01-15T13:01+01:00"', at(60)),
    ("txn_ts", '"2026-02-30T12:00:00Z"', None),
    ("txn_ts", '"2026"', None),
    ("txn_ts", '""', None),
    ("currency_code", r'" qé\n"', " qé\n"),
]


def read_messages(spark, source_dir, rows):
    return read_table(spark, Bank(source_dir, {CDC_MESSAGE: rows}).folder, CDC_MESSAGE)


@pytest.fixture(scope="module")
def fates(spark, tmp_path_factory):
    rows = [
        message(offset, value)
        for offset, (value, _) in enumerate(MESSAGE_VALIDATION_CASES)
    ]
    messages = read_messages(spark, tmp_path_factory.mktemp("fates"), rows)
    accepted = [
        (offset, None)
        for offset in sorted_values(parse_events(messages), "kafka_offset")
    ]
    return accepted + sorted_rows(dead_letters(messages), "kafka_offset", "reason")


@pytest.fixture(scope="module")
def typed(spark, tmp_path_factory):
    rows = [
        message(
            id_,
            f'{{"op":"c","after":{{"txn_id":{id_}, "{field}": {raw_value}, "status":"seen"}}}}',
        )
        for id_, (field, raw_value, _) in enumerate(FIELD_PARSING_CASES)
    ]
    source = Bank(tmp_path_factory.mktemp("typed"), {CDC_MESSAGE: rows})
    return queries.cdc_transactions_typed(spark, source.folder).toArrow()


@pytest.mark.parametrize(
    "offset",
    range(len(MESSAGE_VALIDATION_CASES)),
    ids=[repr(value) for value, _ in MESSAGE_VALIDATION_CASES],
)
def test_message_is_either_accepted_or_dead_lettered_with_reason(fates, offset):
    assert [reason for kafka_offset, reason in fates if kafka_offset == offset] == [
        MESSAGE_VALIDATION_CASES[offset][1]
    ]


@pytest.mark.parametrize(
    "txn_id",
    range(len(FIELD_PARSING_CASES)),
    ids=[f"{field}={raw_value}" for field, raw_value, _ in FIELD_PARSING_CASES],
)
def test_field_is_parsed_or_null_without_affecting_other_fields(typed, txn_id):
    field, _, expected = FIELD_PARSING_CASES[txn_id]
    assert sorted_rows(typed, "txn_id", field, "status")[txn_id] == (
        txn_id,
        expected,
        "seen",
    )


def test_messages_are_routed_by_topic_suffix(spark, tmp_path):
    value = '{"op":"c","after":{"txn_id":7,"card_id":8}}'
    topics = [
        "a.transaction",
        "a.b.card",
        "a.giftcard",
        "a.card_limit",
        "a.Card",
        "card",
    ]
    messages = read_messages(
        spark, tmp_path, [message(0, value, topic) for topic in topics] * 2
    )
    events = parse_events(messages).distinct()
    assert sorted_rows(events, "kind", "entity_id") == [("card", 8), ("transaction", 7)]
    assert sorted_values(dead_letters(messages), "reason") == ["other_topic"] * 4


def test_missing_or_invalid_row_images_and_timestamps_use_fallbacks(spark, tmp_path):
    rows = [
        message(0, '{"op":"c","before":{"txn_id":1},"after":{ },"ts_ms":1500}'),
        message(1, '{"op":"c","before":{"txn_id":2},"after":{"a":1},"ts_ms":"soon"}'),
        message(
            2,
            '{"op":"d","before":{"card_id":3},"ts_ms":9000000000000000000}',
            CARD_TOPIC,
        ),
        message(3, '{"op":"r","after":{"card_id":4},"source":{"ts_ms":5}}', CARD_TOPIC),
    ]
    events = parse_events(read_messages(spark, tmp_path, rows))
    assert sorted_rows(
        events, "entity_id", "payload_before", "payload_after", "src_ts"
    ) == [
        (1, None, '{"txn_id": 1}', datetime(1970, 1, 1, 0, 0, 1, 500_000, UTC)),
        (2, None, '{"a": 1}', at(DAY)),
        (3, '{"card_id": 3}', "{}", at(DAY)),
        (4, "{}", '{"card_id": 4}', at(DAY)),
    ]


def test_late_arriving_event_does_not_overwrite_newer_version(
    spark, tmp_path, warehouse
):
    source = Bank(tmp_path)
    for offset, (event_time, status) in enumerate(
        [(5, "approved"), (9, "reversed"), (7, "declined")]
    ):
        event = bank.transaction_event(
            offset, bank.transaction(1, status=status), event_time
        )
        source.deliver(CDC_MESSAGE, [event])
        stored = queries.cdc_transactions_typed(
            spark, source.folder, warehouse.location
        )
    assert sorted_values(stored, "status") == ["reversed"]


def test_scd2_versions_are_ordered_by_timestamp_partition_and_offset(spark, tmp_path):
    changes = [
        bank.card_deletion(0, 1, 30),
        bank.card_change(1, 1, 20, "third", kafka_partition=1),
        bank.card_change(3, 1, 20, "second"),
        bank.card_change(3, 1, 20, "second"),
        bank.card_change(2, 1, 20, "first"),
    ]
    history = queries.card_history_scd2(
        spark, Bank(tmp_path, {CDC_MESSAGE: changes}).folder
    )
    columns = (
        "version_no",
        "status",
        "is_deleted",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert sorted_rows(history, *columns) == [
        (1, "first", 0, at(20), at(20), 0),
        (2, "second", 0, at(20), at(20), 0),
        (3, "third", 0, at(20), at(30), 0),
        (4, None, 1, at(30), END_OF_TIME, 1),
    ]


def test_card_state_lookup_truncates_transaction_time_to_seconds(spark, tmp_path):
    changes = [
        bank.card_change(0, 1, 10, "active"),
        bank.card_change(1, 1, 20.2, "Blocked"),
    ]
    source_tables = {
        CDC_MESSAGE: changes,
        TRANSACTION: [
            bank.transaction(txn_id, seconds=seconds)
            for txn_id, seconds in enumerate([9.9, 10, 20.9, 21])
        ],
    }
    states = queries.card_state_at_txn(spark, Bank(tmp_path, source_tables).folder)
    assert sorted_rows(states, "txn_id", "version_no", "card_status_at_txn") == [
        (0, None, "UNKNOWN"),
        (1, 1, "active"),
        (2, 1, "active"),
        (3, 2, "Blocked"),
    ]


def test_repeated_scd2_merge_preserves_versions_and_keys(spark, data, warehouse):
    first_run, second_run = (
        queries.card_history_merge(spark, str(data / "sf0.001"), warehouse.location)
        for _ in range(2)
    )
    assert set(sorted_values(first_run, "merge_effect")) == {
        "inserted",
        "updated",
        "kept",
    }
    assert set(sorted_values(second_run, "merge_effect")) == {"kept"}
    assert sorted_rows(first_run.drop("merge_effect")) == sorted_rows(
        second_run.drop("merge_effect")
    )
