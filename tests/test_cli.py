"""Test CLI commands in sequence against the same warehouse, as a scheduler would run them."""

from __future__ import annotations

import re

import pytest
from tellerlake.cli import ALARM_EXIT_STATUS, main
from tellerlake.schemas import BROKER_OFFSET, CARD, CDC_MESSAGE, TERMINAL, TRANSACTION
from tellerlake.warehouse import tables
from tests.support import bank
from tests.support.bank import Bank, at
from tests.support.compare import sorted_values


@pytest.fixture
def source(tmp_path) -> Bank:
    transactions = [
        bank.transaction(id_, seconds=id_, terminal_id=id_) for id_ in (1, 2, 3)
    ]
    broker_offset = {
        "polled_at": at(0),
        "topic": "t",
        "kafka_partition": 0,
        "end_offset": 50,
    }
    source_tables = {
        CARD: [bank.card(1)],
        TERMINAL: map(bank.terminal, (1, 2, 3)),
        TRANSACTION: transactions,
        CDC_MESSAGE: map(bank.transaction_event, (0, 1), transactions),
        BROKER_OFFSET: [broker_offset],
    }
    return Bank(tmp_path, source_tables)


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.location])


@pytest.fixture
def strict_rules(tmp_path):
    path = tmp_path / "rules.toml"
    path.write_text("[rapid_withdrawals]\nmin_withdrawals = 2\nmin_terminals = 2\n")
    return path


def test_batch_load_then_build_selected_layers(
    run, source, warehouse, strict_rules, capsys
):
    assert run("batch-load", "--source", source.folder) == 0
    assert run("layers", "--select", "cdm", "dm") == 1
    assert "ods_dim_card_scd2" in capsys.readouterr().err
    assert run("land", "--source", source.folder, "--topics", bank.CARD_TOPIC) == 0
    assert (
        run(
            "layers",
            "--select",
            "ods_dim_card_scd2",
            "cdm",
            "dm",
            "--rules",
            strict_rules,
        )
        == 0
    )
    assert "dm_fraud_daily" in capsys.readouterr().out
    assert sorted_values(warehouse[tables.FRAUD_DAILY].read(), "fraud_type") == [
        "rapid_withdrawals"
    ]


def test_land_then_compact_then_load_changes(run, source, warehouse, capsys):
    land_args = ("land", "--source", source.folder, "--topics", bank.TRANSACTION_TOPIC)
    source.deliver(CDC_MESSAGE, [bank.transaction_event(2, bank.transaction(9))])
    for _ in range(2):
        source.deliver(CDC_MESSAGE, [bank.message(3, None)])
    assert run(*land_args, "--batch-size", 1, "--dead-letters") == 0
    assert sorted_values(warehouse[tables.DEAD_LETTERS].read(), "reason") == [
        "no_envelope"
    ]
    assert run("compact", "--max-folders", 1) == 0
    obsolete_paths = capsys.readouterr().out
    landing_table = warehouse[tables.LANDED_TRANSACTION_EVENTS]
    assert obsolete_paths.count(f"{landing_table.location}/load=") == 2
    assert (
        obsolete_paths.count(f"{landing_table.location}/_versions/")
        == landing_table.version().number - 1
    )
    assert run("batch-load", "--source", source.folder) == 0
    assert run("change-load") == 0
    assert sorted_values(warehouse[tables.FACT].read(), "txn_id") == [1, 2, 9]


def test_watch_uses_stored_dimensions(run, source, warehouse, strict_rules):
    for query_name in ("dim_card_load", "dim_terminal_load"):
        run("query", query_name, "--source", source.folder)
    stream_args = ("--source", source.folder, "--topics", bank.TRANSACTION_TOPIC)
    assert run("watch", *stream_args, "--rules", strict_rules) == 0
    assert sorted_values(warehouse[tables.FRAUD_DAILY].read(), "fraud_cnt") == [1]


def test_jobs_in_separate_warehouse_require_dimensions(
    run, source, warehouse, strict_rules, tmp_path, capsys
):
    stream_args = ("--source", source.folder, "--topics", bank.TRANSACTION_TOPIC)
    assert [
        run("land", *stream_args),
        run("change-load"),
        run("watch", *stream_args),
    ] == [0, 1, 1]
    assert "ods_dim_card, ods_dim_terminal" in capsys.readouterr().err
    assert not warehouse[tables.CARD_HISTORY].exists()

    dimensions_path = str(tmp_path / "copy")
    assert main(["run", *stream_args, "--warehouse", dimensions_path]) == 0
    assert run("change-load", "--dimensions", dimensions_path) == 0
    assert (
        run(
            "watch",
            *stream_args,
            "--dimensions",
            dimensions_path,
            "--rules",
            strict_rules,
        )
        == 0
    )
    assert sorted_values(warehouse[tables.FACT].read(), "card_id") == [1, 1]
    assert sorted_values(warehouse[tables.FRAUD_DAILY].read(), "fraud_cnt") == [1]


def test_monitor_measures_lag_from_landing_stream_offsets(run, source, warehouse):
    topic_partition = {"topic": bank.TRANSACTION_TOPIC, "kafka_partition": 0}
    source.deliver(
        BROKER_OFFSET, [{"polled_at": at(0), **topic_partition, "end_offset": 9}]
    )
    run("land", "--source", source.folder, "--topics", bank.TRANSACTION_TOPIC)
    assert run("monitor", "--source", source.folder, "--own-offsets") == 0
    assert sorted_values(warehouse[tables.METRICS].read(), "value") == [7, 50, 57]


def test_alarm_sets_exit_status_only_once(run, source):
    monitor_args = ("monitor", "--source", source.folder, "--lag-limit", 49)
    assert [run(*monitor_args), run(*monitor_args)] == [ALARM_EXIT_STATUS, 0]


def test_query_writes_result_to_output_path(spark, run, source, tmp_path):
    run(
        "query",
        "terminal_idle_days",
        "--source",
        source.folder,
        "--output",
        tmp_path / "out",
    )
    assert sorted_values(spark.read.parquet(str(tmp_path / "out")), "terminal_id") == [
        1,
        2,
        3,
    ]


def test_query_accepts_typed_arguments(run, source, capsys):
    horizon_args = ("--set", "start=2026-03-01", "--set", "days=1")
    run("query", "withdrawal_forecast", "--source", source.folder, *horizon_args)
    assert capsys.readouterr().out.count("2026-03-") == 3


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "List the cards that may be used." in capsys.readouterr().out


def test_empty_topic_list_is_rejected(run, source, capsys):
    with pytest.raises(SystemExit):
        run("land", "--source", source.folder, "--topics", ",")
    assert "--topics" in capsys.readouterr().err
