"""Test that jobs sharing a warehouse do not drop, duplicate or revert each other's writes."""

from __future__ import annotations

import pytest

from tellerlake.cdc.queries import cdc_offset_gate_runs
from tellerlake.fraud.queries import fraud_amount_probe
from tellerlake.plans import queries
from tellerlake.schemas import CARD, CDC_MESSAGE, LOAD_CONTROL, TRANSACTION
from tellerlake.streaming.queries import stream_fact_load, stream_fraud_daily
from tellerlake.warehouse import MissingInputError, tables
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


@pytest.fixture
def ten_rows(tmp_path) -> Bank:
    rows_by_table = {
        TRANSACTION: map(bank.transaction, range(1, 11)),
        LOAD_CONTROL: [bank.watermark(2)],
    }
    return Bank(tmp_path, rows_by_table)


@pytest.mark.parametrize("job", [queries.batch_warehouse_load])
def test_full_load_backfills_history_after_incremental_load(
    spark, ten_rows, warehouse, job
):
    for query in (queries.transaction_incremental_load, job):
        query(spark, ten_rows.folder, warehouse.location)
    for layout in (tables.RAW[TRANSACTION], tables.FACT):
        assert sorted_values(warehouse[layout].read(), "txn_id") == list(range(1, 11))


def test_stream_ignores_alerts_from_other_jobs(spark, tmp_path, warehouse):
    probe_txns = [
        bank.transaction(n, amount=amount) for n, amount in enumerate([1, 1, 1, 9000])
    ]
    source = Bank(tmp_path, {CARD: [bank.card(1)], TRANSACTION: probe_txns})
    assert fraud_amount_probe(spark, source.folder, warehouse.location).count() == 1
    assert stream_fraud_daily(spark, source.folder, warehouse.location).isEmpty()


def test_resumed_run_keeps_single_summary_row(spark, tmp_path, warehouse):
    source = Bank(
        tmp_path, {CDC_MESSAGE: [bank.transaction_event(0, bank.transaction(1))]}
    )
    cdc_offset_gate_runs(spark, source.folder, warehouse.location)
    duplicate_event = bank.transaction_event(1, bank.transaction(1))
    backdated_event = bank.transaction_event(2, bank.transaction(2), broker_ts=at(-DAY))
    source.deliver(CDC_MESSAGE, [duplicate_event, backdated_event])
    runs = cdc_offset_gate_runs(spark, source.folder, warehouse.location)
    assert sorted_rows(runs) == [(at(DAY).date(), bank.TRANSACTION_TOPIC, 0, 3, 2, 2)]


@pytest.mark.parametrize(
    "stages", [["change"], ["detect"], ["land", "change"], ["copy", "change"]]
)
def test_stage_with_missing_input_fails_before_writing(
    spark, ten_rows, warehouse, stages
):
    with pytest.raises(MissingInputError):
        queries.shared_warehouse_run(spark, ten_rows.folder, warehouse.location, stages)
    outputs = [tables.RAW_STREAMED_TRANSACTIONS, tables.FACT, *tables.ALERTS.values()]
    assert not any(warehouse[layout].exists() for layout in outputs)


def test_shared_run_matches_reference_sql_on_unified_transactions(
    spark, tmp_path, warehouse
):
    source = Bank(tmp_path, generate_edge_case_tables(seed=4))

    def run_stages(*stages):
        return queries.shared_warehouse_run(
            spark, source.folder, warehouse.location, stages
        )

    with stopping_at(tables.FACT):
        run_stages("land", "copy", "change")
    missing_dir = str(tmp_path / "no such source")
    fact_df = queries.shared_warehouse_run(
        spark, missing_dir, warehouse.location, ["change", "detect"]
    )

    unified_txns = run_reference_sql(source.folder, "transactions_unified").to_pylist()
    unified_source = Bank(
        tmp_path / "copy",
        generate_edge_case_tables(seed=4) | {TRANSACTION: unified_txns},
    )
    assert_same_rows(
        fact_df.drop("fraud_types"),
        run_reference_sql(unified_source.folder, "batch_warehouse_load"),
    )
    valid_txns = [
        row for row in unified_txns if row["txn_ts"] and row["status"] is not None
    ]
    valid_source = Bank(
        tmp_path / "checked",
        generate_edge_case_tables(seed=4) | {TRANSACTION: valid_txns},
    )
    expected_alerts = sorted_rows(
        run_reference_sql(valid_source.folder, "all_alerts"),
        "fraud_txn_id",
        "fraud_type",
    )
    flagged = sorted_rows(fact_df.dropna(subset="fraud_types"), "txn_id", "fraud_types")
    assert (
        [
            (txn_id, fraud_type)
            for txn_id, types in flagged
            for fraud_type in types.split(",")
        ]
        == expected_alerts
        != []
    )
    assert_same_rows(run_stages("detect", "change", "land", "copy"), fact_df)


def test_orphan_repair_updates_only_orphans_and_is_idempotent(
    spark, tmp_path, warehouse
):
    rows_by_table = {
        CARD: [bank.card(1)],
        TRANSACTION: [
            bank.transaction(1, 1, -40 * DAY),
            *map(bank.transaction, [2, 3], [2, 3]),
        ],
        CDC_MESSAGE: [bank.card_change(0, 2, 5, "active"), bank.card_deletion(1, 2, 9)],
    }
    data_dir = Bank(tmp_path, rows_by_table).folder
    fact_table = warehouse[tables.FACT]
    queries.batch_warehouse_load(spark, data_dir, warehouse.location)
    december_files = fact_table.read_month("202512").inputFiles()
    with stopping_at(tables.FACT):
        queries.fact_orphan_repair(spark, data_dir, warehouse.location)
    for _ in range(2):
        orphans = queries.fact_orphan_repair(spark, data_dir, warehouse.location)
        assert sorted_rows(orphans, "txn_id", "card_id", "repaired") == [
            (2, 2, True),
            (3, None, False),
        ]
    assert (
        fact_table.version().number,
        fact_table.read_month("202512").inputFiles(),
    ) == (2, december_files)
    assert sorted_values(fact_table.read(), "txn_id") == [1, 2, 3]
