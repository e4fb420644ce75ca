"""Test batch jobs across runs: failure recovery, idempotency and source changes."""

from __future__ import annotations

from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tellerlake.cdc import queries as cdc
from tellerlake.operators.skew import MIN_SLICE_ROWS_SETTING
from tellerlake.plans import queries
from tellerlake.quality.queries import transaction_quarantine
from tellerlake.schemas import CARD, CDC_MESSAGE, LOAD_CONTROL, TERMINAL, TRANSACTION
from tellerlake.sources.parquet import ParquetSource
from tellerlake.warehouse import tables
from tests.support import bank
from tests.support.bank import DAY, Bank, at
from tests.support.compare import (
    assert_same_rows,
    sorted_rows,
    run_reference_sql,
    sorted_values,
)
from tests.support.settings import session_settings
from tests.support.stops import stopping_at

FAR_FUTURE = 100_000 * DAY


def collect_rows_by_file(df, *columns: str) -> list[list[tuple]]:
    """Return the rows of each non-empty input file of ``df``, preserving order within each file."""
    arrow_tables = [
        pq.ParquetFile(urlparse(uri).path).read(columns) for uri in df.inputFiles()
    ]
    return sorted(
        list(zip(*table.to_pydict().values())) for table in arrow_tables if table
    )


def test_batch_load_recovers_from_failures_and_writes_sorted_fact(
    spark, data, warehouse
):
    source = str(data / "sf0.001")
    for layout in (tables.RAW[CARD], tables.FACT):
        with stopping_at(layout):
            queries.batch_warehouse_load(spark, source, warehouse.location)
    fact = queries.batch_warehouse_load(spark, source, warehouse.location)

    assert_same_rows(fact, run_reference_sql(source, "batch_warehouse_load"))
    stored_order = [
        row for file in collect_rows_by_file(fact, "txn_ts", "txn_id") for row in file
    ]
    assert stored_order == sorted(stored_order)
    assert None not in sorted_values(warehouse[tables.FACT].read_stamped(), "loaded_at")


def test_orphan_repair_preserves_sort_order_and_unaffected_rows(spark, data, warehouse):
    source = str(data / "sf0.001")
    fact = warehouse[tables.FACT]
    multi_file_settings = {
        MIN_SLICE_ROWS_SETTING: "50",
        "spark.sql.files.minPartitionNum": "2",
    }
    with session_settings(spark, multi_file_settings):
        queries.batch_warehouse_load(spark, source, warehouse.location)
        original_rows = sorted_rows(fact.read_stamped())
        orphans = queries.fact_orphan_repair(spark, source, warehouse.location)

    files = collect_rows_by_file(fact.read(), "txn_ts", "txn_id")
    stored_order = [row for file in files for row in file]
    assert len(files) >= 8 and stored_order == sorted(stored_order)
    row_pairs = zip(original_rows, sorted_rows(fact.read_stamped()), strict=True)
    changed_ids = [new[0] for old, new in row_pairs if old != new]
    assert changed_ids == sorted_values(orphans.filter("repaired"), "txn_id") != []


def test_full_refresh_removes_rows_deleted_from_source(spark, tmp_path, warehouse):
    for name, ids in {"full": [1, 2], "purged": [2], "empty": []}.items():
        source = Bank(tmp_path / name, {CARD: map(bank.card, ids)})
        queries.dim_card_load(spark, source.folder, warehouse.location)
        for layer in (tables.STAGING, tables.RAW, tables.DIMENSION):
            assert sorted_values(warehouse[layer[CARD]].read(), "card_id") == ids


def test_cdc_load_upserts_late_arriving_and_corrected_rows(spark, tmp_path, warehouse):
    source = Bank(
        tmp_path, {CDC_MESSAGE: [bank.transaction_event(0, bank.transaction(9))]}
    )
    with stopping_at(tables.FACT):
        queries.cdc_warehouse_run(spark, source.folder, warehouse.location)
    late = bank.transaction(3)
    corrected = bank.transaction(9, seconds=40 * DAY)
    source.deliver(CDC_MESSAGE, map(bank.transaction_event, [1, 2], [late, corrected]))

    for _ in range(2):
        fact = queries.cdc_warehouse_run(spark, source.folder, warehouse.location)
        assert sorted_rows(fact, "txn_id", "txn_ts") == [(3, at(0)), (9, at(40 * DAY))]


def test_offsets_are_committed_only_after_rows_are_written(spark, data, warehouse):
    source = str(data / "sf0.001")
    for layout in (tables.RAW_STREAMED_TRANSACTIONS, tables.CDC_OFFSETS):
        with stopping_at(layout):
            cdc.cdc_offset_gate_runs(spark, source, warehouse.location)
        assert not warehouse[tables.CDC_OFFSETS].exists()

    for _ in range(2):
        offsets = cdc.cdc_offset_gate_runs(spark, source, warehouse.location)
        assert_same_rows(offsets, run_reference_sql(source, "cdc_offset_gate_runs"))
    stored = (
        warehouse[tables.RAW_STREAMED_TRANSACTIONS].read().select(*TRANSACTION.columns)
    )
    assert_same_rows(stored, run_reference_sql(source, "cdc_transactions_typed"))


def test_account_upsert_is_idempotent(spark, data, warehouse):
    queries.account_upsert_runs(spark, str(data / "sf0.001"), warehouse.location)
    version = warehouse[tables.RAW_ACCOUNT_EXTRACTS].version()
    queries.account_upsert_runs(spark, str(data / "sf0.001"), warehouse.location)
    assert version.number > 1
    assert warehouse[tables.RAW_ACCOUNT_EXTRACTS].version() == version


def test_monthly_files_are_sorted_by_txn_id(spark, data, warehouse):
    source = str(data / "sf0.01")
    for _ in range(2):
        totals = queries.transaction_monthly_storage(spark, source, warehouse.location)
    assert_same_rows(totals, run_reference_sql(source, "transaction_monthly_storage"))
    files = collect_rows_by_file(warehouse[tables.RAW[TRANSACTION]].read(), "txn_id")
    assert all(ids == sorted(ids) for ids in files)


def test_every_transaction_is_either_clean_or_quarantined(spark, data, warehouse):
    source = str(data / "sf0.001")
    quarantined = transaction_quarantine(spark, source, warehouse.location).drop(
        "reasons"
    )
    clean = warehouse[tables.CLEAN_TRANSACTIONS].read()
    assert not quarantined.isEmpty()
    assert_same_rows(
        clean.union(quarantined), ParquetSource(spark, source).extract(TRANSACTION)
    )


def test_each_export_file_contains_a_contiguous_range(spark, data):
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "2000"}):
        export = queries.transaction_numbered_export(spark, str(data / "sf0.01"))
    files = collect_rows_by_file(export, "row_no", "txn_id")
    rows = [row for file in files for row in file]
    assert len(files) > 8
    assert [row_no for row_no, _ in rows] == list(range(1, len(rows) + 1))
    assert all(previous[1] < current[1] for previous, current in pairwise(rows))
