"""Batch job entry points that run on a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.cdc.card_history import parse_card_changes
from tellerlake.cdc.landing import land_messages
from tellerlake.cdc.transactions import extract_transactions
from tellerlake.fraud.rules import DEFAULT_RULES, Rule
from tellerlake.plans import (
    account_extracts,
    batch_load,
    fact,
    shared_run,
    transactions,
)
from tellerlake.plans.change_load import run_change_load
from tellerlake.schemas import (
    ACCOUNT,
    ACCOUNT_EXTRACT,
    CARD,
    CDC_MESSAGE,
    CUSTOMER,
    DIMENSIONS,
    LOAD_CONTROL,
    TERMINAL,
    TRANSACTION,
    Entity,
)
from tellerlake.session import run_concurrently
from tellerlake.sources.parquet import (
    ParquetSource,
    read_table,
    read_tables,
    stream_table,
)
from tellerlake.warehouse import Warehouse, tables


def batch_warehouse_load(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the dimensions, load transactions above the watermark and return the fact table.

    A new warehouse is first bootstrapped with the source's watermarks and transactions up to them.
    """
    dwh = Warehouse.at(spark, warehouse)
    batch_load.import_watermarks(dwh, read_table(spark, source, LOAD_CONTROL))
    return batch_load.run_batch_load(dwh, ParquetSource(spark, source)).read()


def cdc_warehouse_run(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Land the CDC messages and return the fact table built from the streamed transactions."""
    dwh = Warehouse.at(spark, warehouse)
    landing_step = partial(land_messages, dwh, read_table(spark, source, CDC_MESSAGE))
    copy_steps = [
        partial(dwh[tables.RAW[entity]].replace, read_table(spark, source, entity))
        for entity in DIMENSIONS
    ]
    run_concurrently(spark, [landing_step, *copy_steps])
    return run_change_load(dwh).read()


def shared_warehouse_run(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    stages: Sequence[str] = shared_run.STAGES,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Run the batch, CDC and fraud stages on one warehouse; return the fact table with alerts."""
    dwh = Warehouse.at(spark, warehouse)
    if "copy" in stages:
        batch_load.import_watermarks(dwh, read_table(spark, source, LOAD_CONTROL))
    open_stream = partial(stream_table, spark, source, CDC_MESSAGE)
    shared_run.run_stages(dwh, ParquetSource(spark, source), open_stream, stages, rules)
    return shared_run.fact_with_alerts(dwh)


def transaction_incremental_load(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load transactions above the watermark and return them with the new watermark."""
    dwh = Warehouse.at(spark, warehouse)
    batch_load.import_watermarks(dwh, read_table(spark, source, LOAD_CONTROL))
    increment = batch_load.load_new_transactions(dwh, ParquetSource(spark, source))
    return increment.rows.withColumn(
        "new_watermark", F.lit(increment.watermark).cast("bigint")
    )


def dim_customer_load(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run a full refresh of the customer dimension."""
    return _refresh_dimension(spark, source, warehouse, CUSTOMER)


def dim_account_load(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run a full refresh of the account dimension."""
    return _refresh_dimension(spark, source, warehouse, ACCOUNT)


def dim_card_load(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run a full refresh of the card dimension."""
    return _refresh_dimension(spark, source, warehouse, CARD)


def dim_terminal_load(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run a full refresh of the terminal dimension."""
    return _refresh_dimension(spark, source, warehouse, TERMINAL)


def fact_orphan_repair(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Repair fact rows with unknown cards from the card history and return all such orphans.

    If the fact table does not exist, the batch load runs first to create it.
    """
    dwh = Warehouse.at(spark, warehouse)
    if not dwh[tables.FACT].exists():
        batch_warehouse_load(spark, source, dwh.location)
    txn_df, messages, *dimensions = read_tables(
        spark, source, TRANSACTION, CDC_MESSAGE, *DIMENSIONS
    )
    orphans = fact.repair_orphans(
        dwh, txn_df, fact.Dimensions(*dimensions), parse_card_changes(messages)
    )
    return orphans.drop(
        "amount", "currency_code", "terminal_id", "terminal_city", "txn_type", "status"
    )


def transaction_monthly_storage(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write all transactions partitioned by month and sorted by id, and return control totals."""
    table = Warehouse.at(spark, warehouse)[tables.RAW[TRANSACTION]]
    return transactions.monthly_totals(
        table.replace(read_table(spark, source, TRANSACTION)).read()
    )


def transaction_numbered_export(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Export all transactions with consecutive row numbers, one contiguous range per file."""
    numbered_df = transactions.with_row_and_part_numbers(
        read_table(spark, source, TRANSACTION)
    )
    table = Warehouse.at(spark, warehouse)[tables.NUMBERED_EXPORT]
    return table.replace(numbered_df).read().drop("part_no")


def transactions_unified(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Merge batch and streamed transactions into one deduplicated table."""
    batch_df, messages = read_tables(spark, source, TRANSACTION, CDC_MESSAGE)
    unified_df = transactions.unify_transactions(
        batch_df, extract_transactions(messages)
    )
    return (
        Warehouse.at(spark, warehouse)[tables.UNIFIED_TRANSACTIONS]
        .replace(unified_df)
        .read()
    )


def account_upsert_runs(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the account extracts one run at a time, using a watermark on ``updated_at``."""
    extracts = read_table(spark, source, ACCOUNT_EXTRACT)
    return account_extracts.merge_extracts(
        Warehouse.at(spark, warehouse), extracts
    ).read()


def account_gate_losses(spark: SparkSession, source: str) -> DataFrame:
    """Return the accounts that the watermark-based upsert missed, left stale or did not delete."""
    return account_extracts.find_missed_updates(
        read_table(spark, source, ACCOUNT_EXTRACT)
    )


def account_history_from_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Derive a versioned account dimension from the full extracts."""
    return account_extracts.account_history(read_table(spark, source, ACCOUNT_EXTRACT))


def _refresh_dimension(
    spark: SparkSession, source: str, warehouse: str | None, entity: Entity
) -> DataFrame:
    dwh = Warehouse.at(spark, warehouse)
    return batch_load.refresh_dimension(
        dwh, ParquetSource(spark, source), entity
    ).read()
