"""Scheduled batch load: refresh dimensions, load new transactions and rebuild the fact table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.dimensions import Dimensions
from tellerlake.operators.gates import get_max_value
from tellerlake.plans.fact import rebuild_fact
from tellerlake.plans.watermarks import TRANSACTION_LOAD
from tellerlake.schemas import DIMENSIONS, TRANSACTION, Entity
from tellerlake.session import run_concurrently
from tellerlake.sources import Source
from tellerlake.warehouse import Warehouse, tables
from tellerlake.warehouse.table import Table
from tellerlake.warehouse.version import Progress

_INHERITED_WATERMARK = "taken_over"


@dataclass(frozen=True, eq=False)
class Increment:
    """The rows that a run appended to the raw table, and the resulting watermark."""

    rows: DataFrame
    watermark: int


def run_batch_load(warehouse: Warehouse, source: Source) -> Table:
    """Run the batch load end to end and return the fact table."""
    copy_source(warehouse, source)
    transactions_df = warehouse[tables.RAW[TRANSACTION]].read()
    return rebuild_fact(warehouse, transactions_df, Dimensions.stored_in(warehouse))


def copy_source(warehouse: Warehouse, source: Source) -> None:
    """Refresh the dimensions, and bring the raw transactions and the watermark up to date."""
    refresh_tasks = [
        partial(refresh_dimension, warehouse, source, entity) for entity in DIMENSIONS
    ]
    run_concurrently(
        warehouse.spark, [*refresh_tasks, partial(fill_in_history, warehouse, source)]
    )
    increment = load_new_transactions(warehouse, source)
    # Create the table even if empty, so downstream jobs can distinguish no data from never loaded.
    if not warehouse[tables.RAW[TRANSACTION]].exists():
        warehouse[tables.RAW[TRANSACTION]].append(increment.rows)


def refresh_dimension(warehouse: Warehouse, source: Source, entity: Entity) -> Table:
    """Overwrite a dimension's staging, raw and current tables from a single read of the source."""
    staging_table = warehouse[tables.STAGING[entity]].replace(source.extract(entity))
    raw_table = warehouse[tables.RAW[entity]].replace(staging_table.read())
    return warehouse[tables.DIMENSION[entity]].replace(raw_table.read())


def load_new_transactions(warehouse: Warehouse, source: Source) -> Increment:
    """Append transactions above the watermark to staging and raw, then advance the watermark.

    The watermark alone determines which ids to load. Each table appends only those it is missing,
    so an interruption, a watermark rollback or another job's load can't lose or duplicate rows.
    """
    control_table = warehouse[tables.LOAD_WATERMARKS]
    staging_table = warehouse[tables.STAGING[TRANSACTION]]
    raw_table = warehouse[tables.RAW[TRANSACTION]]
    watermark = TRANSACTION_LOAD.watermark(control_table.read())
    start_version = raw_table.version().number
    is_new = F.col("txn_id") > watermark

    _append_if_not_empty(
        staging_table,
        _find_missing_transactions(
            staging_table, source.extract(TRANSACTION, above=watermark), is_new
        ),
    )
    _append_if_not_empty(
        raw_table, _find_missing_transactions(raw_table, staging_table.read(), is_new)
    )
    new_watermark = get_max_value(staging_table.read().filter(is_new), "txn_id")
    if new_watermark is not None:
        TRANSACTION_LOAD.advance(control_table, new_watermark)
        watermark = new_watermark
    return Increment(raw_table.read_written_after(start_version), watermark)


def import_watermarks(warehouse: Warehouse, control_df: DataFrame) -> None:
    """Initialize the control table from another warehouse's, unless it already exists.

    The imported watermark is recorded so that :func:`fill_in_history` can backfill the skipped ids.
    """
    control_table = warehouse[tables.LOAD_WATERMARKS]
    if not control_table.exists():
        control_table.replace(
            control_df,
            Progress(_INHERITED_WATERMARK, TRANSACTION_LOAD.watermark(control_df)),
        )


def fill_in_history(warehouse: Warehouse, source: Source) -> None:
    """Run a one-time backfill of the raw transactions up to the imported watermark."""
    raw_table = warehouse[tables.RAW[TRANSACTION]]
    imported_progress = (
        warehouse[tables.LOAD_WATERMARKS].version().progress_of(_INHERITED_WATERMARK)
    )
    if imported_progress and not raw_table.version().has_reached(imported_progress):
        backfill_filter = F.col("txn_id") <= imported_progress.position
        raw_table.append(
            _find_missing_transactions(
                raw_table, source.extract(TRANSACTION), backfill_filter
            ),
            imported_progress,
        )


def _find_missing_transactions(
    table: Table, transactions_df: DataFrame, range_filter: Column
) -> DataFrame:
    """Return the transactions in an id range that are missing from the table.

    Parquet predicate pushdown skips stored rows outside the range, usually leaving none to compare.
    """
    incoming_df = transactions_df.filter(range_filter)
    existing_df = table.read().filter(range_filter)
    return (
        incoming_df
        if existing_df.isEmpty()
        else incoming_df.join(existing_df, "txn_id", "anti")
    )


def _append_if_not_empty(table: Table, df: DataFrame) -> None:
    if not df.isEmpty():
        table.append(df)
