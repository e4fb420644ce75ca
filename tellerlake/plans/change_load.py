"""Scheduled CDC load: apply landed events to the transaction, card history and fact tables."""

from __future__ import annotations

from functools import partial

from tellerlake.cdc.card_history import build_history, card_changes
from tellerlake.cdc.transactions import parse_transaction_images, upsert_transactions
from tellerlake.dimensions import Dimensions
from tellerlake.plans.fact import rebuild_fact
from tellerlake.session import run_concurrently
from tellerlake.warehouse import Warehouse, tables
from tellerlake.warehouse.table import Table


def run_change_load(
    warehouse: Warehouse, dimension_warehouse: Warehouse | None = None
) -> Table:
    """Run the CDC load and return the fact table, rebuilt from the streamed transactions.

    Args:
        dimension_warehouse: Where the batch load stores the dimensions. Defaults to ``warehouse``.
    """
    dimensions = Dimensions.stored_in(dimension_warehouse or warehouse)
    return rebuild_fact(
        warehouse, apply_landed_events(warehouse).read(), dimensions, streamed=True
    )


def apply_landed_events(warehouse: Warehouse) -> Table:
    """Update the streamed transactions and the card history, and return the transactions table."""
    warehouse.require(tables.LANDED_CARD_EVENTS, tables.LANDED_TRANSACTION_EVENTS)
    steps = (
        partial(step, warehouse)
        for step in (load_landed_transactions, rebuild_card_history)
    )
    transactions_table, _ = run_concurrently(warehouse.spark, steps)
    return transactions_table


def load_landed_transactions(warehouse: Warehouse) -> Table:
    """Upsert the transaction events that have landed since the last run, regardless of id."""
    table = warehouse[tables.RAW_STREAMED_TRANSACTIONS]
    events_df, progress = warehouse[tables.LANDED_TRANSACTION_EVENTS].read_new_for(
        table
    )
    return upsert_transactions(table, parse_transaction_images(events_df), progress)


def rebuild_card_history(warehouse: Warehouse) -> Table:
    """Rebuild the card history table from all landed card events."""
    events_df = warehouse[tables.LANDED_CARD_EVENTS].read()
    return warehouse[tables.CARD_HISTORY].replace(
        build_history(card_changes(events_df))
    )
