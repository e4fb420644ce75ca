"""Data quality queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.cdc.card_history import parse_card_changes, get_latest_card_states
from tellerlake.cdc.envelope import CARD_EVENTS, parse_events
from tellerlake.cdc.transactions import extract_transactions
from tellerlake.dimensions import Dimensions
from tellerlake.quality import constraints, reconciliation
from tellerlake.schemas import CARD, CDC_MESSAGE, DIMENSIONS, TERMINAL, TRANSACTION
from tellerlake.sources.parquet import read_table, read_tables
from tellerlake.warehouse import Warehouse


def source_constraint_check(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of foreign key, uniqueness and allowed-value constraints."""
    transactions, *dimensions = read_tables(spark, source, TRANSACTION, *DIMENSIONS)
    return constraints.count_violations(transactions, Dimensions(*dimensions))


def transaction_quarantine(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write valid and invalid transactions separately; return the invalid ones with reasons."""
    inputs = read_tables(spark, source, TRANSACTION, CARD, TERMINAL)
    return constraints.quarantine_invalid(
        Warehouse.at(spark, warehouse), *inputs
    ).read()


def reconcile_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Return the transactions that differ between the batch snapshot and the CDC stream."""
    batch_df, messages = read_tables(spark, source, TRANSACTION, CDC_MESSAGE)
    return reconciliation.transaction_mismatches(
        batch_df, extract_transactions(messages)
    )


def reconcile_cards(spark: SparkSession, source: str) -> DataFrame:
    """Return the cards that differ between the batch snapshot and the CDC stream."""
    batch_df, messages = read_tables(spark, source, CARD, CDC_MESSAGE)
    return reconciliation.card_mismatches(
        batch_df, get_latest_card_states(parse_card_changes(messages))
    )
