"""Entry points that run the streaming jobs on a directory of Parquet tables.

Each call processes the files that have arrived since the last call on the same warehouse, at most
``files_per_batch`` per micro-batch, and returns the contents of the stream's target table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.cdc.landing import read_landed_events
from tellerlake.dimensions import Dimensions
from tellerlake.fraud.rules import (
    DEFAULT_RULES,
    AmountProbe,
    BlockedCardAttempts,
    RapidWithdrawals,
    Rule,
)
from tellerlake.schemas import (
    CARD,
    CDC_MESSAGE,
    DIMENSIONS,
    MESSAGE_KEY,
    TERMINAL,
    TRANSACTION,
)
from tellerlake.sources.parquet import FILES_PER_BATCH, read_tables, stream_table
from tellerlake.streaming import alerts, loads
from tellerlake.warehouse import Warehouse, tables


def cdc_land_stream(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    topics: str | Iterable[str] | None = None,
) -> DataFrame:
    """Land card and transaction events exactly once, optionally filtered by topic."""
    store = Warehouse.at(spark, warehouse)
    messages = stream_table(spark, source, CDC_MESSAGE, files_per_batch)
    loads.landing_stream(store, messages, topics).catch_up()
    return read_landed_events(store).drop("broker_ts")


def stream_card_current(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the current state of each card."""
    store = Warehouse.at(spark, warehouse)
    messages = stream_table(spark, source, CDC_MESSAGE, files_per_batch)
    loads.current_card_stream(store, messages).catch_up()
    changed_at = F.col("valid_from").alias("changed_at")
    cards = store[tables.LIVE_CARDS].read()
    return cards.select(
        "card_id", "card_number", "account_id", "status", "is_deleted", changed_at
    )


def stream_card_history(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the SCD Type 2 card dimension."""
    store = Warehouse.at(spark, warehouse)
    messages = stream_table(spark, source, CDC_MESSAGE, files_per_batch)
    loads.card_history_stream(store, messages).catch_up()
    return store[tables.CARD_HISTORY].read().drop(*MESSAGE_KEY)


def stream_fact_load(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new transactions to the fact table."""
    store = Warehouse.at(spark, warehouse)
    transactions = stream_table(spark, source, TRANSACTION, files_per_batch)
    loads.fact_stream(
        store,
        transactions,
        lambda: Dimensions(*read_tables(spark, source, *DIMENSIONS)),
    ).catch_up()
    return store[tables.FACT].read()


def stream_terminal_hourly(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update hourly transaction and failure counts per terminal."""
    store = Warehouse.at(spark, warehouse)
    transactions = stream_table(spark, source, TRANSACTION, files_per_batch)
    loads.terminal_hour_stream(store, transactions).catch_up()
    return store[tables.LIVE_TERMINAL_HOURS].read()


def stream_rapid_withdrawals(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rule: RapidWithdrawals = RapidWithdrawals(),
) -> DataFrame:
    """Incrementally update the rapid withdrawal alerts."""
    return _run_alert_stream(
        Warehouse.at(spark, warehouse), source, files_per_batch, rule
    )


def stream_amount_probe(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rule: AmountProbe = AmountProbe(),
) -> DataFrame:
    """Incrementally update the amount probing alerts."""
    return _run_alert_stream(
        Warehouse.at(spark, warehouse), source, files_per_batch, rule
    )


def stream_blocked_card_attempts(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rule: BlockedCardAttempts = BlockedCardAttempts(),
) -> DataFrame:
    """Incrementally update the blocked card attempt alerts from transactions and card changes."""
    return _run_alert_stream(
        Warehouse.at(spark, warehouse), source, files_per_batch, rule
    )


def stream_fraud_daily(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the daily fraud mart from the CDC stream alone."""
    store = Warehouse.at(spark, warehouse)
    messages = stream_table(spark, source, CDC_MESSAGE, files_per_batch)
    read_reference_data = partial(read_tables, spark, source, CARD, TERMINAL)
    alerts.fraud_mart_stream(store, read_reference_data, messages, rules).catch_up()
    return store[tables.FRAUD_DAILY].read()


def _run_alert_stream(
    store: Warehouse, source: str, files_per_batch: int, rule: Rule
) -> DataFrame:
    source_tables = (
        (TRANSACTION, CDC_MESSAGE) if rule.needs_card_changes else (TRANSACTION,)
    )
    streams = [
        stream_table(store.spark, source, table, files_per_batch)
        for table in source_tables
    ]
    read_reference_data = partial(read_tables, store.spark, source, CARD, TERMINAL)
    alerts.alert_stream(store, rule, read_reference_data, *streams).catch_up()
    return store[tables.ALERTS[rule.fraud_type]].read()
