"""CDC queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.cdc import card_history, envelope, gated_loads, transactions
from tellerlake.schemas import CDC_MESSAGE, MESSAGE_KEY, TRANSACTION
from tellerlake.sources.parquet import read_table, read_tables
from tellerlake.warehouse import Warehouse, tables

DEFAULT_MERGE_CUTOFF = datetime(2026, 1, 25, tzinfo=UTC)


def cdc_transactions_typed(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest version of each streamed transaction into the raw table."""
    table = Warehouse.at(spark, warehouse)[tables.RAW_STREAMED_TRANSACTIONS]
    typed = transactions.parse_transaction_images(
        _read_transaction_events(spark, source)
    )
    return (
        transactions.upsert_transactions(table, typed)
        .read()
        .select(*TRANSACTION.columns)
    )


def cdc_dead_letters(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write rejected messages and their rejection reasons to the dead-letter table."""
    rejected = envelope.dead_letters(read_table(spark, source, CDC_MESSAGE))
    table = Warehouse.at(spark, warehouse)[tables.DEAD_LETTERS]
    return table.replace(rejected).read().drop("broker_ts")


def cdc_key_gate_runs(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count the late-arriving transactions that an id watermark misses each day."""
    events = _read_transaction_events(spark, source)
    return gated_loads.load_with_key_watermark(Warehouse.at(spark, warehouse), events)


def cdc_offset_gate_runs(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load streamed transactions by day using offset watermarks, and return the offsets."""
    events = _read_transaction_events(spark, source)
    return gated_loads.load_with_offset_watermark(
        Warehouse.at(spark, warehouse), events
    )


def card_history_scd2(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the card history: one version per card event, with its validity interval."""
    history = card_history.build_history(_read_card_changes(spark, source))
    table = Warehouse.at(spark, warehouse)[tables.CARD_HISTORY]
    return table.replace(history).read().drop(*MESSAGE_KEY)


def card_history_merge(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    cutoff: datetime = DEFAULT_MERGE_CUTOFF,
) -> DataFrame:
    """Merge messages received at or after ``cutoff`` and return the history with merge actions.

    If the history table does not exist, it is first initialized from the messages before the cutoff.
    """
    messages = read_table(spark, source, CDC_MESSAGE)
    is_new = F.col("broker_ts") >= cutoff
    table = Warehouse.at(spark, warehouse)[tables.CARD_HISTORY]
    if not table.exists():
        card_history.merge_into_history(
            table, card_history.parse_card_changes(messages.filter(~is_new))
        )
    previous_history = table.read()
    card_history.merge_into_history(
        table, card_history.parse_card_changes(messages.filter(is_new))
    )
    return card_history.with_merge_action(
        table.read().drop(*MESSAGE_KEY), previous_history
    )


def card_state_at_txn(spark: SparkSession, source: str) -> DataFrame:
    """Return the card version in effect at the time of each transaction."""
    all_transactions, messages = read_tables(spark, source, TRANSACTION, CDC_MESSAGE)
    history = card_history.build_history(card_history.parse_card_changes(messages))
    transaction_times = all_transactions.select("txn_id", "card_id", "txn_ts")
    return card_history.with_card_state(transaction_times, history, "version_no")


def card_field_changes(spark: SparkSession, source: str) -> DataFrame:
    """List card attribute changes with their timestamps and old and new values."""
    return card_history.get_field_changes(_read_card_changes(spark, source))


def card_status_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count the cards in each state at the end of every day."""
    return card_history.daily_status_counts(_read_card_changes(spark, source))


def _read_card_changes(spark: SparkSession, source: str) -> DataFrame:
    return card_history.parse_card_changes(read_table(spark, source, CDC_MESSAGE))


def _read_transaction_events(spark: SparkSession, source: str) -> DataFrame:
    return envelope.parse_events(
        read_table(spark, source, CDC_MESSAGE), envelope.TRANSACTION_EVENTS
    )
