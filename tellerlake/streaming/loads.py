"""Streaming jobs that land CDC events and maintain the card, fact and terminal count tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.cdc.card_history import (
    parse_card_changes,
    get_latest_card_states,
    merge_into_history,
)
from tellerlake.cdc.landing import commit_offsets, land_messages
from tellerlake.dimensions import Dimensions
from tellerlake.functions.predicates import is_successful
from tellerlake.functions.times import hour_start
from tellerlake.sources.broker import checked_topics
from tellerlake.streaming.job import StreamJob
from tellerlake.warehouse import Warehouse, tables
from tellerlake.warehouse.layout import distribute_by_source_ranges
from tellerlake.warehouse.version import Progress


def landing_stream(
    warehouse: Warehouse,
    messages: DataFrame,
    topics: str | Iterable[str] | None = None,
    keep_dead_letters: bool = False,
    until: datetime | None = None,
) -> StreamJob:
    """Build a job that lands card and transaction events, then commits their offsets.

    Args:
        topics: The topics to ingest; defaults to all. An empty selection is rejected.
        until: Exclusive upper bound on the broker timestamp. A bounded run has its own checkpoint,
            so a later unbounded run ingests the rest and skips events that have already landed.
    """
    if topics is not None:
        messages = messages.filter(F.col("topic").isin(checked_topics(topics)))

    def apply_batch(batch: DataFrame, progress: Progress) -> None:
        land_messages(warehouse, batch, progress, keep_dead_letters)
        commit_offsets(warehouse, batch, progress)

    if until is None:
        return StreamJob(warehouse, "landing", messages, apply_batch)
    before_cutoff = messages.filter(F.col("broker_ts") < until)
    return StreamJob(
        warehouse, f"landing_until_{until.timestamp()}", before_cutoff, apply_batch
    )


def current_card_stream(warehouse: Warehouse, messages: DataFrame) -> StreamJob:
    """Build a job that maintains each card's latest state. Stale events have no effect."""

    def apply_batch(batch: DataFrame, progress: Progress) -> None:
        warehouse[tables.LIVE_CARDS].append(
            get_latest_card_states(parse_card_changes(batch)), progress
        )

    return StreamJob(warehouse, "current_cards", messages, apply_batch)


def card_history_stream(warehouse: Warehouse, messages: DataFrame) -> StreamJob:
    """Build a job that maintains card history, merging late events between existing versions."""

    def apply_batch(batch: DataFrame, progress: Progress) -> None:
        merge_into_history(
            warehouse[tables.CARD_HISTORY], parse_card_changes(batch), progress
        )

    return StreamJob(warehouse, "card_history", messages, apply_batch)


def fact_stream(
    warehouse: Warehouse,
    transactions: DataFrame,
    read_dimensions: Callable[[], Dimensions],
) -> StreamJob:
    """Build a job that appends transactions to the fact table, with dimensions as of arrival.

    The job fails if another job populated the table, as it may already contain these transactions.
    """

    def apply_batch(batch: DataFrame, progress: Progress) -> None:
        fact = warehouse[tables.FACT]
        if fact.version().folders and fact.version().writer != progress.name:
            raise ValueError(
                f"Another job has written {fact.location}; the stream needs its own"
            )
        fact.append(
            read_dimensions().describe(batch),
            progress,
            distribute_by_source_ranges(batch),
        )

    return StreamJob(warehouse, "fact", transactions, apply_batch)


def terminal_hour_stream(warehouse: Warehouse, transactions: DataFrame) -> StreamJob:
    """Build a job that appends partial transaction and failure counts per terminal and UTC hour."""

    def apply_batch(batch: DataFrame, progress: Progress) -> None:
        hourly_table = warehouse[tables.LIVE_TERMINAL_HOURS]
        hourly_table.append(hourly_table.layout.fold.reduce(batch), progress)

    per_txn_counts = transactions.filter(F.col("terminal_id").isNotNull()).select(
        "terminal_id",
        hour_start("txn_ts").alias("hour_start"),
        F.lit(1).alias("txn_cnt"),
        (~is_successful()).cast("int").alias("failed_cnt"),
        F.col("txn_ts").alias("last_ts"),
    )
    return StreamJob(warehouse, "terminal_hours", per_txn_counts, apply_batch)
