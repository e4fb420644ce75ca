"""Exactly-once ingestion of card and transaction events into their landing tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.cdc.envelope import (
    CARD_EVENTS,
    TRANSACTION_EVENTS,
    dead_letters,
    parse_distinct_events,
)
from tellerlake.operators.rows import union_all
from tellerlake.schemas import MESSAGE_KEY
from tellerlake.session import run_concurrently
from tellerlake.warehouse import Warehouse, tables
from tellerlake.warehouse.layout import Layout
from tellerlake.warehouse.table import Table
from tellerlake.warehouse.version import Progress

LANDING_TABLES = {
    CARD_EVENTS: tables.LANDED_CARD_EVENTS,
    TRANSACTION_EVENTS: tables.LANDED_TRANSACTION_EVENTS,
}


def land_messages(
    warehouse: Warehouse,
    messages: DataFrame,
    progress: Progress | None = None,
    keep_dead_letters: bool = False,
) -> None:
    """Append events to their source's landing table, skipping messages already ingested.

    Args:
        keep_dead_letters: Also store rejected messages, at the cost of a second parse.
    """

    def append_new_rows(layout: Layout, df: DataFrame) -> None:
        table = warehouse[layout]
        if table.exists():
            df = df.join(
                _read_overlapping_keys(table, messages), list(MESSAGE_KEY), "anti"
            )
        table.append(df, progress)

    steps = [
        partial(append_new_rows, layout, parse_distinct_events(messages, source))
        for source, layout in LANDING_TABLES.items()
    ]
    if keep_dead_letters:
        steps.append(
            partial(append_new_rows, tables.DEAD_LETTERS, dead_letters(messages))
        )
    run_concurrently(warehouse.spark, steps)


def next_offsets(messages: DataFrame, output_column: str) -> DataFrame:
    """Return the next offset to consume for each topic and partition."""
    next_offset = (F.max("kafka_offset") + 1).alias(output_column)
    return messages.groupBy("topic", "kafka_partition").agg(next_offset)


def commit_offsets(
    warehouse: Warehouse, messages: DataFrame, progress: Progress | None
) -> None:
    """Record consumer offsets in the warehouse, since Spark does not commit them to Kafka."""
    warehouse[tables.CONSUMER_OFFSETS].append(
        next_offsets(messages, "committed_offset"), progress
    )


def read_landed_events(warehouse: Warehouse) -> DataFrame:
    """Return the union of both landing tables."""
    return union_all(warehouse[layout].read() for layout in LANDING_TABLES.values())


def _read_overlapping_keys(table: Table, messages: DataFrame) -> DataFrame:
    """Read stored keys in the batch's time range. Redeliveries keep their broker timestamp."""
    broker_seconds = F.unix_seconds("broker_ts")
    start, end = (
        messages.agg(F.min(broker_seconds), F.max(broker_seconds)).fillna(0).first()
    )
    return table.read_period(start, end).select(*MESSAGE_KEY)
