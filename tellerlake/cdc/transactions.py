"""Parse, deduplicate and upsert transactions from CDC events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.cdc.envelope import TRANSACTION_EVENTS, parse_events
from tellerlake.functions.json_text import is_non_numeric_string, parse_fields
from tellerlake.functions.times import parse_iso_timestamp
from tellerlake.operators.ranking import latest_per_key
from tellerlake.operators.rows import compute_once
from tellerlake.schemas import ARRIVAL_ORDER, MESSAGE_KEY, TRANSACTION, omit_columns
from tellerlake.warehouse.table import Table
from tellerlake.warehouse.version import Progress


def parse_transaction_images(events: DataFrame) -> DataFrame:
    """Parse each after image as a transaction. Malformed fields become null instead of raising."""
    image_schema = {**omit_columns(TRANSACTION.columns, "txn_id"), "txn_ts": "string"}
    parsed = compute_once(
        events, image=parse_fields(F.col("payload_after"), image_schema)
    )
    has_amount = ~is_non_numeric_string(F.col("payload_after"), "amount")
    column_overrides = {
        "txn_ts": parse_iso_timestamp(F.col("image.txn_ts")),
        "amount": F.when(has_amount, F.col("image.amount")),
    }
    columns = [
        column_overrides.get(name, F.col("image")[name]).alias(name)
        for name in image_schema
    ]
    return parsed.select(
        F.col("entity_id").alias("txn_id"),
        *columns,
        "src_ts",
        "broker_ts",
        *MESSAGE_KEY,
    )


def last_forms(typed: DataFrame) -> DataFrame:
    """Return the latest version of each transaction by source timestamp, then arrival order."""
    return latest_per_key(typed, ["txn_id"], ["src_ts", *ARRIVAL_ORDER])


def extract_transactions(messages: DataFrame) -> DataFrame:
    """Return one row per transaction in the messages, with the source table's columns."""
    typed = parse_transaction_images(parse_events(messages, TRANSACTION_EVENTS))
    return last_forms(typed).select(*TRANSACTION.columns)


def upsert_transactions(
    table: Table, typed: DataFrame, progress: Progress | None = None
) -> Table:
    """Upsert typed events by ``txn_id``. An older version never overwrites a newer one."""
    return table.upsert(
        typed.select(*table.layout.columns), ["txn_id"], last_forms, progress
    )
