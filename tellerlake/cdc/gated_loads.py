"""Daily incremental loads of streamed transactions, using two high-watermark strategies.

An id watermark misses any transaction that arrives after one with a higher id. A per-partition
offset watermark captures these late arrivals. Each UTC arrival date is one run, and all pending
runs are processed together, so the number of Spark jobs does not grow with the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.cdc.transactions import (
    last_forms,
    parse_transaction_images,
    upsert_transactions,
)
from tellerlake.functions.times import day_start, utc_date
from tellerlake.operators.gates import is_above_watermark, with_watermarks
from tellerlake.operators.lookup import lookup_join
from tellerlake.session import materialize
from tellerlake.warehouse import Warehouse, tables

_TOPIC_PARTITION_KEY = ("topic", "kafka_partition")


def load_with_key_watermark(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Replay insert events into an empty table and return the loaded and lost counts per run."""
    inserts = _with_run_date(events.filter(F.col("op") == "c"))
    watermarked = with_watermarks(inserts, "run_dt", "txn_id", spread_by="kafka_offset")
    loaded = last_forms(watermarked.filter(is_above_watermark("txn_id")))
    warehouse[tables.RAW_KEY_GATED_TRANSACTIONS].replace(loaded)

    event_counts = watermarked.groupBy("txn_id", "run_dt", "gate").agg(
        F.count_distinct(*_TOPIC_PARTITION_KEY, "kafka_offset").alias("event_cnt")
    )
    # Only the first run that sees an id can load it; afterwards the watermark is at least that id.
    is_loaded = F.bool_or(is_above_watermark("txn_id")).over(
        Window.partitionBy("txn_id")
    )
    return (
        event_counts.withColumn("is_stored", is_loaded)
        .groupBy("run_dt")
        .agg(
            F.sum("event_cnt").alias("event_cnt"),
            F.count_if(is_above_watermark("txn_id")).alias("loaded_cnt"),
            F.count_if(~F.col("is_stored")).alias("lost_cnt"),
            F.max(F.greatest("txn_id", "gate")).alias("max_txn_id"),
        )
    )


def load_with_offset_watermark(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert events past the stored offsets, then commit and return the offsets.

    Resuming a run recomputes its counts. Events dated before a partition's latest run are assigned
    to that run, so offsets increase monotonically. The load is idempotent: after a failure between
    writes, the next call reprocesses the same events with the same result.
    """
    control_table = warehouse[tables.CDC_OFFSETS]
    stored_offsets = (
        control_table.read()
        .groupBy(*_TOPIC_PARTITION_KEY)
        .agg(
            F.max("last_offset").alias("stored_offset"),
            F.max("run_dt").alias("stored_run"),
        )
    )
    new_events = lookup_join(
        events, stored_offsets, _TOPIC_PARTITION_KEY, spread_by="kafka_offset"
    ).filter(is_above_watermark("kafka_offset", "stored_offset"))
    effective_ts = F.greatest("broker_ts", day_start("stored_run"))
    pending = _with_run_date(new_events.withColumn("broker_ts", effective_ts))
    run_start = F.unix_seconds(day_start("run_dt"))
    first_run, last_run = pending.agg(F.min(run_start), F.max(run_start)).first()
    if first_run is None:
        return control_table.read()

    watermarked = with_watermarks(
        pending,
        "run_dt",
        "kafka_offset",
        _TOPIC_PARTITION_KEY,
        spread_by="kafka_offset",
    )
    consumed_events = watermarked.filter(is_above_watermark("kafka_offset"))
    upsert_transactions(warehouse[tables.RAW_STREAMED_TRANSACTIONS], consumed_events)
    event_log = warehouse[tables.CDC_CONSUMED_EVENTS]
    event_log.append(consumed_events.withColumn("run_start", day_start("run_dt")))
    offsets = (
        event_log.read_period(first_run, last_run)
        .groupBy(utc_date("run_start").alias("run_dt"), *_TOPIC_PARTITION_KEY)
        .agg(
            F.count_distinct("kafka_offset").alias("event_cnt"),
            F.count_distinct("txn_id").alias("txn_cnt"),
            F.max("kafka_offset").alias("last_offset"),
        )
    )
    return control_table.append(offsets).read()


def _with_run_date(events: DataFrame) -> DataFrame:
    return materialize(
        parse_transaction_images(events).withColumn("run_dt", utc_date("broker_ts"))
    )
