"""Monitoring queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.cdc.envelope import parse_events
from tellerlake.cdc.landing import next_offsets
from tellerlake.monitoring import consumer, delivery, health, incidents
from tellerlake.schemas import BROKER_OFFSET, CDC_MESSAGE, CONNECTOR_PROBE
from tellerlake.sources.parquet import read_table, read_tables, stream_table
from tellerlake.streaming.loads import landing_stream
from tellerlake.warehouse import Warehouse

DEFAULT_STOP = datetime(2026, 1, 25, tzinfo=UTC)


def cdc_monitoring_run(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    lag_limit: int = health.DEFAULT_LAG_LIMIT,
    consumer_group: str = health.DEFAULT_CONSUMER_GROUP,
) -> DataFrame:
    """Record connector health and consumer lag, and return the new metrics with their alarms."""
    probes, readings = read_tables(spark, source, CONNECTOR_PROBE, BROKER_OFFSET)
    store = Warehouse.at(spark, warehouse)
    run = health.run_monitoring(store, probes, readings, lag_limit, consumer_group)
    run.acknowledge()
    return run.metrics


def cdc_consumer_lag(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    stop_at: datetime = DEFAULT_STOP,
    lag_limit: int = health.DEFAULT_LAG_LIMIT,
    consumer_group: str = health.DEFAULT_CONSUMER_GROUP,
) -> DataFrame:
    """Poll the landing stream's lag after it stops at ``stop_at`` and again after it catches up."""
    store = Warehouse.at(spark, warehouse)
    end_offsets = next_offsets(read_table(spark, source, CDC_MESSAGE), "end_offset")

    def land_and_poll(poll_no: int, until: datetime | None) -> DataFrame:
        landing_stream(
            store, stream_table(spark, source, CDC_MESSAGE), until=until
        ).catch_up()
        lags = consumer.poll_consumer(store, end_offsets, lag_limit, consumer_group)
        return lags.select(F.lit(poll_no).alias("poll_no"), "*")

    return land_and_poll(1, stop_at).union(land_and_poll(2, None))


def lag_alarm_episodes(
    spark: SparkSession, source: str, lag_limit: int = health.DEFAULT_LAG_LIMIT
) -> DataFrame:
    """List the incidents in which the consumer's total lag stayed above the limit."""
    return incidents.lag_incidents(read_table(spark, source, BROKER_OFFSET), lag_limit)


def connector_outages(spark: SparkSession, source: str) -> DataFrame:
    """List connector outages and their recovery times."""
    return incidents.connector_incidents(read_table(spark, source, CONNECTOR_PROBE))


def cdc_offset_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List the missing offset ranges in each Kafka partition."""
    return delivery.offset_gaps(read_table(spark, source, CDC_MESSAGE))


def approx_cdc_delay(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the source-to-broker latency of CDC events."""
    return delivery.delivery_delays(
        parse_events(read_table(spark, source, CDC_MESSAGE))
    )
