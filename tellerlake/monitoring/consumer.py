"""Consumer lag of the warehouse's landing stream, computed from its committed offsets."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.cdc.landing import read_landed_events
from tellerlake.monitoring import health
from tellerlake.session import materialize
from tellerlake.warehouse import Warehouse, tables

_PARTITION_KEYS = ["topic", "kafka_partition"]


def with_landing_offsets(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Replace each partition's ``committed_offset`` with the landing stream's, or null if none."""
    committed_offsets = warehouse[tables.CONSUMER_OFFSETS].read()
    return readings.drop("committed_offset").join(
        committed_offsets, _PARTITION_KEYS, "left"
    )


def poll_consumer(
    warehouse: Warehouse,
    end_offsets: DataFrame,
    lag_limit: int = health.DEFAULT_LAG_LIMIT,
    consumer_group: str = health.DEFAULT_CONSUMER_GROUP,
) -> DataFrame:
    """Record the current lag and return it per partition, with the total and an ``alarm`` flag.

    Args:
        end_offsets: One row per ``topic`` and ``kafka_partition``, with its ``end_offset``.
    """
    polled_offsets = end_offsets.withColumn("polled_at", F.lit(datetime.now(UTC)))
    readings = materialize(with_landing_offsets(warehouse, polled_offsets))
    lags = health.partition_lags(readings)
    metrics = health.lag_metrics(lags, lag_limit, consumer_group)
    # A null run_no keeps the monitoring job from reporting these metrics again.
    warehouse[tables.METRICS].append(metrics.withColumn("run_no", F.lit(None)))

    landed_counts = read_landed_events(warehouse).groupBy(*_PARTITION_KEYS).count()
    total_lag = lags.agg(F.sum("lag")).scalar()
    return (
        readings.join(lags, _PARTITION_KEYS)
        .join(landed_counts, _PARTITION_KEYS, "left")
        .select(
            *_PARTITION_KEYS,
            "end_offset",
            "committed_offset",
            F.col("lag").alias("partition_lag"),
            F.zeroifnull("count").alias("landed_cnt"),
            total_lag.alias("total_lag"),
        )
        .withColumn("alarm", F.col("total_lag") > lag_limit)
    )
