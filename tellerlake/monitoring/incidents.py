"""Grouping of consecutive unhealthy polls into incidents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.monitoring import health
from tellerlake.operators.ordered import next_row, running_sum, scan_groups
from tellerlake.session import materialize


def lag_incidents(
    readings: DataFrame, lag_limit: int = health.DEFAULT_LAG_LIMIT
) -> DataFrame:
    """Return each run of consecutive polls with total lag above the limit, and its peak lag."""
    polls = health.total_lags(health.partition_lags(readings))
    return _group_incidents(
        polls, [], F.col("lag") > lag_limit, F.max("lag").alias("peak_lag")
    )


def connector_incidents(probes: DataFrame) -> DataFrame:
    """Return each run of consecutive polls in which a connector was not running."""
    return _group_incidents(
        health.connector_states(probes), ["connector"], ~F.col("is_running")
    )


def _group_incidents(
    polls: DataFrame, keys: Sequence[str], is_unhealthy: Column, *aggregations: Column
) -> DataFrame:
    """Group unhealthy polls by the running count of healthy polls (gaps and islands)."""
    scanned = scan_groups(
        materialize(polls),
        keys,
        ["polled_at"],
        good_polls=running_sum((~is_unhealthy).cast("int")),
        next_poll=next_row("polled_at"),
    )
    return (
        scanned.filter(is_unhealthy)
        .groupBy(*keys, "good_polls")
        .agg(
            F.min("polled_at").alias("started_at"),
            F.max("polled_at").alias("ended_at"),
            F.count("*").alias("poll_cnt"),
            *aggregations,
            F.max_by("next_poll.polled_at", "polled_at").alias("recovered_at"),
        )
        .drop("good_polls")
    )
