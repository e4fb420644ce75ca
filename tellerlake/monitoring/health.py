"""Monitoring job that computes metrics from recorded connector probes and broker offsets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.json_text import parse_with_sentinel, unwrap_parsed_object
from tellerlake.functions.times import is_in_epoch_range
from tellerlake.operators.lookup import lookup_join
from tellerlake.operators.rows import compute_once, named_struct, union_all
from tellerlake.session import materialize
from tellerlake.warehouse import Warehouse, tables

DEFAULT_LAG_LIMIT = 5000
DEFAULT_CONSUMER_GROUP = "warehouse"

# Dashboards depend on these metric names.
CONNECTOR_METRIC = "debezium_connector_running"
PARTITION_LAG_METRIC = "kafka_partition_lag"
TOTAL_LAG_METRIC = "kafka_total_lag"


@dataclass(frozen=True, eq=False)
class MonitoringRun:
    """Metrics that have been stored but not yet reported.

    Attributes:
        acknowledge: Call after the metrics have been delivered. Until then, later runs return
            them again, which gives alarms at-least-once delivery.
    """

    metrics: DataFrame
    acknowledge: Callable[[], object]

    @property
    def alarms(self) -> DataFrame:
        """The metrics with the ``alarm`` flag set."""
        return self.metrics.filter("alarm")


def run_monitoring(
    warehouse: Warehouse,
    probes: DataFrame,
    readings: DataFrame,
    lag_limit: int = DEFAULT_LAG_LIMIT,
    consumer_group: str = DEFAULT_CONSUMER_GROUP,
) -> MonitoringRun:
    """Append new metrics to the metrics table, then return those not yet reported.

    Only polls that are new or have gained rows are processed, however late they arrive.
    """
    metrics_table = warehouse[tables.METRICS]
    reported_polls = warehouse[tables.REPORTED_POLLS]
    poll_times = union_all(df.select("polled_at") for df in (probes, readings))
    polls = poll_times.groupBy("polled_at").agg(
        F.lit(consumer_group).alias("consumer_group"), F.count("*").alias("row_cnt")
    )
    pending = materialize(polls.join(reported_polls.read(), polls.columns, "anti"))
    poll_epoch = F.unix_seconds("polled_at")
    min_epoch, max_epoch = pending.agg(F.min(poll_epoch), F.max(poll_epoch)).first()

    def filter_pending(df: DataFrame) -> DataFrame:
        in_range = df.filter(is_in_epoch_range("polled_at", min_epoch, max_epoch))
        return in_range.join(pending, "polled_at", "semi")

    if min_epoch is not None:
        metrics = health_metrics(
            *map(filter_pending, (probes, readings)), lag_limit, consumer_group
        )
        new_metrics = metrics.join(
            metrics_table.read_period(min_epoch, max_epoch),
            ["ts", "metric", "subject"],
            "anti",
        )
        metrics_table.append(
            new_metrics.withColumn("run_no", F.lit(metrics_table.version().number + 1))
        )

    checkpoint = reported_polls.version().progress_of(metrics_table.layout.name)
    incremental_metrics, progress = metrics_table.read_new_for(reported_polls)
    unreported = incremental_metrics.filter(
        F.col("run_no") > (checkpoint.position if checkpoint else 0)
    ).drop("run_no")
    return MonitoringRun(unreported, partial(reported_polls.append, pending, progress))


def health_metrics(
    probes: DataFrame, readings: DataFrame, lag_limit: int, consumer_group: str
) -> DataFrame:
    """Return the connector and lag metrics for each poll.

    Lag is not meaningful while a connector is down, so those polls produce no lag metrics.
    """
    connectors = connector_states(probes)
    failed_polls = (
        connectors.filter(~F.col("is_running")).select("polled_at").distinct()
    )
    lags = lookup_join(
        partition_lags(readings),
        failed_polls,
        "polled_at",
        "anti",
        spread_by="kafka_partition",
        sampled_from=readings,
    )
    connector_metrics = _as_metric(
        connectors,
        CONNECTOR_METRIC,
        subject=F.col("connector"),
        value=F.col("is_running"),
        labels=named_struct(connector=F.col("connector")),
        alarm=~F.col("is_running"),
    )
    return union_all([connector_metrics, lag_metrics(lags, lag_limit, consumer_group)])


def lag_metrics(lags: DataFrame, lag_limit: int, consumer_group: str) -> DataFrame:
    """Return :func:`partition_lags` as metrics, plus per-poll totals that alarm above the limit."""
    topic = F.col("topic")
    partition = F.col("kafka_partition")
    lag = F.col("lag")
    partition_metrics = _as_metric(
        lags,
        PARTITION_LAG_METRIC,
        subject=F.concat_ws(":", topic, partition),
        value=lag,
        labels=named_struct(topic=topic, partition=partition),
        alarm=F.lit(False),
    )
    total_metrics = _as_metric(
        total_lags(lags),
        TOTAL_LAG_METRIC,
        subject=F.lit(consumer_group),
        value=lag,
        labels=named_struct(group=consumer_group),
        alarm=lag > lag_limit,
    )
    return union_all([partition_metrics, total_metrics])


def partition_lags(readings: DataFrame) -> DataFrame:
    """Return the consumer lag (uncommitted message count) for each distinct offset reading."""
    offset_diff = F.col("end_offset") - F.zeroifnull("committed_offset")
    lag = F.greatest(offset_diff, F.lit(0)).alias("lag")
    return readings.select("polled_at", "topic", "kafka_partition", lag).distinct()


def connector_states(probes: DataFrame) -> DataFrame:
    """Return the connector's ``is_running`` status for each distinct probe."""
    parsed = parse_with_sentinel(F.col("body"), {"connector": "struct<state:string>"})
    responses = compute_once(probes, _parsed=parsed)
    state = unwrap_parsed_object("_parsed")["connector"]["state"]
    is_running = ((F.col("http_status") == 200) & (state == "RUNNING")).eqNullSafe(True)
    return responses.select(
        "polled_at", "connector", is_running.alias("is_running")
    ).distinct()


def total_lags(lags: DataFrame) -> DataFrame:
    """Sum the :func:`partition_lags` for each poll."""
    return lags.groupBy("polled_at").agg(F.sum("lag").alias("lag"))


def _as_metric(
    polls: DataFrame,
    name: str,
    *,
    subject: Column,
    value: Column,
    labels: Column,
    alarm: Column,
) -> DataFrame:
    return polls.select(
        F.col("polled_at").alias("ts"),
        F.lit(name).alias("metric"),
        subject.alias("subject"),
        value.cast("double").alias("value"),
        F.to_json(labels).alias("labels"),
        alarm.alias("alarm"),
    )
