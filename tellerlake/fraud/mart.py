"""Full and incremental updates of the alert tables, and the daily alert count mart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.fraud.rules import Evidence, Rule
from tellerlake.functions.predicates import any_of
from tellerlake.functions.times import (
    MAX_EPOCH_SECOND,
    SECONDS_PER_DAY,
    merge_periods,
    is_in_epoch_range,
    period_number,
)
from tellerlake.operators.lookup import lookup_join
from tellerlake.operators.ranking import earliest
from tellerlake.operators.rows import union_all
from tellerlake.session import materialize
from tellerlake.warehouse import Warehouse, tables
from tellerlake.warehouse.table import Period, Table
from tellerlake.warehouse.version import Progress

_MAX_PERIODS_PER_SCAN = 32


@dataclass(frozen=True, eq=False)
class EvidenceStore:
    """The full evidence history, with filtered readers for incremental processing.

    Attributes:
        transactions_in: Returns the transactions in the given periods.
        changes_of: Returns all changes for the cards in a DataFrame.
    """

    evidence: Evidence
    transactions_in: Callable[[Sequence[Period]], DataFrame]
    changes_of: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(cls, evidence: Evidence) -> EvidenceStore:
        """Create a store whose readers filter the DataFrames in ``evidence``."""

        def read_transactions(periods: Sequence[Period]) -> DataFrame:
            is_in_periods = any_of(
                is_in_epoch_range("txn_ts", *period) for period in periods
            )
            return evidence.transactions.filter(is_in_periods)

        def read_card_changes(df: DataFrame) -> DataFrame:
            card_ids = df.select("card_id").distinct()
            return lookup_join(
                evidence.card_changes,
                card_ids,
                "card_id",
                "semi",
                spread_by="kafka_offset",
            )

        return cls(evidence, read_transactions, read_card_changes)


def count_daily_alerts(alerts: DataFrame) -> DataFrame:
    """Count alerts per day and fraud type."""
    return alerts.groupBy("fraud_dt", "fraud_type").agg(F.count("*").alias("fraud_cnt"))


def rebuild_mart(warehouse: Warehouse) -> Table:
    """Recompute the daily counts from the stored alerts and overwrite the mart."""
    alerts = union_all(warehouse[layout].read() for layout in tables.ALERTS.values())
    return warehouse[tables.FRAUD_DAILY].replace(count_daily_alerts(alerts))


def rebuild_alerts(warehouse: Warehouse, rule: Rule, evidence: Evidence) -> Table:
    """Recompute a rule's alerts and overwrite its alert table."""
    return warehouse[tables.ALERTS[rule.fraud_type]].replace(rule.alerts(evidence))


def get_affected_cards(
    added: DataFrame,
    removed: DataFrame | None = None,
    card_changes: DataFrame | None = None,
) -> DataFrame:
    """Return the time range of transaction and card changes per card, ``cause`` and UTC day."""
    sources_by_cause = {
        "added": (added, "txn_ts"),
        "removed": (removed, "txn_ts"),
        "card_change": (card_changes, "valid_from"),
    }
    events = union_all(
        df.select(
            "card_id",
            F.lit(cause).alias("cause"),
            F.unix_seconds(time_column).alias("second"),
        )
        for cause, (df, time_column) in sources_by_cause.items()
        if df is not None
    )
    return (
        events.dropna()
        .groupBy(
            "card_id",
            "cause",
            period_number(F.col("second"), SECONDS_PER_DAY).alias("day"),
        )
        .agg(
            F.min("second").alias("first_second"), F.max("second").alias("last_second")
        )
        .drop("day")
    )


def revise_alerts(
    warehouse: Warehouse,
    rule: Rule,
    touched: DataFrame,
    archive: EvidenceStore,
    progress: Progress | None = None,
) -> Table:
    """Incrementally append new, updated and retracted alerts after rows are added or removed.

    An added transaction can only create hits in the windows around it, so a late arrival requires
    scanning only those windows, not all later history. A card is recomputed up to the present only
    if its state changed or a transaction was removed from its alert's window.

    Args:
        touched: The result of :func:`get_affected_cards` for all changes since the last update.
    """
    table = warehouse[tables.ALERTS[rule.fraud_type]]
    # Rebuild alerts written by another job, as they derive from different transactions than the stream's.
    if not table.exists() or progress and table.version().writer != progress.name:
        return table.replace(rule.alerts(archive.evidence), progress)
    if table.version().has_reached(progress):
        return table

    stored_alerts = materialize(table.read_matching(touched, ["card_id"]))
    spans = materialize(_get_spans_to_recompute(touched, stored_alerts, rule))
    periods = _get_scan_periods(spans)
    if not periods:
        return table
    valid_alerts = stored_alerts.join(
        spans.filter(F.col("to_second") == MAX_EPOCH_SECOND), "card_id", "anti"
    )
    recomputed_alerts = rule.alerts(_filter_evidence(archive, rule, spans, periods))
    current_alerts = earliest(
        valid_alerts.unionByName(recomputed_alerts),
        ["card_id"],
        ["fraud_ts", "fraud_txn_id"],
    )
    previous_alerts = stored_alerts.select(
        "card_id", F.struct(*stored_alerts.columns).alias("before")
    )
    is_changed = ~F.struct(*stored_alerts.columns).eqNullSafe(F.col("before"))
    return table.append(
        current_alerts.join(previous_alerts, "card_id", "full").filter(is_changed),
        progress,
    )


def diff_daily_counts(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the days and fraud types whose counts differ between two snapshots of the mart."""
    old_counts = old_mart.withColumnRenamed("fraud_cnt", "old_cnt")
    new_counts = new_mart.withColumnRenamed("fraud_cnt", "new_cnt")
    joined = old_counts.join(new_counts, ["fraud_dt", "fraud_type"], "full").fillna(
        0, ["old_cnt", "new_cnt"]
    )
    return joined.filter(F.col("old_cnt") != F.col("new_cnt"))


def _get_spans_to_recompute(
    touched: DataFrame, alerts: DataFrame, rule: Rule
) -> DataFrame:
    """Return the time ranges in which each card's first hit may have changed."""
    cause = F.col("cause")
    alert_second = F.unix_seconds("fraud_ts")
    to_second = (
        F.when(cause == "added", F.col("last_second") + rule.window_seconds)
        .when(
            (cause == "removed") & (alert_second <= F.col("last_second")),
            MAX_EPOCH_SECOND,
        )
        .when(
            (cause == "card_change") & F.lit(rule.needs_card_changes), MAX_EPOCH_SECOND
        )
    )
    from_second = F.col("first_second") - rule.window_seconds
    return (
        touched.join(alerts.select("card_id", "fraud_ts"), "card_id", "left")
        .filter(alert_second.isNull() | (alert_second >= from_second))
        .select(
            "card_id", from_second.alias("from_second"), to_second.alias("to_second")
        )
        .dropna()
    )


def _get_scan_periods(spans: DataFrame) -> list[Period]:
    """Merge spans into a bounded number of periods. Collects one row per day to the driver."""
    day = period_number(F.col("from_second"), SECONDS_PER_DAY)
    daily_bounds = (
        spans.groupBy(day).agg(F.min("from_second"), F.max("to_second")).collect()
    )
    return merge_periods(
        [(start, end) for _, start, end in daily_bounds], _MAX_PERIODS_PER_SCAN
    )


def _filter_evidence(
    archive: EvidenceStore, rule: Rule, spans: DataFrame, periods: list[Period]
) -> Evidence:
    """Filter to the affected cards and periods. A hit in a subset is also a hit in the full data."""
    relevant_txns = archive.transactions_in(periods).filter(rule.concerns())
    card_ids = spans.select("card_id").distinct()
    transactions = materialize(
        lookup_join(relevant_txns, card_ids, "card_id", "semi", spread_by="txn_id")
    )
    changes = archive.changes_of(transactions) if rule.needs_card_changes else None
    return replace(archive.evidence, transactions=transactions, card_changes=changes)
