"""Fraud queries over a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.cdc.card_history import parse_status_changes
from tellerlake.dimensions import Dimensions
from tellerlake.fraud import mart, networks, patterns, review
from tellerlake.fraud.rules import (
    DEFAULT_RULES,
    PAYOUT_RULES,
    AmountProbe,
    BlockedCardAttempts,
    Evidence,
    RapidWithdrawals,
    Rule,
    all_alerts,
)
from tellerlake.schemas import (
    CARD,
    CDC_MESSAGE,
    CUSTOMER,
    DIMENSIONS,
    FRAUD_LABEL,
    LOAD_CONTROL,
    TERMINAL,
    TRANSACTION,
)
from tellerlake.session import materialize, run_concurrently
from tellerlake.sources.parquet import read_table, read_tables
from tellerlake.warehouse import Warehouse, tables


def fraud_rapid_withdrawals(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    rule: RapidWithdrawals = RapidWithdrawals(),
) -> DataFrame:
    """Store each card's first burst of successful withdrawals at multiple terminals."""
    return _run_rule(spark, source, warehouse, rule)


def fraud_blocked_card_attempts(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    rule: BlockedCardAttempts = BlockedCardAttempts(),
) -> DataFrame:
    """Store each card's first burst of failed withdrawals while it was blocked, closed or deleted."""
    return _run_rule(spark, source, warehouse, rule)


def fraud_amount_probe(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    rule: AmountProbe = AmountProbe(),
) -> DataFrame:
    """Store each card's first window with several small withdrawals and a large successful one."""
    return _run_rule(spark, source, warehouse, rule)


def fraud_daily(
    spark: SparkSession, source: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Count alerts per day and rule from the source without storing them, for threshold tuning."""
    alerts = all_alerts(_load_evidence(spark, source, rules), rules)
    return mart.count_daily_alerts(alerts).orderBy("fraud_dt", "fraud_type")


def forward_window_velocity(
    spark: SparkSession, source: str, rule: RapidWithdrawals = RapidWithdrawals()
) -> DataFrame:
    """Count withdrawals and terminals in the 20 minutes starting at each successful withdrawal."""
    return rule.windows(read_table(spark, source, TRANSACTION))


def forward_window_probe(
    spark: SparkSession, source: str, rule: AmountProbe = AmountProbe()
) -> DataFrame:
    """Count small withdrawals and flag a large successful one in each 10-minute forward window."""
    return rule.windows(read_table(spark, source, TRANSACTION))


def fraud_episodes(
    spark: SparkSession, source: str, rule: RapidWithdrawals = RapidWithdrawals()
) -> DataFrame:
    """List every burst of rapid withdrawals, not only each card's first."""
    return patterns.find_withdrawal_episodes(
        _load_evidence(spark, source, [rule]), rule
    )


def fraud_threshold_sweep(
    spark: SparkSession, source: str, **grid: Sequence[int]
) -> DataFrame:
    """Count the cards that the rapid-withdrawal rule would flag for each threshold combination."""
    return patterns.sweep_thresholds(
        _load_evidence(spark, source, [RapidWithdrawals()]), **grid
    )


def fraud_falling_amounts(
    spark: SparkSession, source: str, **thresholds: int
) -> DataFrame:
    """Detect balance probing: declined withdrawals retried with decreasing amounts."""
    return patterns.find_decreasing_retries(
        read_table(spark, source, TRANSACTION), **thresholds
    )


def fraud_impossible_travel(
    spark: SparkSession, source: str, **thresholds: float
) -> DataFrame:
    """Detect cloned cards: consecutive transactions that imply an impossible travel speed."""
    return patterns.find_impossible_travel(
        *read_tables(spark, source, TRANSACTION, TERMINAL), **thresholds
    )


def fraud_alert_cases(
    spark: SparkSession, source: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return all alerts enriched with transaction, account, customer and terminal details."""
    dimensions = Dimensions(*read_tables(spark, source, *DIMENSIONS))
    return review.build_alert_cases(
        _load_evidence(spark, source, rules), rules, dimensions
    )


def fraud_terminal_ranking(
    spark: SparkSession, source: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the top three terminals by alert count in each city."""
    evidence = _load_evidence(spark, source)
    return review.rank_terminals(all_alerts(evidence, rules), evidence.terminals)


def fraud_rule_quality(
    spark: SparkSession, source: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Measure each rule's precision and recall against investigator labels."""
    confirmed_card_ids = review.confirmed_cards(
        *read_tables(spark, source, TRANSACTION, FRAUD_LABEL)
    )
    fraud_types = [rule.fraud_type for rule in rules]
    return review.evaluate_rules(
        all_alerts(_load_evidence(spark, source), rules),
        confirmed_card_ids,
        fraud_types,
    )


def fraud_response_times(
    spark: SparkSession, source: str, rules: Sequence[Rule] = PAYOUT_RULES
) -> DataFrame:
    """Measure how long cards stayed active after a rapid-withdrawal or amount-probe alert."""
    evidence = _load_evidence(spark, source)
    return review.compute_response_times(all_alerts(evidence, rules), evidence)


def fraud_compromised_terminals(spark: SparkSession, source: str) -> DataFrame:
    """Detect skimming: terminals that many cards used shortly before their first fraud."""
    transactions, labels = read_tables(spark, source, TRANSACTION, FRAUD_LABEL)
    frauds = review.confirmed_frauds(transactions, labels)
    return networks.find_points_of_compromise(transactions, frauds)


def fraud_rings(
    spark: SparkSession, source: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Group flagged cards into rings that shared terminals on the days of their alerts."""
    evidence = _load_evidence(spark, source)
    return networks.find_card_rings(all_alerts(evidence, rules), evidence.transactions)


def linked_customers(spark: SparkSession, source: str) -> DataFrame:
    """Group customers who may be the same person, based on shared emails and phone numbers."""
    return networks.group_linked_customers(read_table(spark, source, CUSTOMER))


def fraud_risk_spread(spark: SparkSession, source: str) -> DataFrame:
    """Score cards and terminals by their graph proximity to confirmed fraud."""
    transactions, labels = read_tables(spark, source, TRANSACTION, FRAUD_LABEL)
    return networks.propagate_risk(
        transactions, review.confirmed_cards(transactions, labels)
    )


def _run_rule(
    spark: SparkSession, source: str, warehouse: str | None, rule: Rule
) -> DataFrame:
    evidence = _load_evidence(spark, source, [rule])
    return mart.rebuild_alerts(Warehouse.at(spark, warehouse), rule, evidence).read()


def _load_evidence(
    spark: SparkSession, source: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> Evidence:
    evidence = Evidence(*read_tables(spark, source, TRANSACTION, CARD, TERMINAL))
    if not any(rule.needs_card_changes for rule in rules):
        return evidence
    changes = parse_status_changes(read_table(spark, source, CDC_MESSAGE))
    return replace(evidence, card_changes=changes)
