"""Alert reports for investigators, and rule evaluation against investigator labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.cdc.card_history import CHANGE_ORDER_COLUMNS
from tellerlake.dimensions import Dimensions
from tellerlake.fraud.rules import Evidence, Rule, all_alerts
from tellerlake.functions.predicates import (
    is_inactive_card,
    is_flag_set,
    is_successful,
    is_withdrawal,
)
from tellerlake.operators.lookup import lookup_join
from tellerlake.operators.ordered import OrderedGroups, previous_row
from tellerlake.operators.ranking import latest_per_key, top_per_key
from tellerlake.operators.rows import named_struct, union_all, unpivot_records
from tellerlake.operators.skew import materialize_if_large
from tellerlake.session import materialize

ANY_RULE = "any"


def build_alert_cases(
    evidence: Evidence, rules: Sequence[Rule], dimensions: Dimensions
) -> DataFrame:
    """Return alerts enriched with the amount, cardholder and number of rules that flagged the card.

    The amount is passed through with each hit, which avoids a join to the full transaction table.
    """
    rules_with_amount = [
        replace(rule, carried=("amount", "currency_code")) for rule in rules
    ]
    alerts = all_alerts(evidence, rules_with_amount).withColumnRenamed(
        "fraud_txn_id", "txn_id"
    )
    # A card has at most one alert per rule.
    rule_cnt = F.count("*").over(Window.partitionBy("card_id")).cast("int")
    cases = materialize(alerts.drop("card_number").withColumn("rule_cnt", rule_cnt))
    return dimensions.describe(cases).select(
        "card_id",
        "fraud_type",
        "fraud_ts",
        F.col("txn_id").alias("fraud_txn_id"),
        "amount",
        "currency_code",
        "account_id",
        "customer_id",
        "customer_city",
        "terminal_id",
        "terminal_city",
        "rule_cnt",
    )


def rank_terminals(
    alerts: DataFrame, terminals: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` terminals by alert count in each city."""
    terminal_counts = (
        alerts.groupBy("terminal_id")
        .agg(
            F.count("*").alias("alert_cnt"),
            F.count_distinct("card_id").alias("card_cnt"),
        )
        .join(terminals.select("terminal_id", "city"), "terminal_id")
    )
    order_by = [F.desc("alert_cnt"), F.asc("terminal_id")]
    ranked = top_per_key(terminal_counts, ["city"], order_by, top_n, "rank_no")
    return ranked.select("city", "rank_no", "terminal_id", "alert_cnt", "card_cnt")


def compute_response_times(alerts: DataFrame, evidence: Evidence) -> DataFrame:
    """Return each flagged card's next deactivation time and successful withdrawal count until then.

    A deactivation is a transition from active or unknown to blocked, closed or deleted. If there is
    none since the card's first alert, ``stopped_at`` is null and all later withdrawals count.
    ``was_inactive`` marks cards that were already inactive when they were flagged.
    """
    flagged_cards = materialize(
        alerts.groupBy("card_id").agg(F.min("fraud_ts").alias("flagged_at"))
    )
    states = evidence.card_changes.select(
        "card_id",
        *CHANGE_ORDER_COLUMNS,
        is_inactive_card("status", "is_deleted").alias("is_inactive"),
    )
    flagged_states = lookup_join(
        materialize_if_large(states),
        flagged_cards,
        "card_id",
        "inner",
        spread_by="kafka_offset",
    )
    card_groups, flagged_states = OrderedGroups.of_costly(
        flagged_states, ["card_id"], CHANGE_ORDER_COLUMNS
    )
    is_before_alert = F.col("valid_from") < F.col("flagged_at")
    pre_alert_sort_key = F.when(is_before_alert, F.struct(*CHANGE_ORDER_COLUMNS))
    is_deactivation = (
        ~is_before_alert
        & is_flag_set("is_inactive")
        & ~is_flag_set("before.is_inactive")
    )
    responses = (
        card_groups.scan(flagged_states, before=previous_row("is_inactive"))
        .groupBy("card_id")
        .agg(
            F.max_by("is_inactive", pre_alert_sort_key).alias("was_inactive"),
            F.min(F.when(is_deactivation, F.col("valid_from"))).alias("stopped_at"),
        )
    )
    cases = materialize(
        flagged_cards.join(responses, "card_id", "left").fillna(False, "was_inactive")
    )

    successful_withdrawals = evidence.transactions.filter(
        is_withdrawal() & is_successful()
    )
    is_in_exposure_window = (F.col("txn_ts") >= F.col("flagged_at")) & (
        F.isnull("stopped_at") | (F.col("txn_ts") < F.col("stopped_at"))
    )
    payout_counts = (
        lookup_join(
            successful_withdrawals, cases, "card_id", "inner", spread_by="txn_id"
        )
        .groupBy("card_id")
        .agg(F.count_if(is_in_exposure_window).alias("payout_cnt"))
    )
    response_seconds = F.unix_seconds("stopped_at") - F.unix_seconds("flagged_at")
    return cases.join(payout_counts, "card_id", "left").select(
        *cases.columns,
        response_seconds.alias("response_sec"),
        F.zeroifnull("payout_cnt").alias("payout_cnt"),
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest ``is_fraud`` label for each transaction, breaking ties in favor of fraud."""
    return latest_per_key(labels, ["txn_id"], ["reviewed_at", "is_fraud"]).select(
        "txn_id", "is_fraud"
    )


def confirmed_frauds(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the transactions whose latest label is fraud."""
    fraud_txn_ids = (
        get_latest_labels(labels).filter(F.col("is_fraud") == 1).select("txn_id")
    )
    return transactions.join(materialize_if_large(fraud_txn_ids), "txn_id", "semi")


def confirmed_cards(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the IDs of cards with at least one confirmed fraudulent transaction."""
    return confirmed_frauds(transactions, labels).select("card_id").distinct()


def evaluate_rules(
    alerts: DataFrame, confirmed_card_ids: DataFrame, fraud_types: Sequence[str]
) -> DataFrame:
    """Return card-level precision and recall for each fraud type and for all types combined."""
    flags = {name: F.col("fraud_type") == name for name in fraud_types}
    flags[ANY_RULE] = F.col("fraud_type").isin(*fraud_types)
    alerts_and_labels = union_all(
        [
            alerts.select("card_id", "fraud_type"),
            confirmed_card_ids.withColumn("confirmed", F.lit(True)),
        ]
    )
    card_flags = alerts_and_labels.groupBy("card_id").agg(
        F.bool_or("confirmed").alias("confirmed"),
        *[F.bool_or(flag).alias(name) for name, flag in flags.items()],
    )
    totals = card_flags.agg(
        F.count_if("confirmed").alias("all_confirmed"),
        *[F.count_if(name).alias(f"flagged_{name}") for name in flags],
        *[
            F.count_if(F.col(name) & F.col("confirmed")).alias(f"right_{name}")
            for name in flags
        ],
    )

    def build_metrics(name: str) -> Column:
        flagged_count = F.col(f"flagged_{name}")
        true_positives = F.col(f"right_{name}")
        return named_struct(
            fraud_type=name,
            flagged_cnt=flagged_count,
            confirmed_cnt=true_positives,
            precision_rate=F.try_divide(true_positives, flagged_count),
            recall_rate=F.try_divide(true_positives, F.col("all_confirmed")),
        )

    return unpivot_records(totals, map(build_metrics, flags))
