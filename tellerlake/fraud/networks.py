"""Graph-based fraud analysis: card rings, linked customers, and risk propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.text import normalized_email, phone_digits
from tellerlake.functions.times import utc_date
from tellerlake.operators.components import connected_components
from tellerlake.operators.lookup import lookup_join, prepare_lookup_join
from tellerlake.operators.skew import materialize_if_large
from tellerlake.session import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def find_card_rings(alerts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Group flagged cards that used the same terminal on a day when both had an alert."""
    alert_days = materialize(
        alerts.select("card_id", F.col("fraud_dt").alias("day")).distinct()
    )
    terminal_txns = transactions.filter(F.col("terminal_id").isNotNull()).select(
        "card_id", "terminal_id", "txn_id", utc_date("txn_ts").alias("day")
    )
    alert_day_txns = lookup_join(
        terminal_txns, alert_days, ["card_id", "day"], "semi", spread_by="txn_id"
    )
    visits = materialize(alert_day_txns.drop("txn_id").distinct())
    flagged_cards = alert_days.select("card_id").distinct()
    rings = connected_components(
        flagged_cards, visits, "card_id", via=["terminal_id", "day"]
    )
    return rings.withColumnsRenamed({"group_id": "ring_id", "group_size": "ring_size"})


def group_linked_customers(customers: DataFrame) -> DataFrame:
    """Group customers who are connected by shared email addresses or phone numbers."""
    contact_values = F.array(normalized_email("email"), phone_digits("phone"))
    contacts = customers.select(
        "customer_id", F.posexplode(contact_values).alias("kind", "contact")
    )
    return connected_components(
        customers.select("customer_id"),
        contacts.dropna(),
        "customer_id",
        via=["kind", "contact"],
    )


def find_points_of_compromise(
    transactions: DataFrame, frauds: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Score terminals by how many cards had their first fraud soon after being used there.

    Cards skimmed at one terminal are cashed out elsewhere. A card counts as a terminal's victim if
    it was used there in the ``lookback_days`` before the day of its first fraud. ``z_score``
    measures how far the victim count exceeds the count expected from the rate across all terminals.
    """
    first_frauds = frauds.groupBy("card_id").agg(
        F.min(utc_date("txn_ts")).alias("defrauded_on")
    )
    terminal_txns = transactions.filter(F.col("terminal_id").isNotNull())
    is_in_lookback = F.datediff("defrauded_on", utc_date("txn_ts")).between(
        1, lookback_days
    )
    terminal_counts = materialize(
        lookup_join(
            terminal_txns, materialize(first_frauds), "card_id", spread_by="txn_id"
        )
        .groupBy("terminal_id", "card_id")
        .agg(F.bool_or(is_in_lookback).alias("is_victim"))
        .groupBy("terminal_id")
        .agg(
            F.count("*").alias("card_cnt"), F.count_if("is_victim").alias("victim_cnt")
        )
    )
    base_rate = terminal_counts.agg(F.sum("victim_cnt") / F.sum("card_cnt")).scalar()
    expected_count = F.col("card_cnt") * base_rate
    z_score = F.try_divide(
        F.col("victim_cnt") - expected_count, F.sqrt(expected_count * (1 - base_rate))
    )
    return terminal_counts.withColumns(
        {"expected_cnt": expected_count, "z_score": z_score}
    )


def propagate_risk(
    transactions: DataFrame,
    confirmed_card_ids: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Propagate risk scores from cards with confirmed fraud across the card-terminal graph.

    Each iteration sets a terminal's score to the mean score of its cards, then a card's score to
    ``damping`` times the mean score of its terminals, plus ``1 - damping`` if it has confirmed fraud.
    """
    if iterations < 1:
        raise ValueError("Risk has to spread for at least one step")
    pairs = transactions.select("card_id", "terminal_id").dropna()
    seed_scores = materialize_if_large(
        confirmed_card_ids.withColumn("base", F.lit(1.0))
    )
    seeded_pairs = lookup_join(
        pairs.distinct(),
        seed_scores,
        "card_id",
        spread_by="terminal_id",
        sampled_from=pairs,
    )
    edges = materialize(seeded_pairs.fillna(0.0, "base"))
    join_terminal_scores = prepare_lookup_join(
        edges, "terminal_id", spread_by="card_id"
    )
    join_card_scores = prepare_lookup_join(
        edges.drop("base"), "card_id", spread_by="terminal_id"
    )
    card_score_expr = (1 - damping) * F.max("base") + damping * F.avg("score")

    scored_edges = edges.withColumnRenamed("base", "score")
    for iteration in range(1, iterations + 1):
        terminal_scores = scored_edges.groupBy("terminal_id").agg(
            F.avg("score").alias("score")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            terminal_scores = materialize(terminal_scores)
        card_scores = (
            join_terminal_scores(terminal_scores)
            .groupBy("card_id")
            .agg(card_score_expr.alias("score"))
        )
        scored_edges = join_card_scores(card_scores)
    return _select_entity_scores("card", card_scores).union(
        _select_entity_scores("terminal", terminal_scores)
    )


def _select_entity_scores(entity_type: str, scores: DataFrame) -> DataFrame:
    return scores.select(
        F.lit(entity_type).alias("kind"),
        F.col(f"{entity_type}_id").alias("entity_id"),
        "score",
    )
