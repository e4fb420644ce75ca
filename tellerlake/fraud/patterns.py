"""Additional fraud analysis: episodes, retry chains, impossible travel and threshold sweeps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.fraud.rules import (
    TXN_ORDER_COLUMNS,
    Evidence,
    RapidWithdrawals,
    with_epoch_second,
)
from tellerlake.functions.geo import great_circle_km
from tellerlake.functions.predicates import is_declined, is_successful, is_withdrawal
from tellerlake.functions.times import SECONDS_PER_HOUR
from tellerlake.operators.lookup import lookup_join
from tellerlake.operators.ordered import (
    OrderedGroups,
    last_non_null,
    next_row,
    previous_row,
    scan_groups,
)
from tellerlake.operators.rows import named_struct, unpivot_records
from tellerlake.session import materialize


def find_withdrawal_episodes(
    evidence: Evidence, rule: RapidWithdrawals = RapidWithdrawals()
) -> DataFrame:
    """Return every burst of rapid withdrawals, merging windows that share a row into one episode.

    Two hit windows share a row if and only if the later hit falls in the earlier hit's window, so
    each row only needs to be compared with the previous hit.
    """
    bursts = rule.bursts(evidence).select(
        "card_id",
        *TXN_ORDER_COLUMNS,
        "terminal_id",
        rule.is_hit().eqNullSafe(True).alias("is_hit"),
    )
    card_groups, bursts = OrderedGroups.of_costly(
        bursts, ["card_id"], TXN_ORDER_COLUMNS
    )
    last_hit = last_non_null(F.when(F.col("is_hit"), F.col("second")), before_row=True)
    is_in_hit_window = (
        F.col("second") - F.col("last_hit") <= rule.window_seconds
    ).eqNullSafe(True)
    episode_txns = (
        card_groups.scan(bursts, last_hit=last_hit)
        .filter(F.col("is_hit") | is_in_hit_window)
        .withColumn("is_first", ~is_in_hit_window)
    )
    episodes = _with_first_txn_id(card_groups, episode_txns).groupBy(
        "card_id", "first_txn_id"
    )
    return episodes.agg(
        F.timestamp_seconds(F.min("second")).alias("started_at"),
        F.timestamp_seconds(F.max("second")).alias("ended_at"),
        F.count("*").alias("txn_cnt"),
        F.count_distinct("terminal_id").alias("terminal_cnt"),
    ).join(evidence.cards.select("card_id"), "card_id")


def sweep_thresholds(
    evidence: Evidence,
    window_seconds: Sequence[int] = (600, 1200, 3600),
    min_withdrawals: Sequence[int] = (3, 4, 5),
    min_terminals: Sequence[int] = (2, 3),
    rule: RapidWithdrawals = RapidWithdrawals(),
) -> DataFrame:
    """Count the cards that the rule flags under each combination of thresholds, in one pass."""
    grid = product(window_seconds, min_withdrawals, min_terminals)
    variants = {
        f"variant_{index}": replace(
            rule,
            window_seconds=seconds,
            min_withdrawals=withdrawals,
            min_terminals=terminals,
        )
        for index, (seconds, withdrawals, terminals) in enumerate(grid)
    }
    first_variant, *other_variants = variants.values()
    flagged_counts = (
        first_variant.bursts(evidence, *other_variants)
        .groupBy("card_id")
        .agg(
            *[
                F.bool_or(variant.is_hit()).alias(name)
                for name, variant in variants.items()
            ]
        )
        .join(evidence.cards.select("card_id"), "card_id")
        .agg(*[F.count_if(name).alias(name) for name in variants])
    )
    result_structs = (
        named_struct(
            win_sec=variant.window_seconds,
            min_cnt=variant.min_withdrawals,
            min_terminals=variant.min_terminals,
            card_cnt=F.col(name),
        )
        for name, variant in variants.items()
    )
    return unpivot_records(flagged_counts, result_structs)


def find_decreasing_retries(
    transactions: DataFrame, max_gap_seconds: int = 120, min_attempts: int = 3
) -> DataFrame:
    """Find chains of declined withdrawals retried quickly at the same terminal for lower amounts."""

    def is_retry(earlier: Column, later: Column) -> Column:
        return (
            earlier["declined"]
            & (later["terminal_id"] == earlier["terminal_id"])
            & (later["second"] - earlier["second"] <= max_gap_seconds)
            & (later["amount"] < earlier["amount"])
        ).eqNullSafe(True)

    withdrawals = with_epoch_second(transactions.filter(is_withdrawal())).select(
        "card_id",
        *TXN_ORDER_COLUMNS,
        "terminal_id",
        "amount",
        is_declined().alias("declined"),
        is_successful().alias("succeeded"),
    )
    attempt_columns = ("second", "terminal_id", "amount", "declined")
    card_groups = OrderedGroups.of(withdrawals, ["card_id"], TXN_ORDER_COLUMNS)
    chain_txns = (
        card_groups.scan(
            withdrawals,
            before=previous_row(*attempt_columns),
            after=next_row(*attempt_columns),
        )
        .withColumn("is_first", ~is_retry(F.col("before"), F.struct(*attempt_columns)))
        .filter(
            ~F.col("is_first") | is_retry(F.struct(*attempt_columns), F.col("after"))
        )
        .drop("before", "after")
    )
    # Amounts decrease within a chain, and only its last attempt can have succeeded.
    chains = _with_first_txn_id(card_groups, chain_txns).groupBy(
        "first_txn_id", "card_id", "terminal_id"
    )
    return chains.agg(
        F.timestamp_seconds(F.min("second")).alias("started_at"),
        F.count("*").alias("attempt_cnt"),
        F.max("amount").alias("first_amount"),
        F.min("amount").alias("last_amount"),
        F.bool_or("succeeded").alias("succeeded"),
    ).filter(F.col("attempt_cnt") >= min_attempts)


def find_impossible_travel(
    transactions: DataFrame,
    terminals: DataFrame,
    min_distance_km: float = 100.0,
    max_km_per_hour: float = 900.0,
) -> DataFrame:
    """Find consecutive transactions on a card that are too far apart for the elapsed time."""
    coordinates = [F.col(name).cast("double") for name in ("latitude", "longitude")]
    terminal_locations = terminals.select("terminal_id", *coordinates).dropna()
    card_txns = with_epoch_second(transactions).select(
        "card_id", *TXN_ORDER_COLUMNS, "terminal_id"
    )
    geolocated_txns = lookup_join(
        card_txns, terminal_locations, "terminal_id", "inner", spread_by="txn_id"
    )
    previous_txn = previous_row(*TXN_ORDER_COLUMNS, "latitude", "longitude")
    distance = great_circle_km(F.col("before"), F.struct("latitude", "longitude"))
    reachable_km = F.col("gap_sec") * (max_km_per_hour / SECONDS_PER_HOUR)
    return (
        scan_groups(
            geolocated_txns, ["card_id"], TXN_ORDER_COLUMNS, before=previous_txn
        )
        .select(
            "txn_id",
            F.col("before.txn_id").alias("prev_txn_id"),
            "card_id",
            (F.col("second") - F.col("before.second")).alias("gap_sec"),
            distance.alias("distance_km"),
        )
        .filter(
            (F.col("distance_km") >= min_distance_km)
            & (F.col("distance_km") > reachable_km)
        )
    )


def _with_first_txn_id(card_groups: OrderedGroups, df: DataFrame) -> DataFrame:
    """Add ``first_txn_id`` by forward-filling the ID of each row that has ``is_first`` set."""
    first_txn_id = last_non_null(F.when(F.col("is_first"), F.col("txn_id")))
    return card_groups.scan(
        materialize(df) if card_groups.cuts else df, first_txn_id=first_txn_id
    )
