"""Unsupervised anomaly scoring of transactions against their card's history.

Each feature gets a surprisal: its approximate negative log-likelihood given the card's *other*
transactions. The score is their sum. Estimates for cards with few transactions are shrunk towards
a neutral prior, so they don't rank highest just for being new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.fraud.rules import TXN_ORDER_COLUMNS
from tellerlake.models.features import (
    card_profiles,
    log_gap_ratio,
    transaction_features,
)
from tellerlake.operators.lookup import lookup_join
from tellerlake.operators.ordered import previous_row, row_number, scan_groups
from tellerlake.operators.rows import named_struct
from tellerlake.operators.skew import materialize_if_large
from tellerlake.session import materialize

# Prior for the log amount: its weight as a number of transactions, and its variance.
_PRIOR_TRANSACTIONS = 4
_PRIOR_VARIANCE = 1.0
_UNKNOWN_CITY = ""


def rank_anomalies(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return every transaction with its ``score``, ``main_reason`` and ``rank_no``."""
    scored = materialize(anomaly_scores(transactions, terminals))
    with_sort_key = scored.withColumn("_descending", -F.col("score"))
    ranked = scan_groups(
        with_sort_key, [], ["_descending", "txn_id"], rank_no=row_number()
    )
    return ranked.select("rank_no", *scored.columns)


def anomaly_scores(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return every transaction with its ``score`` and the top contributing feature."""
    features = transaction_features(transactions)
    cities = terminals.select("terminal_id", F.lower(F.trim("city")).alias("city"))
    with_city = lookup_join(features, cities, "terminal_id", spread_by="txn_id").fillna(
        _UNKNOWN_CITY, "city"
    )
    city_counts = materialize_if_large(
        with_city.groupBy("card_id", "city").agg(F.count("*").alias("city_cnt"))
    )
    profiles = lookup_join(
        city_counts,
        materialize_if_large(card_profiles(features)),
        "card_id",
        spread_by="city",
    )
    with_previous = scan_groups(
        with_city, ["card_id"], TXN_ORDER_COLUMNS, before=previous_row("second")
    )
    enriched = lookup_join(
        with_previous,
        profiles,
        ["card_id", "city"],
        spread_by="txn_id",
        sampled_from=with_city,
    )

    time_of_day_count = F.col("txn_cnt") * (
        1 - F.abs(F.col("night") - F.col("night_share"))
    )
    surprisals = {
        "amount": _amount_surprisal(),
        "city": F.when(
            F.col("city") != _UNKNOWN_CITY, _frequency_surprisal(F.col("city_cnt"))
        ).otherwise(0.0),
        "time_of_day": _frequency_surprisal(time_of_day_count),
        "pace": log_gap_ratio(F.col("second") - F.col("before.second")),
    }
    components = F.col("aspects")
    top_component = F.greatest(
        *[named_struct(size=components[name], name=name) for name in surprisals]
    )
    return enriched.withColumn("aspects", named_struct(**surprisals)).select(
        "txn_id",
        "card_id",
        "terminal_id",
        "txn_ts",
        F.round(sum(components[name] for name in surprisals), 6).alias("score"),
        top_component["name"].alias("main_reason"),
    )


def _frequency_surprisal(value_count: Column) -> Column:
    """Return the surprisal of a value seen in ``value_count`` of the card's transactions."""
    return F.log(F.col("txn_cnt") / (value_count - 0.5))


def _amount_surprisal() -> Column:
    """Return the log amount's surprisal under the card's leave-one-out (LOO) Student's t fit."""
    count = F.col("txn_cnt")
    deviation = F.col("log_amount") - F.col("mean_log_amount")
    loo_deviation = F.zeroifnull(F.try_divide(deviation * count, count - 1))
    loo_sum_squares = count * F.col("log_amount_variance") - deviation * loo_deviation
    dof = count - 1 + _PRIOR_TRANSACTIONS
    posterior_sum_squares = (
        F.greatest(loo_sum_squares, F.lit(0.0)) + _PRIOR_TRANSACTIONS * _PRIOR_VARIANCE
    )
    return (dof + 1) / 2 * F.log1p(F.pow(loo_deviation, 2) / posterior_sum_squares)
