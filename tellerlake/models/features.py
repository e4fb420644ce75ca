"""Transaction-level and card-level features shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.predicates import is_declined, is_deposit
from tellerlake.functions.times import SECONDS_PER_DAY, hour_of_day

NIGHT_ENDS_AT_HOUR = 6

# Added to every card's active time, so that a single burst doesn't inflate its transaction rate.
_ASSUMED_IDLE_SECONDS = 7 * SECONDS_PER_DAY


def transaction_features(transactions: DataFrame) -> DataFrame:
    """Return each transaction's ids, timestamp, epoch ``second`` and numeric features."""
    return transactions.select(
        "txn_id",
        "card_id",
        "terminal_id",
        "txn_ts",
        F.unix_seconds("txn_ts").alias("second"),
        F.log1p(F.abs("amount")).alias("log_amount"),
        is_deposit().cast("double").alias("deposit"),
        is_declined().cast("double").alias("declined"),
        (hour_of_day("txn_ts") < NIGHT_ENDS_AT_HOUR).cast("double").alias("night"),
    )


def card_profiles(features: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`transaction_features` to one row per card."""
    active_seconds = F.max("second") - F.min("second") + _ASSUMED_IDLE_SECONDS
    return features.groupBy("card_id").agg(
        F.count("*").alias("txn_cnt"),
        F.avg("log_amount").alias("mean_log_amount"),
        F.var_pop("log_amount").alias("log_amount_variance"),
        F.avg("deposit").alias("deposit_share"),
        F.avg("night").alias("night_share"),
        (active_seconds / F.count("*")).alias("usual_gap_seconds"),
    )


def log_gap_ratio(gap_seconds: Column) -> Column:
    """Return the log ratio of the card's usual gap to this gap, or 0 if negative or null."""
    return F.greatest(
        F.log(F.col("usual_gap_seconds") / (gap_seconds + 60)), F.lit(0.0)
    )
