"""Report queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.dimensions import Dimensions
from tellerlake.reports import cash, estimates, holders
from tellerlake.schemas import ACCOUNT, CARD, DIMENSIONS, TERMINAL, TRANSACTION
from tellerlake.sources.parquet import read_table, read_tables


def card_latest_transactions(
    spark: SparkSession, source: str, length: int = 5
) -> DataFrame:
    """Return each card's latest transactions, as on a mini statement."""
    return holders.mini_statements(read_table(spark, source, TRANSACTION), length)


def card_event_series(
    spark: SparkSession, source: str, page_size: int | None = None
) -> DataFrame:
    """Collect withdrawals per card and day into sorted arrays for case review."""
    return holders.daily_withdrawal_series(
        read_table(spark, source, TRANSACTION), page_size
    )


def daily_limit_breaches(spark: SparkSession, source: str) -> DataFrame:
    """Return daily limit breaches per account, with the withdrawal that crossed the limit."""
    return holders.limit_breaches(
        *read_tables(spark, source, TRANSACTION, CARD, ACCOUNT)
    )


def customer_monthly_activity(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate ATM activity by customer, month and currency."""
    transactions, *dimensions = read_tables(spark, source, TRANSACTION, *DIMENSIONS)
    return holders.monthly_activity(transactions, Dimensions(*dimensions))


def terminal_daily_cash(spark: SparkSession, source: str) -> DataFrame:
    """Return each terminal's daily cash flow per currency, with the running balance."""
    return cash.daily_cash(read_table(spark, source, TRANSACTION))


def terminal_idle_days(spark: SparkSession, source: str) -> DataFrame:
    """Return a gap-filled daily series per terminal, with the days since its last transaction."""
    return cash.idle_calendar(*read_tables(spark, source, TRANSACTION, TERMINAL))


def approx_active_cards(spark: SparkSession, source: str) -> DataFrame:
    """Estimate active cards per country, for each day and its trailing 30 days."""
    return estimates.estimate_active_cards(
        *read_tables(spark, source, TRANSACTION, TERMINAL)
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of withdrawal amounts for tuning fraud rule thresholds."""
    return estimates.withdrawal_quantiles(read_table(spark, source, TRANSACTION))


def approx_heavy_hitters(spark: SparkSession, source: str) -> DataFrame:
    """Find the cards and terminals with an outsized share of a month's transactions."""
    return estimates.heavy_hitters(read_table(spark, source, TRANSACTION))
