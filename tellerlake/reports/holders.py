"""Reports per card, account and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.dimensions import Dimensions
from tellerlake.functions.predicates import is_successful, is_withdrawal
from tellerlake.functions.times import utc_date, utc_month, truncate_to_second
from tellerlake.operators.lookup import lookup_join
from tellerlake.operators.ordered import (
    OrderedGroups,
    row_number,
    running_sum,
    scan_groups,
)
from tellerlake.operators.ranking import top_per_key
from tellerlake.reports.cash import cash_sums
from tellerlake.schemas import TRANSACTION, omit_columns


def mini_statements(transactions: DataFrame, length: int = 5) -> DataFrame:
    """Return each card's latest transactions by event time, ranked newest first."""
    newest_first = [F.desc("txn_ts"), F.desc("txn_id")]
    ranked_df = top_per_key(
        transactions, ["card_id"], newest_first, length, "recency_no"
    )
    return ranked_df.select(
        "card_id", "recency_no", *omit_columns(TRANSACTION.columns, "card_id")
    )


def daily_withdrawal_series(
    transactions: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Collect withdrawals per card and day into arrays, sorted by time (to the second) and id.

    Args:
        page_size: Splits longer arrays across multiple rows, numbered by ``page_no``. If unset,
            each card and day produces a single row, which must fit in a task's memory.
    """
    withdrawals = transactions.filter(is_withdrawal()).select(
        "card_id",
        utc_date("txn_ts").alias("txn_dt"),
        truncate_to_second("txn_ts").alias("time"),
        "txn_id",
        "terminal_id",
        "amount",
        F.upper("status").alias("status"),
    )
    group_keys = ["card_id", "txn_dt"]
    sort_keys = ["time", "txn_id"]
    if page_size:
        numbered_df = scan_groups(
            withdrawals, group_keys, sort_keys, position=row_number()
        )
        withdrawals = numbered_df.withColumn(
            "page_no", F.ceil(F.col("position") / page_size)
        )
        group_keys.append("page_no")

    events = F.sort_array(
        F.collect_list(F.struct(*sort_keys, "terminal_id", "amount", "status"))
    )
    return (
        withdrawals.groupBy(*group_keys)
        .agg(events.alias("events"))
        .select(
            *group_keys,
            F.size("events").cast("bigint").alias("txn_cnt"),
            F.col("events.txn_id").alias("txn_ids"),
            F.col("events.time").alias("times"),
            F.col("events.terminal_id").alias("terminal_ids"),
            F.col("events.amount").alias("amounts"),
            F.col("events.status").alias("statuses"),
        )
    )


def limit_breaches(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the days on which withdrawals in an account's currency exceeded its daily limit."""
    account_limits = accounts.select(
        "account_id",
        F.col("currency_code").alias("account_currency"),
        "daily_transfer_limit",
    )
    card_limits = lookup_join(
        cards.select("card_id", "account_id"),
        account_limits,
        "account_id",
        "inner",
        spread_by="card_id",
    )
    withdrawals = transactions.filter(
        is_withdrawal() & is_successful() & (F.col("amount") > 0)
    )
    debits = (
        lookup_join(withdrawals, card_limits, "card_id", "inner", spread_by="txn_id")
        .filter(F.col("currency_code") == F.col("account_currency"))
        .withColumn("txn_dt", utc_date("txn_ts"))
        .select(
            "account_id", "txn_dt", "txn_ts", "txn_id", "amount", "daily_transfer_limit"
        )
    )
    daily_groups, debits = OrderedGroups.of_costly(
        debits, ["account_id", "txn_dt"], ["txn_ts", "txn_id"]
    )
    running_totals = daily_groups.scan(
        debits, so_far=running_sum(F.col("amount")), position=row_number()
    )
    # The running total only increases, so the rows above the limit include the day's last row.
    over_limit_df = running_totals.filter(
        F.col("so_far") > F.col("daily_transfer_limit")
    )
    return over_limit_df.groupBy("account_id", "txn_dt").agg(
        F.max("so_far").cast("decimal(28,2)").alias("withdrawn_sum"),
        F.max("daily_transfer_limit").alias("daily_transfer_limit"),
        F.max("position").alias("txn_cnt"),
        F.min_by("txn_id", "position").alias("crossing_txn_id"),
    )


def monthly_activity(transactions: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate each known customer's transactions by month and currency."""
    enriched_df = dimensions.describe(transactions).filter(
        F.col("customer_id").isNotNull()
    )
    return enriched_df.groupBy(
        "customer_id", utc_month("txn_ts").alias("ym"), "currency_code"
    ).agg(
        F.count("*").alias("txn_cnt"),
        F.count_if(~is_successful()).alias("failed_cnt"),
        *cash_sums(),
        F.count_distinct("card_id").alias("card_cnt"),
        F.count_if(F.col("terminal_city") != F.col("customer_city")).alias("away_cnt"),
    )
