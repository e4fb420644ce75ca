"""Terminal-level reports on cash flow and idle days.

Both aggregate transactions to a daily grain first, so window partition size is bounded by the
number of days rather than by a terminal's transaction volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions.predicates import is_deposit, is_successful, is_withdrawal
from tellerlake.functions.times import utc_date


def cash_sums() -> list[Column]:
    """Return the aggregates ``withdrawn_sum`` and ``deposited_sum`` of successful transactions."""
    type_filters = {"withdrawn_sum": is_withdrawal(), "deposited_sum": is_deposit()}
    return [
        F.sum(
            F.when(type_filter & is_successful(), F.col("amount")).otherwise(0)
        ).alias(name)
        for name, type_filter in type_filters.items()
    ]


def daily_cash(transactions: DataFrame) -> DataFrame:
    """Sum withdrawals and deposits per terminal, currency and day, with a running net balance."""
    is_cash_movement = is_successful() & (is_withdrawal() | is_deposit())
    balance_window = Window.partitionBy("terminal_id", "currency_code").orderBy(
        "txn_dt"
    )
    running_net = F.sum(F.col("deposited_sum") - F.col("withdrawn_sum")).over(
        balance_window
    )
    return (
        transactions.filter(is_cash_movement & F.col("terminal_id").isNotNull())
        .groupBy("terminal_id", "currency_code", utc_date("txn_ts").alias("txn_dt"))
        .agg(F.count("*").alias("txn_cnt"), *cash_sums())
        .withColumn("running_net", running_net)
    )


def idle_calendar(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return one row per known terminal and day, from its first transaction to its last.

    ``idle_days`` is the number of days since the terminal's most recent transaction.
    """
    next_active_date = F.lead("busy_day").over(
        Window.partitionBy("terminal_id").orderBy("busy_day")
    )
    gap_days = F.zeroifnull(F.datediff(next_active_date, "busy_day") - 1)
    return (
        transactions.groupBy("terminal_id", utc_date("txn_ts").alias("busy_day"))
        .count()
        .join(terminals.select("terminal_id"), "terminal_id")
        .withColumn("silent_days", gap_days)
        .withColumn("idle_days", F.explode(F.sequence(F.lit(0), "silent_days")))
        .select(
            "terminal_id",
            F.date_add("busy_day", "idle_days").alias("txn_dt"),
            F.when(F.col("idle_days") == 0, F.col("count"))
            .otherwise(0)
            .alias("txn_cnt"),
            "idle_days",
        )
    )
