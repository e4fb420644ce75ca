"""Approximate reports. Tasks shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions.predicates import is_withdrawal
from tellerlake.functions.times import utc_date, utc_month
from tellerlake.operators import sketches
from tellerlake.operators.lookup import lookup_join

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

_AMOUNT_QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_cards(
    transactions: DataFrame, terminals: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct cards per country, for each day and its trailing ``window_days`` days."""
    terminal_countries = terminals.select("terminal_id", "country")
    daily_sketches = (
        lookup_join(
            transactions, terminal_countries, "terminal_id", "inner", spread_by="txn_id"
        )
        .groupBy("country", utc_date("txn_ts").alias("txn_dt"))
        .agg(
            F.count("*").alias("txn_cnt"),
            F.hll_sketch_agg("card_id", _DISTINCT_SKETCH_BITS).alias("cards"),
        )
    )
    country_window = Window.partitionBy("country").orderBy(F.unix_date("txn_dt"))
    trailing_sketch = F.hll_union_agg("cards").over(
        country_window.rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.select(
        "country",
        "txn_dt",
        "txn_cnt",
        F.hll_sketch_estimate("cards").alias("cards_day"),
        F.hll_sketch_estimate(trailing_sketch).alias(f"cards_{window_days}d"),
    )


def withdrawal_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate quantiles of withdrawal amounts per currency and month."""
    amount_cents = (F.col("amount") * 100).cast("bigint")
    monthly_df = sketches.summarize(
        transactions.filter(is_withdrawal()).withColumn("ym", utc_month("txn_ts")),
        ["currency_code", "ym"],
        txn_cnt=sketches.row_count(),
        cents=sketches.quantiles(amount_cents, list(_AMOUNT_QUANTILES.values())),
    )
    quantile_columns = {
        name: (F.col("cents")[index] * Decimal("0.01")).cast("decimal(18,2)")
        for index, name in enumerate(_AMOUNT_QUANTILES)
    }
    return monthly_df.withColumns(quantile_columns).drop("cents")


def heavy_hitters(transactions: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Estimate which cards and terminals have at least ``min_share`` of a month's transactions."""
    entity_types = ("card", "terminal")
    sketch_capacity = 2 * math.ceil(1 / min_share)
    monthly_df = sketches.summarize(
        transactions.withColumn("ym", utc_month("txn_ts")),
        ["ym"],
        month_cnt=sketches.row_count(),
        **{
            entity_type: sketches.most_frequent(f"{entity_type}_id", sketch_capacity)
            for entity_type in entity_types
        },
    )
    return (
        monthly_df.unpivot(["ym", "month_cnt"], entity_types, "kind", "busiest")
        .select(
            "ym", "kind", F.inline("busiest").alias("entity_id", "est_cnt"), "month_cnt"
        )
        .filter(F.col("entity_id").isNotNull())
        .filter(F.col("est_cnt") >= F.col("month_cnt") * min_share)
    )
