"""Full-table transaction jobs: control totals, a numbered export and the unified table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.times import utc_month
from tellerlake.operators.ordered import OrderedGroups, row_number
from tellerlake.operators.rows import align_by_key
from tellerlake.operators.skew import materialize_if_large
from tellerlake.session import materialize


def monthly_totals(transactions: DataFrame) -> DataFrame:
    """Return control totals per UTC month. Amounts are summed regardless of currency."""
    return transactions.groupBy(utc_month("txn_ts").alias("ym")).agg(
        F.count("*").alias("row_count"),
        F.min("txn_id").alias("min_txn_id"),
        F.max("txn_id").alias("max_txn_id"),
        F.min("txn_ts").alias("first_ts"),
        F.max("txn_ts").alias("last_ts"),
        F.sum("amount").alias("amount_sum"),
    )


def with_row_and_part_numbers(transactions: DataFrame) -> DataFrame:
    """Add a consecutive ``row_no`` ordered by id, and a ``part_no`` for each contiguous range."""
    id_ranges = OrderedGroups.of(transactions, [], ["txn_id"])
    return id_ranges.with_slice(
        id_ranges.scan(transactions, row_no=row_number()), "part_no"
    )


def unify_transactions(batch_df: DataFrame, cdc_df: DataFrame) -> DataFrame:
    """Merge batch and CDC transactions by id and add ``origin``. Batch rows take precedence.

    The stream has limited history, so most batch rows predate it and bypass the shuffle.
    The remaining rows are joined only once, no matter how often the result is read.
    """
    cdc_df = materialize(cdc_df)
    min_cdc_id = cdc_df.agg(F.min("txn_id")).first()[0]
    if min_cdc_id is None:
        return batch_df.withColumn("origin", F.lit("batch"))

    is_before_cdc = F.col("txn_id") < min_cdc_id
    origin = (
        F.when(F.col("streamed").isNull(), "batch")
        .when(F.col("copied").isNull(), "stream")
        .otherwise("both")
    )
    recent_df = materialize_if_large(
        align_by_key("txn_id", copied=batch_df.filter(~is_before_cdc), streamed=cdc_df)
        .select(
            F.coalesce("copied", "streamed").alias("winner"), origin.alias("origin")
        )
        .select("winner.*", "origin")
    )
    return (
        batch_df.filter(is_before_cdc)
        .withColumn("origin", F.lit("batch"))
        .unionByName(recent_df)
    )
