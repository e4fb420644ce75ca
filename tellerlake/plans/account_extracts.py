"""Watermark-based merge, reconciliation and SCD Type 2 history for full account extracts.

Each distinct ``extracted_at`` identifies one run. After deduplication an account has at most one
row per run, so no account can become a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.operators.gates import (
    filter_above_watermark,
    is_above_watermark,
    with_watermarks,
)
from tellerlake.operators.lookup import lookup_join
from tellerlake.operators.skew import materialize_if_large
from tellerlake.operators.versions import validity_columns
from tellerlake.schemas import ACCOUNT
from tellerlake.warehouse import Warehouse, tables
from tellerlake.warehouse.table import Table

VERSIONED_ATTRIBUTES = ("customer_id", "status", "daily_transfer_limit", "is_deleted")


def merge_extract(table: Table, extract_df: DataFrame) -> Table:
    """Upsert the rows of one extract that are above the table's ``updated_at`` watermark."""
    changed_df = filter_above_watermark(extract_df, table.read(), "updated_at")
    return table.upsert(changed_df.distinct(), ["account_id"])


def merge_extracts(warehouse: Warehouse, extracts_df: DataFrame) -> Table:
    """Merge the extracts in chronological order, committing the table after each run."""
    table = warehouse[tables.RAW_ACCOUNT_EXTRACTS]
    run_timestamps = extracts_df.agg(
        F.sort_array(F.collect_set(F.unix_micros("extracted_at")))
    ).first()[0]
    for run_ts in run_timestamps:
        run_filter = F.col("extracted_at") == F.timestamp_micros(F.lit(run_ts))
        merge_extract(table, extracts_df.filter(run_filter))
    return table


def find_missed_updates(extracts_df: DataFrame) -> DataFrame:
    """Return accounts that differ between the :func:`merge_extracts` result and the last extract.

    The watermark filter misses any change whose ``updated_at`` doesn't exceed the previous maximum,
    and it never detects hard deletes.
    """
    run_ts = F.col("extracted_at")
    account = F.struct(*ACCOUNT.columns)
    watermarked_df = with_watermarks(
        extracts_df.distinct(), "extracted_at", "updated_at", spread_by="account_id"
    )
    comparison_df = (
        watermarked_df.withColumn(
            "is_last_run", run_ts == extracts_df.agg(F.max(run_ts)).scalar()
        )
        .groupBy("account_id")
        .agg(
            F.max_by(account, F.when(is_above_watermark("updated_at"), run_ts)).alias(
                "stored"
            ),
            F.max_by(account, F.when(F.col("is_last_run"), run_ts)).alias("source"),
        )
    )
    stored, source = F.col("stored"), F.col("source")
    mismatch_type = (
        F.when(stored.isNull(), "missing")
        .when(source.isNull(), "removed")
        .otherwise("stale")
    )
    return comparison_df.filter(~stored.eqNullSafe(source)).select(
        "account_id",
        mismatch_type.alias("problem"),
        stored["updated_at"].alias("stored_updated_at"),
        source["updated_at"].alias("source_updated_at"),
    )


def account_history(extracts_df: DataFrame) -> DataFrame:
    """Return one version per sequence of consecutive extracts in which an account is unchanged."""
    next_run = F.lead("extracted_at").over(Window.orderBy("extracted_at"))
    runs_df = (
        extracts_df.select("extracted_at").distinct().withColumn("next_run", next_run)
    )
    state = F.struct(*VERSIONED_ATTRIBUTES).alias("state")
    snapshots_df = extracts_df.select("account_id", "extracted_at", state).distinct()
    with_next_run_df = lookup_join(
        snapshots_df,
        materialize_if_large(runs_df),
        "extracted_at",
        spread_by="account_id",
        sampled_from=extracts_df,
    )

    account_window = Window.partitionBy("account_id").orderBy("extracted_at")
    previous_snapshot = F.lag(F.struct("next_run", "state")).over(account_window)
    is_same_version = previous_snapshot.eqNullSafe(
        F.struct(F.col("extracted_at").alias("next_run"), "state")
    )
    return (
        with_next_run_df.withColumn(
            "valid_from", F.when(~is_same_version, F.col("extracted_at"))
        )
        .withColumn("valid_from", F.max("valid_from").over(account_window))
        .groupBy("account_id", "valid_from", "state")
        .agg(F.max_by("next_run", "extracted_at").alias("ends"))
        .withColumns(validity_columns(F.col("ends")))
        .select("account_id", "valid_from", "valid_to", "state.*", "is_current")
        .withColumn("is_deleted", F.col("is_deleted").cast("int"))
    )
