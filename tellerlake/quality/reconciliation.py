"""Reconcile the batch snapshot against the CDC stream."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.cdc.card_history import AUDITED_ATTRIBUTES
from tellerlake.functions.text import join_matching_names
from tellerlake.operators.gates import get_max_value
from tellerlake.operators.rows import conform_to_schema, align_by_key
from tellerlake.schemas import CARD, TRANSACTION, omit_columns
from tellerlake.session import materialize


def transaction_mismatches(batch_df: DataFrame, cdc_df: DataFrame) -> DataFrame:
    """Return mismatched transactions along with the columns that differ.

    The stream starts and ends later than the batch snapshot, so only the overlapping id range is
    compared. The range filter is pushed down to the snapshot scan.
    """
    cdc_df = materialize(cdc_df)
    min_cdc_id = cdc_df.agg(F.min("txn_id")).first()[0]
    is_in_overlap = F.col("txn_id").between(
        min_cdc_id, get_max_value(batch_df, "txn_id")
    )
    aligned_df = align_by_key(
        "txn_id",
        copied=batch_df.filter(is_in_overlap),
        streamed=cdc_df.filter(is_in_overlap),
    )
    mismatches = _find_mismatches(
        aligned_df, omit_columns(TRANSACTION.columns, "txn_id")
    )
    return mismatches.select("txn_id", "problem", "differing")


def card_mismatches(batch_df: DataFrame, latest_states: DataFrame) -> DataFrame:
    """Return the cards that differ between the batch snapshot and the latest CDC state.

    A card that is deleted in the stream and absent from the snapshot is not a mismatch.
    """
    aligned_df = align_by_key(
        "card_id",
        copied=conform_to_schema(batch_df, CARD.stored_columns),
        streamed=latest_states,
    )
    is_purged = F.col("copied").isNull() & (F.col("streamed.is_deleted") == 1)
    return _find_mismatches(aligned_df.filter(~is_purged), AUDITED_ATTRIBUTES).select(
        "card_id",
        "problem",
        F.col("copied.status").alias("batch_status"),
        F.col("streamed.status").alias("stream_status"),
    )


def _find_mismatches(
    aligned_df: DataFrame, compare_columns: Iterable[str]
) -> DataFrame:
    """Filter to mismatched rows, adding the ``problem`` type and the ``differing`` column names."""
    batch_row = F.col("copied")
    cdc_row = F.col("streamed")
    diff_columns = join_matching_names(
        {name: ~batch_row[name].eqNullSafe(cdc_row[name]) for name in compare_columns}
    )
    mismatch_type = (
        F.when(cdc_row.isNull(), "batch_only")
        .when(batch_row.isNull(), "stream_only")
        .when(diff_columns.isNotNull(), "differs")
    )
    return (
        aligned_df.withColumn("problem", mismatch_type)
        .filter(F.col("problem").isNotNull())
        .withColumn("differing", F.when(F.col("problem") == "differs", diff_columns))
    )
