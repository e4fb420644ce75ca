"""Build SCD Type 2 versions with validity intervals from a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.times import END_OF_TIME
from tellerlake.operators.ordered import OrderedGroups, next_row, row_number


def validity_columns(next_valid_from: Column) -> dict[str, Column]:
    """Derive ``valid_to`` and ``is_current`` from the next version's start time (null if none)."""
    return {
        "valid_to": F.coalesce(next_valid_from, F.lit(END_OF_TIME)),
        "is_current": next_valid_from.isNull().cast("int"),
    }


def with_scd2_columns(
    changes_df: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Add ``version_no``, ``valid_to`` and ``is_current`` to every change.

    Each key's intervals are half-open and contiguous; tied timestamps produce empty intervals.

    Args:
        order: The effective timestamp column, followed by tie-breaker columns.
    """
    valid_from_column = order[0]
    groups, changes_df = OrderedGroups.of_costly(changes_df, [key], order)
    versioned_df = groups.scan(
        changes_df, version_no=row_number(), _next=next_row(valid_from_column)
    )
    return (
        versioned_df.withColumn("version_no", F.col("version_no").cast("int"))
        .withColumns(validity_columns(F.col("_next")[valid_from_column]))
        .drop("_next")
    )
