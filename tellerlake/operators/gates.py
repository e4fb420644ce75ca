"""High-watermark filters for incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.operators.lookup import lookup_join
from tellerlake.operators.skew import materialize_if_large


def is_above_watermark(value_col: str, watermark_col: str = "gate") -> Column:
    """Test whether a value is strictly above the watermark. Always true for a null watermark."""
    return F.col(watermark_col).isNull() | (F.col(value_col) > F.col(watermark_col))


def get_max_value(df: DataFrame, column: Column | str) -> int | None:
    """Return the maximum value of an integer column, or None if there is none."""
    return df.agg(F.max(column)).first()[0]


def filter_above_watermark(
    source_df: DataFrame, target_df: DataFrame, column: str
) -> DataFrame:
    """Keep the rows whose integer or timestamp ``column`` exceeds its maximum in ``target_df``.

    The watermark is a literal so that the filter is pushed down into the scan of ``source_df``.
    """
    is_timestamp = dict(target_df.dtypes)[column] == "timestamp"
    watermark = get_max_value(
        target_df, F.unix_micros(column) if is_timestamp else column
    )
    if watermark is None:
        return source_df
    return source_df.filter(
        F.col(column)
        > (F.timestamp_micros(F.lit(watermark)) if is_timestamp else watermark)
    )


def with_watermarks(
    df: DataFrame,
    run_col: str,
    value_col: str,
    keys: Sequence[str] = (),
    *,
    spread_by: str,
) -> DataFrame:
    """Add a ``gate`` column with the per-key watermark in effect for each row's load run.

    A run loads the rows above the maximum loaded so far. Since a row that raises the maximum is
    always loaded, the watermark equals the maximum seen by earlier runs, so all runs can be
    computed in one pass. The window processes only one row per key and run.
    """
    earlier_runs = (
        Window.partitionBy(*keys)
        .orderBy(run_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        df.groupBy(*keys, run_col)
        .agg(F.max(value_col).alias("_highest"))
        .select(*keys, run_col, F.max("_highest").over(earlier_runs).alias("gate"))
    )
    return lookup_join(
        df,
        materialize_if_large(watermarks),
        [*keys, run_col],
        "inner",
        spread_by=spread_by,
    )
