"""Row selection by rank, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def earliest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the earliest row for each key, according to ``order``."""
    return _select_row_per_key(df, keys, order, F.min_by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to ``order``."""
    return _select_row_per_key(df, keys, order, F.max_by)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows for each key, numbered from 1 in ``rank_column``.

    Spark applies the limit before and after the shuffle, so at most ``limit`` rows per input
    task are shuffled for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def sample_by_key(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Return a uniform sample of ``sample_size`` rows, numbered from 1 in ``pick_no``.

    The sample depends only on the seed and the set of unique keys, not on the storage layout.
    """
    sample_hash = F.xxhash64(F.xxhash64(F.lit(seed).cast("bigint"), key)).alias("_lot")
    sorted_df = df.select(
        sample_hash, key, F.struct(*df.columns).alias("_row")
    ).orderBy("_lot", key)
    sorted_samples = F.sort_array(F.collect_list(F.struct("_lot", key, "_row")))
    return (
        sorted_df.limit(sample_size)
        .agg(sorted_samples.alias("_picks"))
        .select(F.posexplode("_picks._row"))
        .select((F.col("pos") + 1).alias("pick_no"), "col.*")
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*df.columns)
