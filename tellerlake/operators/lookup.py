"""Many-to-one joins that handle skewed join keys on the many side."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.key_filter import with_bloom_filter_match
from tellerlake.operators.rows import union_all
from tellerlake.operators.skew import HotKeys, is_broadcastable

_SALT = "_salt"
_SALTS_PER_SLICE = 2


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row, or only a few, per join key.

    The lookup table is broadcast if its input size is within the broadcast threshold. Otherwise
    a shuffle join is used, with hot keys salted across tasks.

    Args:
        on: The join key columns, which must have the same names on both sides.
        how: ``left``, ``inner``, ``semi`` or ``anti``.
        spread_by: The column to derive the salt from. It should vary within a key, like a row id.
        sampled_from: A DataFrame to sample for hot keys that has the keys of ``df`` but is cheaper
            to scan, such as its source table before any joins.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    hot_keys = HotKeys.of(df if sampled_from is None else sampled_from, join_keys)
    return _salted_join(df, lookup_df, hot_keys, how, spread_by)


def sparse_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
) -> DataFrame:
    """Run a :func:`lookup_join` with a low match rate, shuffling only Bloom filter matches.

    A ``left`` or ``anti`` join scans ``df`` twice, so it should be read directly from files.
    """
    if is_broadcastable(lookup_df):
        return lookup_join(df, lookup_df, on, how, spread_by=spread_by)
    join_keys = [on] if isinstance(on, str) else list(on)
    flagged_df = with_bloom_filter_match(df, lookup_df, join_keys, "_may_match")
    candidates_df = flagged_df.filter("_may_match").drop("_may_match")
    joined_df = lookup_join(
        candidates_df, lookup_df, join_keys, how, spread_by=spread_by, sampled_from=df
    )
    if how in ("inner", "semi"):
        return joined_df
    return union_all(
        [joined_df, flagged_df.filter("NOT _may_match").drop("_may_match")]
    )


def resolve_foreign_key(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Run a left :func:`lookup_join` and set the foreign key to null on unmatched rows."""
    flagged_df = lookup_df.withColumn("_found", F.lit(True))
    joined_df = lookup_join(
        df, flagged_df, key, spread_by=spread_by, sampled_from=sampled_from
    )
    return joined_df.withColumn(key, F.when(F.col("_found"), F.col(key))).drop("_found")


def prepare_lookup_join(
    df: DataFrame, key: str, *, spread_by: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that inner joins ``df`` to a table with one number per key.

    Hot keys are detected once, and joins within one plan reuse the shuffle of ``df``. A shuffle
    hash join avoids sorting it for each join; the lookup side is the smaller one in each task.
    """
    hot_keys = HotKeys.of(df, [key])
    return lambda lookup_df: _salted_join(
        df, lookup_df.hint("shuffle_hash"), hot_keys, "inner", spread_by
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, how: str, spread_by: str
) -> DataFrame:
    """Join on salted keys, replicating each hot key's lookup rows for every salt value.

    The salt is a deterministic hash, so a retried task sends each row to the same partition.
    """
    if not hot_keys:
        return df.join(lookup_df, list(hot_keys.keys), how)
    num_salts = F.coalesce(hot_keys.slice_count() * _SALTS_PER_SLICE, F.lit(1))
    salted_df = df.withColumn(_SALT, F.pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*hot_keys.keys, _SALT], how).drop(_SALT)
