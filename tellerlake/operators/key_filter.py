"""Bloom filter that rules out rows with no match in another table, without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 2**20
_BIT_SHIFTS = (32, 40, 48)


def with_bloom_filter_match(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a flag that is true for every row whose key is in ``lookup_df``, plus false positives.

    Uses a blocked Bloom filter in which each key sets three bits of one word. At most ``_WORDS``
    words are broadcast regardless of table size; tens of millions of keys only raise the false
    positive rate.
    """
    word_index, bit_mask = _place(keys)
    # Align the key types, because equal values of different types hash differently.
    lookup_keys = lookup_df.select(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    bloom_filter = lookup_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_set_bits")
    )
    return (
        rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn(name, F.col("_set_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask))
        .drop("_word", "_set_bits")
    )


def _place(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bit mask within that word."""
    hash_sql = f"xxhash64({', '.join(keys)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    return F.expr(f"pmod({hash_sql}, {_WORDS})"), F.expr(mask_sql)
