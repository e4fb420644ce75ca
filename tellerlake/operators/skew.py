"""Input size estimation and hot key detection.

The estimates only affect how work is distributed. Query results never depend on the sampled rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.session import materialize

MIN_SLICE_ROWS_SETTING = "spark.tellerlake.minSliceRows"
"""Session config key for the row count below which a key is never split."""

DEFAULT_MIN_SLICE_ROWS = 20_000
SAMPLES_PER_SLICE = 32
MAX_SLICES = 8192
_SLICES_PER_PARTITION = 8
_WIDE_ROW_BYTES = 512
_MIN_BYTES_PER_TASK = 256 * 1024
_BYTES_OF_A_SMALL_SPLIT = 4 * 1024 * 1024
_SCAN_BYTES_PER_CORE = 64 * 1024 * 1024
_UNKNOWN_BYTES = 2**63 - 1


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's leaf relations. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def has_known_size(df: DataFrame) -> bool:
    """Return whether the input size is known, as it is for files but not databases or brokers."""
    return input_bytes(df) < _UNKNOWN_BYTES


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size is within the session's broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(df) <= conf.autoBroadcastJoinThreshold()


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its input is small enough to broadcast."""
    return df if is_broadcastable(df) else materialize(df)


def has_split_per_core(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is large enough for its scan to use every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return input_bytes(df) >= num_cores * _BYTES_OF_A_SMALL_SPLIT


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work.

    A filter can leave most rows in one or two partitions. Large inputs already have enough splits.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _SCAN_BYTES_PER_CORE
        else df
    )


def slice_sample(df: DataFrame) -> DataFrame:
    """Sample ``SAMPLES_PER_SLICE`` rows per slice, a fraction of an evenly sized partition.

    Each row gets a random value and the lowest are kept, for at most ``MAX_SLICES`` slices. Most
    rows are filtered out during the scan, using a minimum row count estimated from the input size.
    """
    conf = df.sparkSession.conf
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(shuffle_partitions * _SLICES_PER_PARTITION, MAX_SLICES)
    min_row_count = (
        input_bytes(df) / _WIDE_ROW_BYTES if has_known_size(df) else df.count()
    )
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    return (
        df.withColumn("_lot", F.rand(seed=0))
        .filter(
            F.col("_lot")
            < SAMPLES_PER_SLICE / max(min_row_count / num_slices, min_slice_rows)
        )
        .orderBy("_lot")
        .limit(num_slices * SAMPLES_PER_SLICE)
        .drop("_lot")
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys with at least one slice's worth of rows; by construction at most ``MAX_SLICES`` keys.

    Attributes:
        hashes_by_slices: Key hashes grouped by slice count, rounded up to a power of two.
    """

    keys: Sequence[str]
    hashes_by_slices: Mapping[int, Sequence[int]]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], min_slices: int = 1) -> HotKeys:
        """Detect keys that span at least ``min_slices`` slices in one pass over the key columns."""
        if is_broadcastable(df):
            return cls(keys, {})
        counts_df = slice_sample(df.select(*keys)).groupBy(F.xxhash64(*keys)).count()
        hot_keys_df = counts_df.filter(F.col("count") >= min_slices * SAMPLES_PER_SLICE)
        hashes_by_slices = defaultdict(list)
        for key_hash, sample_count in hot_keys_df.collect():
            num_slices = 2 ** math.ceil(math.log2(sample_count / SAMPLES_PER_SLICE))
            hashes_by_slices[num_slices].append(key_hash)
        return cls(keys, dict(hashes_by_slices))

    def __bool__(self) -> bool:
        return bool(self.hashes_by_slices)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self._has_hash_in(chain(*self.hashes_by_slices.values()))

    def slice_count(self) -> Column:
        """Return the slice count for a row's key, or null if the key is not hot."""
        slice_counts = [
            F.when(self._has_hash_in(hashes), num_slices)
            for num_slices, hashes in self.hashes_by_slices.items()
        ]
        return F.when(self.is_hot(), F.coalesce(*slice_counts))

    def _has_hash_in(self, hashes: Iterable[int]) -> Column:
        return F.expr(
            f"xxhash64({', '.join(self.keys)}) IN ({', '.join(map(str, hashes))})"
        )
