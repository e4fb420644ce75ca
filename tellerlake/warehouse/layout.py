"""Physical table layout: partitioning, write distribution, sort order and merge policy."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.times import utc_date, utc_month
from tellerlake.operators.ordered import OrderedGroups
from tellerlake.operators.ranking import latest_per_key
from tellerlake.operators.rows import conform_to_schema
from tellerlake.operators.skew import has_known_size, input_bytes
from tellerlake.schemas import Columns

MONTH = "ym"
DAY = "utc_day"
REVISION = "revision"
NO_MONTH = "undated"
IDS_PER_RANGE = 2**26
_SOURCE_BYTES_PER_SORT = 16 * 1024 * 1024


@dataclass(frozen=True)
class Partitioning:
    """A partition column. ``value`` builds its expression from the table's bucket count."""

    name: str
    value: Callable[[int], Column]


def by_month(timestamp_col: str) -> Partitioning:
    """Partition by UTC month, with a separate partition for null timestamps."""
    return Partitioning(
        MONTH, lambda _: F.coalesce(utc_month(timestamp_col), F.lit(NO_MONTH))
    )


def by_hash(key: str) -> Partitioning:
    """Hash-partition by ``key`` into a fixed number of buckets."""
    return Partitioning(
        "bucket",
        lambda num_buckets: F.pmod(
            F.xxhash64(F.col(key).cast("bigint")), F.lit(num_buckets)
        ),
    )


def by_id_range(key: str) -> Partitioning:
    """Assign large id ranges to buckets round-robin, so that new ids fall into few buckets."""
    return Partitioning(
        "bucket",
        lambda num_buckets: F.pmod(
            F.floor(F.col(key) / IDS_PER_RANGE), F.lit(num_buckets)
        ),
    )


def by_value(column: str) -> Partitioning:
    """Partition by the value of a non-null integer column."""
    return Partitioning("part", lambda _: F.col(column))


WriteDistribution = Callable[[DataFrame, "Layout"], DataFrame]
"""Distributes rows across write tasks. No strategy limits a table partition to a single task."""


def as_given(rows: DataFrame, _: Layout) -> DataFrame:
    """Skip the shuffle. Suited to input that is already roughly in the table's sort order."""
    return rows


def distribute_by_block(block_expr: str = "0") -> WriteDistribution:
    """Rebalance by partition column and the SQL expression ``block_expr`` to write fewer files.

    Spark splits a block that is too large for one task.
    """

    def distribute(rows: DataFrame, layout: Layout) -> DataFrame:
        with_block = rows.withColumn("_block", F.expr(block_expr))
        return with_block.hint("rebalance", *layout.folder_columns, "_block").drop(
            "_block"
        )

    return distribute


def in_ranges(rows: DataFrame, layout: Layout) -> DataFrame:
    """Range-partition rows so they are sorted across files, at the cost of a sampling pass."""
    return rows.repartitionByRange(*layout.folder_columns, *layout.sort_by)


def distribute_by_source_ranges(source: DataFrame) -> WriteDistribution:
    """Like :func:`in_ranges`, but take the bounds from ``source`` to avoid recomputing costly rows.

    The number of ranges grows with the source size, so that each can be sorted in memory.
    """

    def distribute(rows: DataFrame, layout: Layout) -> DataFrame:
        num_tasks = (
            input_bytes(source) // _SOURCE_BYTES_PER_SORT
            if has_known_size(source)
            else 1
        )
        return OrderedGroups.of(source, [], layout.sort_by).deal_in_order(
            rows, num_tasks
        )

    return distribute


@dataclass(frozen=True)
class MergePolicy:
    """A merge-on-read policy that reduces all rows appended for a key to its current row.

    A table with a merge policy stores changes as appends, so a batch writes only what it changes.
    A key must be unique in the append that first inserts it. A change to a row's ``dated_by``
    timestamp must also retract the row at the old timestamp. Compaction persists the merged rows.
    """

    keys: tuple[str, ...]
    reduce: Callable[[DataFrame], DataFrame]


def latest_per(
    *keys: str, order: tuple[str, ...] = (REVISION,), unless_null: str | None = None
) -> MergePolicy:
    """Keep each key's latest row (default: last written). A null ``unless_null`` is a tombstone."""

    def reduce(rows: DataFrame) -> DataFrame:
        latest = latest_per_key(rows, keys, order)
        return latest.dropna(subset=[unless_null]) if unless_null else latest

    return MergePolicy(keys, reduce)


def totals_per(*keys: str, sums: tuple[str, ...] = ()) -> MergePolicy:
    """Aggregate by key, summing the columns in ``sums`` and taking the maximum of the rest."""

    def reduce(rows: DataFrame) -> DataFrame:
        agg_funcs = {
            name: F.sum if name in sums else F.max for name in rows.drop(*keys).columns
        }
        return rows.groupBy(*keys).agg(
            *[fn(name).alias(name) for name, fn in agg_funcs.items()]
        )

    return MergePolicy(keys, reduce)


@dataclass(frozen=True, eq=False)
class Layout:
    """A table's schema and physical layout.

    Attributes:
        columns: The columns that writers supply.
        sort_by: The sort order within each file.
        stamp: An additional audit column that holds each row's load timestamp.
        dated_by: A timestamp column whose UTC date is used for data skipping.
        fold: The merge-on-read policy, if changes are appended instead of replacing existing rows.
    """

    name: str
    columns: Columns
    sort_by: tuple[str, ...]
    partitioning: Partitioning | None = None
    spread: WriteDistribution = as_given
    stamp: str = "loaded_at"
    dated_by: str | None = None
    fold: MergePolicy | None = None

    @property
    def stamped_columns(self) -> Columns:
        """The columns exposed to readers, including the load timestamp."""
        return {**self.columns, self.stamp: "timestamp"}

    @property
    def file_columns(self) -> Columns:
        """The physical schema of the Parquet files."""
        day_column = {DAY: "date"} if self.dated_by else {}
        return {
            **self.stamped_columns,
            **day_column,
            **({REVISION: "bigint"} if self.fold else {}),
        }

    @property
    def folder_columns(self) -> list[str]:
        """The partition column, if there is one."""
        return [self.partitioning.name] if self.partitioning else []

    def arrange(
        self,
        rows: DataFrame,
        num_buckets: int,
        revision: int,
        distribution: WriteDistribution | None = None,
    ) -> DataFrame:
        """Cast, distribute and sort rows for writing, adding a load timestamp where missing."""
        has_load_ts = self.stamp in rows.columns
        rows = conform_to_schema(
            rows, self.stamped_columns if has_load_ts else self.columns
        )
        if self.dated_by:
            rows = rows.withColumn(DAY, utc_date(self.dated_by))
        if self.fold:
            rows = rows.withColumn(REVISION, F.lit(revision).cast("bigint"))
        if self.partitioning:
            rows = rows.withColumn(
                self.partitioning.name, self.partitioning.value(num_buckets)
            )
        now = F.current_timestamp()
        return (
            (distribution or self.spread)(rows, self)
            .withColumn(self.stamp, F.coalesce(self.stamp, now) if has_load_ts else now)
            .sortWithinPartitions(*self.folder_columns, *self.sort_by)
        )
