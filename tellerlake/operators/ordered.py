"""Skew-aware window functions that split large ordered groups across tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tellerlake.operators.cuts import SliceBoundaries
from tellerlake.operators.skew import is_broadcastable
from tellerlake.session import materialize

_SLICE = "_slice"


@dataclass(frozen=True, eq=False)
class Scan:
    """A window function that can be computed slice by slice.

    Attributes:
        summarize: Aggregates a slice to one value, given the sort key within the group.
        carry: Computes each slice's carry-over value from a window over the slice summaries.
        finish: Computes a row's result from the carry-over value and the window over its slice.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _cumulative_window(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def previous_row(*columns: Column | str) -> Scan:
    """Build a scan for the previous row's columns as a struct; null for a group's first row."""
    row = F.struct(*columns)
    return Scan(
        summarize=lambda sort_key: F.max_by(row, sort_key),
        carry=lambda last_row, summary_window: F.lag(last_row).over(summary_window),
        finish=lambda carry, window: F.coalesce(F.lag(row).over(window), carry),
    )


def next_row(*columns: Column | str) -> Scan:
    """Build a scan for the next row's columns as a struct; null for a group's last row."""
    row = F.struct(*columns)
    return Scan(
        summarize=lambda sort_key: F.min_by(row, sort_key),
        carry=lambda first_row, summary_window: F.lead(first_row).over(summary_window),
        finish=lambda carry, window: F.coalesce(F.lead(row).over(window), carry),
    )


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum of a non-null value, including the current row."""
    return Scan(
        summarize=lambda _: F.sum(value),
        carry=lambda total, summary_window: F.sum(total).over(
            _cumulative_window(summary_window, -1)
        ),
        finish=lambda carry, window: (
            F.sum(value).over(_cumulative_window(window, 0))
            + F.coalesce(carry, F.lit(0))
        ),
    )


def row_number() -> Scan:
    """Build a scan for the 1-based row number within each group, as a bigint."""
    return running_sum(F.lit(1))


def last_non_null(value: Column, *, before_row: bool = False) -> Scan:
    """Build a scan that forward-fills ``value``, excluding the current row if ``before_row``."""
    end_offset = -1 if before_row else 0
    return Scan(
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda last_value, summary_window: F.last(
            last_value, ignorenulls=True
        ).over(_cumulative_window(summary_window, -1)),
        finish=lambda carry, window: F.coalesce(
            F.last(value, ignorenulls=True).over(
                _cumulative_window(window, end_offset)
            ),
            carry,
        ),
    )


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, with large groups split into slices.

    A standard window processes each group in one task. This class uses a bounded sample to choose
    boundaries within oversized groups, making each slice its own window partition. State is carried
    between slices through a summary with one row per slice, so the input rows are still shuffled
    only once. Without keys, the whole input is one group.

    Attributes:
        cuts: The slice boundaries, or None if every group fits in one task.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: SliceBoundaries | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Compute slice boundaries from ``rows``, valid for any DataFrame with these columns."""
        return cls(
            keys,
            order,
            (
                None
                if keys and is_broadcastable(rows)
                else SliceBoundaries.of(rows, keys, order)
            ),
        )

    @classmethod
    def of_costly(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> tuple[OrderedGroups, DataFrame]:
        """Return the groups and the DataFrame to scan for an input that is expensive to compute.

        A large input is materialized once and then sampled regardless of its compressed size.
        """
        if is_broadcastable(rows):
            return cls(keys, order), rows
        materialized_df = materialize(rows)
        return (
            cls(keys, order, SliceBoundaries.of(materialized_df, keys, order)),
            materialized_df,
        )

    def with_slice(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a slice number column that increases with the sort order within each group."""
        return (
            self.cuts.with_slice(rows, name)
            if self.cuts
            else rows.withColumn(name, F.lit(0))
        )

    def deal_in_order(self, rows: DataFrame, min_tasks: int = 1) -> DataFrame:
        """Range-partition rows so that each partition holds adjacent slices.

        Rows are compared only with the partition boundaries. ``min_tasks`` can raise the partition
        count above the session's shuffle partitions, up to one per slice.
        """
        slice_boundaries = self.cuts.points if self.cuts else ()
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_slices = len(slice_boundaries) + 1
        num_tasks = min(num_slices, max(shuffle_partitions, min_tasks))
        task_boundaries = [
            slice_boundaries[task * num_slices // num_tasks - 1]
            for task in range(1, num_tasks)
        ]
        task_groups = replace(
            self,
            cuts=(
                replace(self.cuts, points=task_boundaries) if task_boundaries else None
            ),
        )
        return (
            task_groups.with_slice(rows, _SLICE)
            .repartitionById(num_tasks, F.col(_SLICE))
            .drop(_SLICE)
        )

    def scan(self, rows: DataFrame, /, **scans: Scan) -> DataFrame:
        """Add one column per scan. If any group is split, ``rows`` is evaluated twice."""
        if self.cuts is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {name: scan.finish(F.lit(None), window) for name, scan in scans.items()}
            )

        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"_of{name}")) for name in (*self.keys, _SLICE)
        ]
        # Safe to broadcast: at most two rows per boundary, and the sample caps the boundary count.
        carry_df = F.broadcast(self._carries(rows, scans))
        return (
            self.with_slice(rows, _SLICE)
            .join(carry_df, join_conditions, "left")
            .select(*rows.columns, _SLICE, "_carry")
            .withColumns(
                {
                    name: scan.finish(F.col("_carry")[name], window)
                    for name, scan in scans.items()
                }
            )
            .drop(_SLICE, "_carry")
        )

    def _carries(self, rows: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_columns = [
            scan.carry(F.col(name), summary_window).alias(name)
            for name, scan in scans.items()
        ]
        return (
            self.with_slice(rows.filter(self.cuts.in_cut_group()), _SLICE)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *[scan.summarize(sort_key).alias(name) for name, scan in scans.items()]
            )
            .select(
                *[F.col(name).alias(f"_of{name}") for name in (*self.keys, _SLICE)],
                F.struct(*carry_columns).alias("_carry"),
            )
        )


def scan_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **scans: Scan
) -> DataFrame:
    """Run scans over the groups of ``rows``, which should be cheap to read several times."""
    return OrderedGroups.of(rows, keys, order).scan(rows, **scans)
