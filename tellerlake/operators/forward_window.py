"""Counts over a forward-looking time window that starts at each event.

Events are ordered by epoch second and then by id. An event's window contains the event itself and
the subsequent events with the same key that are at most a given number of seconds later.

The per-row cost of a sliding frame grows with the frame size. Instead, each count is computed as
the rows that have entered the window minus the rows that have left it. Both are running totals,
so the cost is that of a sort, regardless of how many rows a window holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions.times import period_number
from tellerlake.operators.key_filter import with_bloom_filter_match
from tellerlake.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    running_sum,
)
from tellerlake.operators.skew import HotKeys
from tellerlake.session import materialize

PERIOD = "_period"
_WINDOWS_PER_PERIOD = 16
_HOT_GROUP_SLICES = 4


@dataclass(frozen=True, eq=False)
class WindowCount:
    """Specification of a count over a window of ``seconds``, inclusive at both ends.

    Attributes:
        where: Counts only the rows that match this predicate.
        distinct: Counts the distinct non-null values of this column instead of rows.
    """

    seconds: int
    where: Column | None = None
    distinct: str | None = None

    def __post_init__(self) -> None:
        if self.seconds < 0:
            raise ValueError(f"A window cannot last {self.seconds} seconds")

    def includes(self) -> Column:
        """Test whether a row is included in the count. Never null."""
        included = F.lit(True) if self.where is None else self.where.eqNullSafe(True)
        return (
            included & F.col(self.distinct).isNotNull() if self.distinct else included
        )


@dataclass(frozen=True)
class Periods:
    """Time buckets padded with copies of the events in their lookahead and lookback ranges."""

    second: str
    ahead: int
    behind: int = 0

    def assign(self, events: DataFrame) -> DataFrame:
        """Replicate each event to every period whose padded range contains it."""
        period_ids = F.sequence(self._period(-self.ahead), self._period(self.behind))
        return events.withColumn(PERIOD, F.explode(period_ids))

    def is_original(self) -> Column:
        """Test whether a row is in its own period, as opposed to being a copy."""
        return F.col(PERIOD) == self._period(0)

    def crowded(self, events: DataFrame, key: str) -> HotKeys:
        """Find the hot (key, period) groups that, including copies, would cause straggler tasks."""
        return HotKeys.of(
            self.assign(events), [key, PERIOD], min_slices=_HOT_GROUP_SLICES
        )

    def _period(self, offset_seconds: int) -> Column:
        period_seconds = max(self.ahead, self.behind, 1) * _WINDOWS_PER_PERIOD
        return period_number(F.col(self.second) + offset_seconds, period_seconds)


def events_near(
    events: DataFrame, anchors: DataFrame, key: str, time_col: str, reach: int
) -> DataFrame:
    """Keep events within ``reach`` seconds of an anchor with the same key, plus false positives.

    The events are not shuffled. A window of that length containing an anchor keeps all its rows.
    """
    period_seconds = 2 * max(reach, 1)
    event_time = F.col(time_col)
    period_ids = F.sequence(
        period_number(event_time - reach, period_seconds),
        period_number(event_time + reach, period_seconds),
    )
    anchor_periods = anchors.select(key, F.explode(period_ids).alias(PERIOD))
    bucketed = events.withColumn(PERIOD, period_number(event_time, period_seconds))
    candidates = with_bloom_filter_match(
        bucketed, anchor_periods, [key, PERIOD], "_is_near"
    ).filter("_is_near")
    return candidates.select(*events.columns)


def forward_counts(
    events: DataFrame,
    key: str,
    order: tuple[str, str],
    counts: Mapping[str, WindowCount],
    *,
    min_rows: int = 1,
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Add an exact bigint count column to the events for each entry in ``counts``.

    Each key's events are bucketed into periods several windows long, and the start of each period
    is copied to the previous one, so a single shuffle spreads a hot key over many tasks. A period
    that is still too large for one task is split further and counted with a sweep line.

    Args:
        order: The epoch-second column and a unique tiebreaker column.
        min_rows: The minimum number of rows in a window of interest. Events outside all such
            windows may be dropped, which saves most of the work when bursts are rare.
            Counts are null for events whose own longest window has fewer rows.
        sampled_from: A DataFrame with the keys and seconds of ``events`` that is cheaper to scan.
    """
    reach = max(count.seconds for count in counts.values())
    # Detecting bursts at the start of a period requires a lookback into the previous period.
    periods = Periods(order[0], ahead=reach, behind=reach if min_rows > 1 else 0)
    bucketed = periods.assign(events)
    group_keys = [key, PERIOD]
    all_counts = {**counts, "_rows": WindowCount(reach)}

    hot_keys = periods.crowded(events if sampled_from is None else sampled_from, key)
    regular_rows = (
        bucketed.filter(~hot_keys.is_hot()) if hot_keys else bucketed
    ).repartition(*group_keys)
    if min_rows > 1:
        regular_rows = _filter_burst_candidates(
            regular_rows, group_keys, order, reach, min_rows
        )
    with_counts = _count_by_window(regular_rows, group_keys, order, all_counts)
    if hot_keys:
        hot_rows = materialize(bucketed.filter(hot_keys.is_hot()))
        with_counts = with_counts.unionByName(
            _count_by_sweep(hot_rows, group_keys, order, all_counts)
        )

    if min_rows > 1:
        is_burst = F.col("_rows") >= min_rows
        with_counts = with_counts.withColumns(
            {name: F.when(is_burst, F.col(name)) for name in counts}
        )
    return with_counts.filter(periods.is_original()).select(*events.columns, *counts)


def _filter_burst_candidates(
    df: DataFrame,
    group_keys: Sequence[str],
    order: tuple[str, str],
    reach: int,
    min_rows: int,
) -> DataFrame:
    """Drop rows that cannot belong to a window of ``min_rows`` rows.

    For any row in such a window, at least half of the other rows are on one side of it.
    """
    event_time = F.col(order[0])
    row_offset = min_rows // 2
    window = Window.partitionBy(*group_keys).orderBy(*order)
    lag_time = F.lag(event_time, row_offset).over(window)
    lead_time = F.lead(event_time, row_offset).over(window)
    is_candidate = F.least(event_time - lag_time, lead_time - event_time) <= reach
    return (
        df.withColumn("_has_company", is_candidate)
        .filter("_has_company")
        .drop("_has_company")
    )


def _with_count_deltas(
    df: DataFrame,
    group_keys: Sequence[str],
    order: tuple[str, str],
    counts: Mapping[str, WindowCount],
    *,
    cut_large_groups: bool,
) -> DataFrame:
    """Add the deltas that a row applies to each count when it enters and leaves the window.

    For a distinct count, the entry delta is zero if the previous row with the same value is still
    in the window, and the exit delta is zero if the next one is already in it.
    """
    event_time = F.col(order[0])
    with_deltas = df
    for name, count in counts.items():
        enters = leaves = count.includes()
        if count.distinct:
            included = {"_included": count.includes()}
            distinct_keys = [*group_keys, count.distinct, "_included"]
            groups = OrderedGroups(distinct_keys, order)
            if cut_large_groups:
                groups = OrderedGroups.of(
                    df.withColumns(included), distinct_keys, order
                )
            with_deltas = groups.scan(
                with_deltas.withColumns(included),
                _before=previous_row(event_time),
                _after=next_row(event_time),
            )
            enters &= ~(
                event_time - F.col("_before")[order[0]] <= count.seconds
            ).eqNullSafe(True)
            leaves &= ~(
                F.col("_after")[order[0]] - event_time <= count.seconds
            ).eqNullSafe(True)
        with_deltas = with_deltas.withColumns(
            {
                f"_enters_{name}": enters.cast("int"),
                f"_leaves_{name}": leaves.cast("int"),
            }
        )
    return with_deltas.drop("_included", "_before", "_after")


def _count_by_window(
    df: DataFrame,
    group_keys: Sequence[str],
    order: tuple[str, str],
    counts: Mapping[str, WindowCount],
) -> DataFrame:
    """Count within groups that fit in one task, using two cumulative window frames per count."""
    time_window = Window.partitionBy(*group_keys).orderBy(order[0])
    preceding_rows = time_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def count_in_window(name: str, count: WindowCount) -> Column:
        up_to_window_end = time_window.rangeBetween(
            Window.unboundedPreceding, count.seconds
        )
        exit_count = F.coalesce(F.sum(f"_leaves_{name}").over(preceding_rows), F.lit(0))
        return (-exit_count + F.sum(f"_enters_{name}").over(up_to_window_end)).alias(
            name
        )

    with_deltas = _with_count_deltas(
        df, group_keys, order, counts, cut_large_groups=False
    )
    return with_deltas.select(
        *df.columns, *[count_in_window(name, count) for name, count in counts.items()]
    )


def _count_by_sweep(
    df: DataFrame,
    group_keys: Sequence[str],
    order: tuple[str, str],
    counts: Mapping[str, WindowCount],
) -> DataFrame:
    """Count within groups of any size, using a sweep line.

    Each row gets an entry marker at the start of the earliest window that contains it. A running
    total over markers and rows then gives each count, and can be split across tasks at any point.
    """
    time_col, tiebreak_col = order
    with_deltas = materialize(
        _with_count_deltas(df, group_keys, order, counts, cut_large_groups=True)
    )
    window_lengths = sorted({count.seconds for count in counts.values()})
    is_row = F.col("_ahead").isNull()
    points = with_deltas.withColumn(
        "_ahead", F.explode(F.lit([None, *window_lengths]))
    ).withColumns(
        {"_at": F.col(time_col) - F.coalesce("_ahead", F.lit(0)), "_is_row": is_row}
    )

    def get_delta(name: str, count: WindowCount) -> Column:
        entry_delta = F.when(F.col("_ahead") == count.seconds, F.col(f"_enters_{name}"))
        return entry_delta.when(is_row, -F.col(f"_leaves_{name}")).otherwise(0)

    running_totals = OrderedGroups.of(
        points, group_keys, ["_at", "_is_row", tiebreak_col]
    ).scan(
        points,
        **{name: running_sum(get_delta(name, count)) for name, count in counts.items()},
    )
    counts_before_exit = [
        (F.col(name) + F.col(f"_leaves_{name}")).alias(name) for name in counts
    ]
    return running_totals.filter(is_row).select(*df.columns, *counts_before_exit)
