"""As-of (point-in-time) join of events to versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.ordered import last_non_null, scan_groups
from tellerlake.operators.rows import union_all
from tellerlake.operators.skew import is_broadcastable
from tellerlake.session import materialize


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    *,
    event_time: Column,
    version_order: Sequence[str],
    columns: Sequence[str],
    name: str = "version",
) -> DataFrame:
    """Add a struct of ``columns`` from the latest version at or before each event's time.

    Events and versions are unioned into one timeline per key and the version is forward-filled.
    Unlike an interval join, this avoids a per-key cross product of events and versions.
    Every event is returned exactly once; the struct is null before the key's first version.

    Args:
        events: May be scanned several times, so it should be cheap to recompute.
        version_order: The version's effective-from column, followed by at least one
            tiebreaker column for versions with the same timestamp.
    """
    valid_from_col, *tiebreak_cols = version_order
    version_rows = versions.select(
        key,
        F.col(valid_from_col).alias("_at"),
        F.lit(False).alias("_is_event"),
        F.struct(*tiebreak_cols).alias("_tiebreak"),
        F.struct(*columns).alias("_version"),
    )
    # The hash is only needed to split many events with the same timestamp across slices.
    event_rows = events.withColumns(
        {
            "_at": event_time,
            "_is_event": F.lit(True),
            "_spread": F.hash(*events.columns),
        }
    )
    timeline = union_all([event_rows, version_rows])
    if not is_broadcastable(timeline):
        timeline = union_all([event_rows, materialize(version_rows)])
    order = ["_at", "_is_event", "_tiebreak", "_spread"]
    return (
        scan_groups(timeline, [key], order, **{name: last_non_null(F.col("_version"))})
        .filter("_is_event")
        .select(*events.columns, name)
    )
