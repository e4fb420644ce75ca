"""Approximate quantiles and top-k values for a few very large groups, using fixed-size sketches.

A standard aggregation would send the sketches from all input tasks to one task per group. Merging
them in two phases limits each task to a few hundred sketches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGERS_PER_GROUP = 512

# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096

# Tracking this many values keeps each count's error within 0.03% of the group's row count.
_TRACKED_VALUES = 10_000


@dataclass(frozen=True, eq=False)
class TwoPhaseAggregate:
    """A partial aggregate and the final aggregate that merges the partial results."""

    of_part: Column
    merge: Callable[[Column], Column]


def row_count() -> TwoPhaseAggregate:
    """Build an aggregate for the exact row count."""
    return TwoPhaseAggregate(F.count("*"), F.sum)


def maximum(column: str) -> TwoPhaseAggregate:
    """Build an aggregate for the exact maximum."""
    return TwoPhaseAggregate(F.max(column), F.max)


def quantiles(int_column: Column, probabilities: Sequence[float]) -> TwoPhaseAggregate:
    """Build an aggregate for an array of approximate quantiles, each a value from the group."""
    return TwoPhaseAggregate(
        F.kll_sketch_agg_bigint(int_column, _QUANTILE_SKETCH_SIZE),
        lambda sketches: F.kll_sketch_get_quantile_bigint(
            F.kll_merge_agg_bigint(sketches, _QUANTILE_SKETCH_SIZE),
            F.lit(list(probabilities)),
        ),
    )


def most_frequent(column: str, limit: int) -> TwoPhaseAggregate:
    """Build an approximate top-k aggregate of ``item`` and ``count`` structs, including nulls."""
    max_items_tracked = F.lit(_TRACKED_VALUES)

    def merge(sketches: Column) -> Column:
        merged_sketch = F.call_function(
            "approx_top_k_combine", sketches, max_items_tracked
        )
        return F.call_function("approx_top_k_estimate", merged_sketch, F.lit(limit))

    return TwoPhaseAggregate(
        F.call_function("approx_top_k_accumulate", F.col(column), max_items_tracked),
        merge,
    )


def summarize(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: TwoPhaseAggregate
) -> DataFrame:
    """Return one row per group with one column per aggregate."""
    return (
        rows.withColumn("_merger", F.spark_partition_id() % _MERGERS_PER_GROUP)
        .groupBy(*keys, "_merger")
        .agg(*[aggregate.of_part.alias(name) for name, aggregate in aggregates.items()])
        .groupBy(*keys)
        .agg(
            *[
                aggregate.merge(F.col(name)).alias(name)
                for name, aggregate in aggregates.items()
            ]
        )
    )
