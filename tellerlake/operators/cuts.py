"""Range partitioning of large ordered groups into slices of consecutive rows."""

from __future__ import annotations

from collections.abc import Sequence, Set
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tellerlake.operators.rows import compute_once
from tellerlake.operators.skew import SAMPLES_PER_SLICE, slice_sample

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SliceBoundaries:
    """The start positions of slices, at most one per slice in the sample.

    A position is a struct of a row's key and order columns.

    Attributes:
        points: The boundary positions as JSON, in ascending order.
        cut_groups: The key hashes of the groups that have at least one boundary.
    """

    keys: Sequence[str]
    position_type: StructType
    points: Sequence[str]
    cut_groups: Set[int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SliceBoundaries | None:
        """Place a boundary after each full slice of sampled rows that belong to a single group."""

        def is_boundary(position: Column, index: Column) -> Column:
            slice_start = F.get("positions", index - SAMPLES_PER_SLICE)
            ends_slice = (index > 0) & (index % SAMPLES_PER_SLICE == 0)
            return ends_slice & (
                _group_hash(slice_start, keys) == _group_hash(position, keys)
            )

        sample = slice_sample(df.select(*keys, *order))
        point = F.col("point")
        boundaries = (
            sample.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("positions"))
            .select(F.explode(F.filter("positions", is_boundary)).alias("point"))
            .select(F.to_json(point, _JSON_OPTIONS), _group_hash(point, keys))
            .collect()
        )
        if not boundaries:
            return None
        points, group_hashes = zip(*boundaries)
        return cls(keys, sample.schema, points, set(group_hashes))

    def in_cut_group(self) -> Column:
        """Test whether a row's group is split into slices."""
        return _group_hash(self._position(), self.keys).isin(self.cut_groups)

    def with_slice(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the slice index (the number of boundaries at or before the row), or null if unsplit.

        A binary search computes one bit of the index per projection, which keeps it in codegen.
        The result goes behind an optimizer barrier so the steps are not inlined into each other.
        """
        bits, position = F.col("_bits"), self._position()
        df = df.withColumn("_bits", F.when(self.in_cut_group(), 0))
        for bit in reversed(range(len(self.points).bit_length())):
            midpoints = self._as_array(self.points[2**bit - 1 :: 2 ** (bit + 1)])
            in_upper_half = (F.get(midpoints, bits) <= position).eqNullSafe(True)
            df = df.withColumn("_bits", bits * 2 + in_upper_half.cast("int"))
        return compute_once(df, **{output_col: bits}).drop("_bits")

    def _position(self) -> Column:
        return F.struct(*self.position_type.names)

    def _as_array(self, points: Sequence[str]) -> Column:
        json_array = F.lit(f"[{','.join(points)}]")
        return F.from_json(json_array, ArrayType(self.position_type), _JSON_OPTIONS)


def _group_hash(position: Column, keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *[position[key] for key in keys])
