"""The warehouse: the storage root for the declared tables and streaming checkpoints."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tellerlake.session import scratch_location
from tellerlake.warehouse.layout import Layout
from tellerlake.warehouse.table import Table

BUCKETS_SETTING = "spark.tellerlake.buckets"
"""Session config key for the bucket count of new tables. Defaults to one bucket per core."""

MAX_DEFAULT_BUCKETS = 1024


class MissingInputError(LookupError):
    """Raised when a required input table has never been written."""


@dataclass(frozen=True)
class Warehouse:
    """Provides access to tables by layout, as in ``warehouse[tables.FACT]``.

    Attributes:
        location: A directory on any file system shared by all executors.
    """

    spark: SparkSession
    location: str
    _tables: dict[Layout, Table] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> Warehouse:
        """Open the warehouse at ``location``, or a new one in the shared scratch directory."""
        return cls(spark, location or scratch_location(spark, "warehouse"))

    def __getitem__(self, layout: Layout) -> Table:
        default_buckets = min(
            self.spark.sparkContext.defaultParallelism, MAX_DEFAULT_BUCKETS
        )
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(default_buckets)))
        table = Table(self.spark, f"{self.location}/{layout.name}", layout, num_buckets)
        return self._tables.setdefault(layout, table)

    def require(self, *layouts: Layout) -> None:
        """Raise if any of the tables was never written. A table written with no rows is valid."""
        missing = [layout.name for layout in layouts if not self[layout].exists()]
        if missing:
            raise MissingInputError(
                f"Never written in {self.location}: {', '.join(missing)}"
            )

    def checkpoint_location(self, stream_name: str) -> str:
        """Return the checkpoint path for the named stream."""
        return f"{self.location}/checkpoints/{stream_name}"
