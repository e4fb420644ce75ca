"""Data sources: Parquet snapshots, the live source database and the message broker."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from tellerlake.schemas import Entity


class Source(Protocol):
    """Interface for reading source database tables."""

    def extract(self, entity: Entity, above: int | None = None) -> DataFrame:
        """Read a table with its declared schema, in full or only the ids greater than ``above``."""
