"""Read from a directory with one ``<table>.parquet`` file or subdirectory per table.

Tables are always read with their declared schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.schemas import Entity, SourceTable, to_ddl

FILES_PER_BATCH = 1000

# By default, Spark ignores late-arriving files over a week older than the newest file it has seen.
_ANY_AGE = "36500d"


def read_table(spark: SparkSession, location: str, table: SourceTable) -> DataFrame:
    """Read a table in full."""
    return spark.read.schema(to_ddl(table.columns)).parquet(
        f"{location}/{table.name}.parquet"
    )


def read_tables(
    spark: SparkSession, location: str, *tables: SourceTable
) -> list[DataFrame]:
    """Read multiple tables in full."""
    return [read_table(spark, location, table) for table in tables]


def stream_table(
    spark: SparkSession,
    location: str,
    table: SourceTable,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    # The braces make the path a glob; the file stream source rejects a plain path to a single file.
    glob_path = f"{location}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(table.columns))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_ANY_AGE
    ).parquet(glob_path)


@dataclass(frozen=True)
class ParquetSource:
    """Batch load source that reads a Parquet directory instead of the live database."""

    spark: SparkSession
    location: str

    def extract(self, entity: Entity, above: int | None = None) -> DataFrame:
        """Read a table in full, or only the ids greater than ``above``."""
        df = read_table(self.spark, self.location, entity)
        return df if above is None else df.filter(F.col(entity.key) > above)
