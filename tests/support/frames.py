"""Helper for creating small DataFrames from Python rows."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
