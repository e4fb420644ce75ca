"""DataFrame helpers for casting, unioning, replicating, updating and aligning rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.schemas import Columns

_COPIES_PER_TASK = 10_000


def conform_to_schema(rows: DataFrame, columns: Columns) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    casts = [
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in columns.items()
    ]
    return rows.selectExpr(*casts)


def named_struct(**values: object) -> Column:
    """Return a struct of named columns or literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in values.items()])


def unpivot_records(rows: DataFrame, records: Iterable[Column]) -> DataFrame:
    """Unpivot each row into one row per struct in ``records``."""
    return rows.select(F.inline(F.array(*records)))


def compute_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Spark inlines a projected expression into every filter on it, but not a generator's output.
    """
    return rows.select("*", F.inline(F.array(named_struct(**columns))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(rows: DataFrame, times: str, number: str) -> DataFrame:
    """Replicate each row by the count in column ``times``, numbering copies from 1 in ``number``.

    Large counts are first split into chunks that are distributed across tasks.
    """
    chunk_starts = F.sequence(
        F.lit(1).cast("bigint"), F.col(times), F.lit(_COPIES_PER_TASK)
    )
    chunk_end = F.least(F.col("_first") + (_COPIES_PER_TASK - 1), F.col(times))
    return (
        rows.filter(F.col(times) > 0)
        .withColumn("_first", F.explode(chunk_starts))
        .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .withColumn(number, F.explode(F.sequence("_first", chunk_end)))
        .drop("_first")
    )


def update_where(
    rows: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Update rows matching ``condition``, preserving column types, and flag them in ``changed``."""
    column_types = dict(rows.dtypes)
    updates = {
        name: F.when(F.col("changed"), F.lit(value).cast(column_types[name])).otherwise(
            F.col(name)
        )
        for name, value in values.items()
    }
    return rows.withColumn("changed", condition.eqNullSafe(True)).withColumns(updates)


def align_by_key(key: str, **dfs: DataFrame) -> DataFrame:
    """Full outer join on a unique key, returning one struct per input (null where unmatched)."""
    struct_dfs = [df.select(key, F.struct("*").alias(name)) for name, df in dfs.items()]
    return reduce(lambda left, right: left.join(right, key, "full"), struct_dfs)
