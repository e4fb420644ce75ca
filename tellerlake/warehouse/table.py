"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones exist, and fails when the
new rows are computed from the old. Each write therefore goes to a new folder and is then
committed by adding a small version file that lists the active folders::

    <table>/load=00000003-5f2c1a9e/ym=202601/part-....parquet
    <table>/_versions/00000003.json

A job that stops at any point leaves the previous version readable. This module never deletes data;
:meth:`Table.superseded_folders` lists what a retention job can remove. Tables are single-writer.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.files import HadoopDirectory
from tellerlake.functions.predicates import any_of
from tellerlake.functions.times import (
    MAX_EPOCH_SECOND,
    epoch_second_to_date,
    is_in_epoch_range,
)
from tellerlake.operators.lookup import lookup_join
from tellerlake.operators.rows import conform_to_schema, union_all
from tellerlake.schemas import Columns, to_ddl
from tellerlake.session import materialize, one_file_per_task
from tellerlake.warehouse.layout import (
    DAY,
    MONTH,
    Layout,
    WriteDistribution,
    as_given,
    in_ranges,
)
from tellerlake.warehouse.version import (
    Progress,
    Version,
    parse_load_number,
    partition_of,
)

Combine = Callable[[DataFrame], DataFrame]
"""Merges the existing and incoming rows for a set of keys into the rows to store for them."""

Period = tuple[int, int]
"""An inclusive ``(start, end)`` range in epoch seconds."""

_VERSION_FILES = "_versions/*.json"
_FOLDER_IN_PATH = r".*/(load=.*)/"
_MAX_BROADCAST_CHANGES = 1_000_000

# Spark's default codec compresses ids and digit strings poorly. Level 1 is chosen for speed.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def _month(day: date) -> str:
    return f"{day.year:04d}{day.month:02d}"


def _version_file(version_number: int) -> str:
    return f"_versions/{version_number:08d}.json"


def _find_fragmented_partitions(
    folders: Collection[str], max_folders: int = 1
) -> list[str]:
    """Return the folders of partitions that span more than ``max_folders`` folders."""
    counts = Counter(map(partition_of, folders))
    return [folder for folder in folders if counts[partition_of(folder)] > max_folders]


class Table:
    """A versioned table. Each read returns a snapshot that later writes do not affect.

    Every write takes an optional :class:`Progress` and is a no-op if the table has already reached
    it, which makes batch replays idempotent.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout, num_buckets: int
    ) -> None:
        self.spark = spark
        self.location = location
        self.layout = layout
        self._initial = self._seen = Version(0, num_buckets)
        self._folder = HadoopDirectory(spark, location)

    def version(self) -> Version:
        """Return the current version, or version 0 if the table was never written.

        The version files are listed only when the cached version is stale.
        """
        cached, exists = self._seen, self._folder.has
        if not exists(_version_file(cached.number)) or exists(
            _version_file(cached.number + 1)
        ):
            latest = self._folder.find_last(_VERSION_FILES)
            cached = (
                Version.from_json(self._folder.read_text(latest))
                if latest
                else self._initial
            )
            self._seen = cached
        return cached

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self.version().number > 0

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table was never written."""
        return self.read_stamped().drop(self.layout.stamp)

    def read_stamped(self) -> DataFrame:
        """Return all rows with their load timestamps."""
        return self._current(self.version().folders)

    def read_month(self, month: str) -> DataFrame:
        """Read one month partition, such as ``202512``, without listing other partitions' files."""
        return self._current(self.version().folders_of({month})).drop(self.layout.stamp)

    def read_period(
        self, start_second: int, end_second: int = MAX_EPOCH_SECOND
    ) -> DataFrame:
        """Return the rows whose ``dated_by`` timestamp is in an inclusive epoch-second range."""
        return self.read_periods([(start_second, end_second)])

    def read_periods(self, periods: Sequence[Period]) -> DataFrame:
        """Return the rows whose ``dated_by`` timestamp is in any of a small number of periods."""
        date_ranges = [
            (epoch_second_to_date(start), epoch_second_to_date(end))
            for start, end in periods
        ]
        folders = self.version().folders
        if self.layout.folder_columns == [MONTH]:
            folders = [
                folder
                for folder in folders
                if any(
                    _month(start) <= partition_of(folder) <= _month(end)
                    for start, end in date_ranges
                )
            ]
        date_filter = any_of(
            F.col(DAY).between(start.isoformat(), end.isoformat())
            for start, end in date_ranges
        )
        time_filter = any_of(
            is_in_epoch_range(self.layout.dated_by, *period) for period in periods
        )
        rows = self._current(folders, lambda df: df.filter(date_filter & time_filter))
        return rows.select(*self.layout.columns)

    def read_matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the existing rows whose key appears in ``rows`` (a semi join)."""
        version = self.version()
        if not version.folders:
            return self.read()
        folders, key_filter = self._where_to_look(version, rows, keys)
        matching = self._current(
            folders,
            lambda df: self._join_keys(df.filter(key_filter), rows, keys, "semi"),
        )
        return matching.select(*self.layout.columns)

    def read_written_after(self, version_number: int) -> DataFrame:
        """Return the rows written after a version, including those rewritten by :meth:`compact`."""
        folders = (
            folder
            for folder in self.version().folders
            if parse_load_number(folder) > version_number
        )
        return self._scan(folders)

    def read_new_for(self, consumer: Table) -> tuple[DataFrame, Progress]:
        """Return the rows written since ``consumer`` last caught up, and the progress to commit.

        Delivery is at-least-once, so the consumer should upsert.
        """
        progress = Progress(self.layout.name, self.version().number)
        committed = consumer.version().progress_of(progress.name)
        return self.read_written_after(committed.position if committed else 0), progress

    def replace(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        spread: WriteDistribution | None = None,
    ) -> Table:
        """Overwrite the table with ``rows``. ``spread`` overrides the layout's distribution."""
        base_version = self.version()
        return self._write(
            rows, base_version, base_version.folders, progress, spread, adds_rows=True
        )

    def append(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        spread: WriteDistribution | None = None,
    ) -> Table:
        """Append ``rows`` without rewriting existing files."""
        return self._write(rows, self.version(), (), progress, spread, adds_rows=True)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        merge_fn: Combine | None = None,
        progress: Progress | None = None,
    ) -> Table:
        """Update or insert rows by key, rewriting only the folders that contain a matching key.

        A table that is sorted across files stays sorted. This requires a shuffle only if rows are
        inserted or change sort position, or if there are too many changes to broadcast.

        Args:
            keys: Non-null key columns, starting with an id. A key must not change partition.
            merge_fn: Receives the union of the changes and the existing rows for those keys
                only. If omitted, the changes replace the matching rows.
        """
        base_version = self.version()
        if base_version.has_reached(progress):
            return self
        if not base_version.folders:
            return self._write(
                merge_fn(changes) if merge_fn else changes, base_version, (), progress
            )
        changes = materialize(changes)
        if changes.isEmpty():
            return self

        folders = self._folders_to_rewrite(base_version, changes, keys)
        existing = self._scan(folders, self.layout.stamped_columns)
        if not merge_fn and self._can_patch(existing, changes, keys):
            patched = self._patched(folders, changes, keys)
            return self._write(patched, base_version, folders, progress, as_given)
        unchanged = self._join_keys(existing, changes, keys, "anti")
        if merge_fn:
            matched = self._join_keys(existing, changes, keys, "semi")
            changes = merge_fn(matched.select(*changes.columns).union(changes))
        merged = union_all([unchanged, conform_to_schema(changes, self.layout.columns)])
        return self._write(merged, base_version, folders, progress)

    def compact(self, max_folders: int = 1) -> Table:
        """Rewrite partitions that appends have split across more than ``max_folders`` folders."""
        base_version = self.version()
        fragmented = _find_fragmented_partitions(base_version.folders, max_folders)
        return (
            self._write(self._current(fragmented), base_version, fragmented, None)
            if fragmented
            else self
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that neither the current version nor an in-progress write needs."""
        version = self.version()
        active_folders = set(version.folders)
        return [
            f"{self.location}/{folder}"
            for folder in self._find_folders("load=*")
            if folder not in active_folders
            and parse_load_number(folder) <= version.number
        ]

    def superseded_versions(self) -> list[str]:
        """List the version files older than the current one."""
        return [
            f"{self.location}/{file}" for file in self._folder.find(_VERSION_FILES)[:-1]
        ]

    def _where_to_look(
        self, version: Version, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[list[str], Column]:
        """Return the partition-pruned folders for ``rows`` and a range filter on the first key."""
        partitioning = self.layout.partitioning
        first_key = F.col(keys[0])
        partition_expr = (
            partitioning.value(version.buckets) if partitioning else F.lit("")
        )
        partitions, min_key, max_key = rows.agg(
            F.collect_set(partition_expr.cast("string")),
            F.min(first_key),
            F.max(first_key),
        ).first()
        return version.folders_of(set(partitions)), first_key.between(min_key, max_key)

    def _folders_to_rewrite(
        self, version: Version, changes: DataFrame, keys: Sequence[str]
    ) -> list[str]:
        folders, key_filter = self._where_to_look(version, changes, keys)
        if not folders:
            return folders
        existing = self._scan(folders)
        candidates = existing.withColumn("_file", F.col("_metadata.file_path")).filter(
            key_filter
        )
        files = (
            self._join_keys(candidates, changes, keys, "semi")
            .select("_file")
            .distinct()
        )
        return files.agg(
            F.collect_set(F.regexp_extract("_file", _FOLDER_IN_PATH, 1))
        ).first()[0]

    def _can_patch(
        self, existing: DataFrame, changes: DataFrame, keys: Sequence[str]
    ) -> bool:
        """Return whether the changes can be applied to a range-sorted table without a shuffle.

        They must be small enough to broadcast, and each must update exactly one existing row
        without changing its sort key.
        """
        if self.layout.spread is not in_ranges:
            return False
        change_cnt = changes.count()
        if change_cnt > _MAX_BROADCAST_CHANGES:
            return False
        sort_key = F.struct(*self.layout.sort_by)
        new_sort_keys = conform_to_schema(changes, self.layout.columns).select(
            *keys, sort_key.alias("_place")
        )
        counts = existing.join(F.broadcast(new_sort_keys), list(keys)).agg(
            F.count("*"),
            F.count_distinct(*keys),
            F.count_if(sort_key.eqNullSafe(F.col("_place"))),
        )
        return set(counts.first()) == {change_cnt}

    def _patched(
        self, folders: Collection[str], changes: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the folders' rows with the changes applied, one contiguous range per task."""
        columns = self.layout.columns
        load_ts_col = self.layout.stamp
        existing = self._scan(
            folders, self.layout.stamped_columns, one_file_per_task(self.spark)
        )
        updates = conform_to_schema(changes, columns).select(
            *keys, F.struct(*columns).alias("_new")
        )
        new_row = F.col("_new")
        is_unchanged = F.isnull("_new")
        return existing.join(F.broadcast(updates), list(keys), "left").select(
            *[
                F.when(is_unchanged, F.col(name)).otherwise(new_row[name]).alias(name)
                for name in columns
            ],
            F.when(is_unchanged, F.col(load_ts_col)).alias(load_ts_col),
        )

    def _join_keys(
        self, existing: DataFrame, rows: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        distinct_keys = rows.select(*keys).distinct()
        return lookup_join(
            existing, distinct_keys, keys, how, spread_by=self.layout.sort_by[-1]
        )

    def _current(
        self,
        folders: Collection[str],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read whole partitions with load timestamps, applying merge-on-read where needed."""
        merge_policy = self.layout.fold
        columns = self.layout.file_columns
        unmerged = set(_find_fragmented_partitions(folders)) if merge_policy else set()
        rows = filter_fn(
            self._scan(
                (folder for folder in folders if folder not in unmerged), columns
            )
        )
        if unmerged:
            rows = rows.unionByName(
                merge_policy.reduce(filter_fn(self._scan(sorted(unmerged), columns)))
            )
        return rows.select(*self.layout.stamped_columns)

    def _scan(
        self,
        folders: Iterable[str],
        columns: Columns | None = None,
        session: SparkSession | None = None,
    ) -> DataFrame:
        columns = columns or self.layout.columns
        paths = [f"{self.location}/{folder}" for folder in folders]
        if not paths:
            null_exprs = ", ".join(
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            )
            return self.spark.sql(f"SELECT {null_exprs} LIMIT 0")
        return (session or self.spark).read.schema(to_ddl(columns)).parquet(*paths)

    def _find_folders(self, load_pattern: str) -> list[str]:
        path_segments = [
            load_pattern,
            *[f"{column}=*" for column in self.layout.folder_columns],
        ]
        return self._folder.find("/".join(path_segments))

    def _write(
        self,
        rows: DataFrame,
        base_version: Version,
        replaced_folders: Collection[str],
        progress: Progress | None,
        spread: WriteDistribution | None = None,
        adds_rows: bool = False,
    ) -> Table:
        if base_version.has_reached(progress):
            return self
        load_folder = f"load={base_version.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        prepared = self.layout.arrange(
            rows, base_version.buckets, base_version.number + 1, spread
        )
        df_writer = prepared.write.options(**_COMPRESSION).partitionBy(
            self.layout.folder_columns
        )
        df_writer.parquet(f"{self.location}/{load_folder}")
        writer_name = (
            progress.name if progress else "" if adds_rows else base_version.writer
        )
        new_version = base_version.after(
            self._find_folders(load_folder), replaced_folders, progress, writer_name
        )
        self._folder.create_text(
            _version_file(new_version.number), new_version.to_json()
        )
        self._seen = new_version
        return self
