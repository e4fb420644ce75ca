"""Tests for warehouse tables: atomic commits, exactly-once writes, and partition and file pruning."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tellerlake.files import HadoopDirectory
from tellerlake.session import (
    materialize,
    run_concurrently,
    scratch_location,
    scratch_scope,
)
from tellerlake.warehouse import BUCKETS_SETTING
from tellerlake.warehouse.layout import Layout, by_hash, by_month, in_ranges
from tellerlake.warehouse.version import Progress
from tests.support.bank import DAY, at
from tests.support.compare import sorted_rows, sorted_values
from tests.support.frames import create_dataframe
from tests.support.settings import session_settings
from tests.support.stops import stopping_at

COLUMNS = {"id": "bigint", "ts": "timestamp", "note": "string"}
MONTHLY_LAYOUT = Layout("monthly", COLUMNS, ("id",), by_month("ts"), dated_by="ts")
BUCKETED_LAYOUT = Layout("bucketed", COLUMNS, ("id",), by_hash("id"))
ORDERED_LAYOUT = Layout("ordered", COLUMNS, ("ts", "id"), spread=in_ranges)
JANUARY = at(16.5 * DAY - 0.5)
FEBRUARY = at(16.5 * DAY)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_dataframe(
        spark, rows, "id bigint, ts timestamp, note string"
    )


@pytest.fixture
def table(warehouse, notes):
    return warehouse[MONTHLY_LAYOUT].replace(
        notes((1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, None, "c"))
    )


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse[MONTHLY_LAYOUT].exists()
    assert warehouse[MONTHLY_LAYOUT].read().dtypes == list(COLUMNS.items())
    assert warehouse[MONTHLY_LAYOUT].read().isEmpty()


def test_tables_use_zstd_compression(table):
    footers = [
        pq.read_metadata(urlparse(file).path) for file in table.read().inputFiles()
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_read_month_scans_single_utc_month_partition(table):
    january_df = table.read_month("202601")
    assert sorted_values(january_df, "id") == [1]
    assert all("ym=202601" in file for file in january_df.inputFiles())
    assert sorted_values(table.read(), "id") == [1, 2, 3]


def test_read_period_prunes_partitions(table):
    recent_df = table.read_period(int(FEBRUARY.timestamp()))
    assert sorted_values(recent_df, "id") == [2]
    assert all("ym=202602" in file for file in recent_df.inputFiles())
    assert sorted_values(table.read_period(-(10**15)), "id") == [1, 2]


def test_replace_accepts_dataframe_derived_from_same_table(table):
    original_df = table.read()
    table.replace(original_df.withColumn("note", F.upper("note")))
    assert sorted_values(table.read(), "note") == ["A", "B", "C"]
    assert sorted_values(original_df, "note") == ["a", "b", "c"]


def test_interrupted_write_preserves_previous_version(table, notes):
    with stopping_at(MONTHLY_LAYOUT):
        table.replace(notes((9, JANUARY, "lost")))
    assert sorted_values(table.append(notes((4, JANUARY, "d"))).read(), "id") == [
        1,
        2,
        3,
        4,
    ]


def test_upsert_modifies_only_affected_partitions_and_rows(table, notes):
    table.append(notes((4, FEBRUARY, "d")))
    january_files = table.read_month("202601").inputFiles()
    loaded_at_before = dict(sorted_rows(table.read_stamped(), "id", "loaded_at"))

    table.upsert(notes((2, FEBRUARY, "new"), (5, FEBRUARY, "e")), ["id"])
    assert sorted_values(table.read(), "note") == ["a", "c", "d", "e", "new"]
    assert table.read_month("202601").inputFiles() == january_files
    loaded_at_after = sorted_rows(table.read_stamped(), "id", "loaded_at")
    assert [id_ for id_, ts in loaded_at_after if ts != loaded_at_before.get(id_)] == [
        2,
        5,
    ]


def test_large_upsert_rewrites_only_loads_with_matching_keys(table, notes, as_if_large):
    original_files = set(table.read().inputFiles())
    table.append(notes((6, FEBRUARY, "f"), (7, FEBRUARY, "g")))
    table.upsert(
        notes((0, FEBRUARY, "added"), (7, FEBRUARY, "new"), (9, JANUARY, "late")),
        ["id"],
    )
    assert sorted_values(table.read(), "note") == [
        "a",
        "added",
        "b",
        "c",
        "f",
        "late",
        "new",
    ]
    assert original_files < set(table.read().inputFiles())


@pytest.mark.parametrize(
    "changed",
    [[(1, 1)], [(1, 9)], [(1, 1), (7, 0)], [(1, 1), (1, 1)], [(3, 3), (7, 7)]],
    ids=["in place", "moved", "added", "given twice", "stored twice"],
)
def test_upsert_into_ordered_table_updates_and_inserts(warehouse, notes, changed):
    existing_rows = [(id_, at(id_), "old") for id_ in (1, 2, 3, 3)]
    updates = [(id_, at(seconds), None) for id_, seconds in changed]
    table = (
        warehouse[ORDERED_LAYOUT]
        .replace(notes(*existing_rows))
        .upsert(notes(*updates), ["id"])
    )
    unchanged_rows = [row for row in existing_rows if row[0] not in dict(changed)]
    assert sorted_rows(table.read()) == sorted_rows(notes(*unchanged_rows, *updates))


def test_upsert_aggregates_only_changed_keys(table, notes):
    def count_rows(df):
        return df.groupBy("id", "ts").agg(F.count("*").cast("string").alias("note"))

    table.append(notes((4, FEBRUARY, "d")))
    table.upsert(notes((2, FEBRUARY, "x"), (2, FEBRUARY, "y")), ["id"], count_rows)
    assert sorted_rows(table.read(), "id", "note") == [
        (1, "a"),
        (2, "3"),
        (3, "c"),
        (4, "d"),
    ]


def test_table_keeps_bucket_count_when_config_changes(spark, warehouse, notes):
    initial_df = notes(*[(id_, None, "old") for id_ in range(20)])
    warehouse[BUCKETED_LAYOUT].replace(initial_df)
    with session_settings(spark, {BUCKETS_SETTING: "7"}):
        table = warehouse[BUCKETED_LAYOUT].upsert(
            notes((5, None, "new"), (6, None, "new")), ["id"]
        )
    assert sorted_values(table.read(), "note") == ["new"] * 2 + ["old"] * 18


def test_append_skips_replayed_batch_and_rejects_older_batch(table, notes):
    for batch_id in (0, 1, 1):
        table.append(notes((10 + batch_id, JANUARY, "x")), Progress("stream", batch_id))
    assert sorted_values(table.read(), "id") == [1, 2, 3, 10, 11]
    with pytest.raises(ValueError, match="back at 0 after 1"):
        table.append(notes((10, JANUARY, "x")), Progress("stream", 0))


def test_incremental_consumer_reads_each_load_once(warehouse, table, notes):
    consumer = warehouse[BUCKETED_LAYOUT]
    consumer.append(*table.read_new_for(consumer))
    table.append(notes((4, JANUARY, "d")))
    assert sorted_values(table.read_new_for(consumer)[0], "id") == [4]


def test_compaction_preserves_rows_and_superseded_directories(table, notes):
    table.append(notes((4, JANUARY, "d")))
    original_rows = sorted_rows(table.read_stamped())
    assert len(table.compact().version().folders) == 3
    assert sorted_rows(table.read_stamped()) == original_rows
    superseded_dirs = table.superseded_folders()
    assert [Path(directory).name for directory in superseded_dirs] == ["ym=202601"] * 2
    assert all(Path(directory).is_dir() for directory in superseded_dirs)


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    directory.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        directory.create_text("1.json", "second")
    assert directory.read_text("1.json") == "first"


def test_scratch_data_uses_shared_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_location(spark, "a") != scratch_location(spark, "a")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def create_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, [create_scratch_file]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and create_scratch_file().exists()


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
