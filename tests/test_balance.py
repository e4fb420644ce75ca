"""Test that skewed keys are spread across tasks and plans avoid unnecessary scans and shuffles."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from tellerlake import catalog
from tellerlake.cdc.envelope import CDC_SOURCES, parse_distinct_events, parse_events
from tellerlake.dimensions import Dimensions
from tellerlake.operators.as_of import as_of_join
from tellerlake.operators.forward_window import (
    PERIOD,
    WindowCount,
    Periods,
    forward_counts,
)
from tellerlake.operators.lookup import lookup_join
from tellerlake.operators.ordered import row_number, scan_groups
from tellerlake.plans.shared_run import fact_with_alerts
from tellerlake.schemas import CDC_MESSAGE, DIMENSIONS, TRANSACTION
from tellerlake.sources.parquet import ParquetSource, read_table
from tests.support.compare import assert_same_rows, run_reference_sql, sorted_values
from tests.support.settings import session_settings

ROW_COUNT = 30_000
MAX_PARTITION_FRACTION = 0.25
"""An even split gives each of the eight tasks 1/8 of the rows; the hot key accounts for half."""


@pytest.fixture
def events(spark, as_if_large):
    """Yield skewed events, half of which share the same key and second."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
        yield spark.range(ROW_COUNT).select("id", key.alias("key"), key.alias("second"))


def get_largest_partition_fraction(df: DataFrame, computed_column: str) -> float:
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(computed_column)
    )
    sizes = sorted_values(partition_stats, "rows")
    assert sum(sizes) == ROW_COUNT
    return max(sizes) / ROW_COUNT


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_node_inputs(node_type: str, plan: str) -> list[str]:
    """Return the input columns of each plan node of the given type, such as ``Exchange``."""
    return re.findall(rf"^\(\d+\) {node_type}\nInput \[\d+\]: (.*)", plan, re.MULTILINE)


def measure_shuffle_ratio(df: DataFrame, column: str) -> float:
    """Execute ``df`` and return the ratio of shuffled rows containing ``column`` to output rows."""

    def count_shuffled_rows(node) -> int:
        child_total = sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node.nodeName() != "Exchange" or column not in list(
            node.schema().fieldNames()
        ):
            return child_total
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        row_count = len(replanned_df.collect())
    return (
        count_shuffled_rows(replanned_df._jdf.queryExecution().executedPlan())
        / row_count
    )


def test_plain_window_produces_skewed_partitions(events):
    numbered = events.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert get_largest_partition_fraction(numbered, "n") > 0.5


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_groups_balances_partitions(events, keys):
    numbered = scan_groups(events, keys, ["second", "id"], n=row_number())
    assert get_largest_partition_fraction(numbered, "n") < MAX_PARTITION_FRACTION


def test_lookup_join_balances_partitions(spark, events):
    lookup_df = spark.range(ROW_COUNT).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert (
        get_largest_partition_fraction(
            lookup_join(events, lookup_df, "key", spread_by="id"), "value"
        )
        < MAX_PARTITION_FRACTION
    )


def test_forward_counts_balances_partitions_with_identical_timestamps(events):
    counts = forward_counts(events, "key", ("second", "id"), {"n": WindowCount(600)})
    assert get_largest_partition_fraction(counts, "n") < MAX_PARTITION_FRACTION


def test_skew_at_period_start_also_marks_previous_period_hot(events):
    periods = Periods("second", ahead=600)
    hot_rows = periods.assign(events).filter(periods.crowded(events, "key").is_hot())
    assert set(sorted_values(hot_rows, PERIOD)) == {-1, 0}


def test_amount_probe_shuffles_only_withdrawals_near_small_withdrawals(
    spark, data, as_if_large, monkeypatch
):
    row_counts, source = [], str(data / "sf0.001")

    def spy_forward_counts(withdrawals, *args, **kwargs):
        row_counts.append(withdrawals.count())
        return forward_counts(withdrawals, *args, **kwargs)

    monkeypatch.setattr("tellerlake.fraud.rules.forward_counts", spy_forward_counts)
    alerts = catalog.queries()["fraud_amount_probe"](spark, source)
    assert_same_rows(alerts, run_reference_sql(source, "fraud_amount_probe"))
    assert (
        0
        < sum(row_counts)
        < ParquetSource(spark, source).extract(TRANSACTION).count() / 4
    )


def test_as_of_join_balances_partitions_when_both_sides_are_skewed(events):
    joined = as_of_join(
        events,
        events,
        "key",
        event_time=F.col("second"),
        version_order=["second", "id"],
        columns=["id"],
    )
    assert get_largest_partition_fraction(joined, "version") < MAX_PARTITION_FRACTION


def test_lookup_join_broadcasts_only_tables_within_threshold(spark, capsys):
    df, small_df, large_df = map(spark.range, (100, 1000, 10**9))
    assert "Broadcast" in get_query_plan(
        lookup_join(df, small_df, "id", spread_by="id"), capsys
    )
    assert "Broadcast" not in get_query_plan(
        lookup_join(df, large_df, "id", spread_by="id"), capsys
    )


def test_watermark_filter_is_pushed_down(spark, data, capsys):
    extract = ParquetSource(spark, str(data / "sf0.001")).extract(TRANSACTION, above=7)
    assert "GreaterThan(txn_id,7)" in get_query_plan(extract, capsys)


@pytest.mark.parametrize(
    "name", ["forward_window_velocity", "forward_window_probe", "fraud_falling_amounts"]
)
def test_window_queries_shuffle_once_and_prune_columns(spark, data, capsys, name):
    plan = get_query_plan(catalog.queries()[name](spark, str(data / "sf0.001")), capsys)
    assert plan.count("Arguments: hashpartitioning") == 1
    assert "currency_code" not in plan
    assert "Python" not in plan


@pytest.fixture
def plans_of(spark, data, capsys, monkeypatch):
    """Return a query runner that disables broadcasts and captures the write and result plans."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans[path] = get_query_plan(writer._df, capsys)
        original_write(writer, path)

    def capture_plans(query_name: str) -> dict[str, str]:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plans["result"] = get_query_plan(
                catalog.queries()[query_name](spark, str(data / "sf0.001")), capsys
            )
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return capture_plans


@pytest.mark.parametrize("name", ["transaction_quarantine", "fraud_alert_cases"])
def test_transactions_are_not_shuffled_by_txn_id(plans_of, name):
    assert not any(
        "hashpartitioning(txn_id" in plan for plan in plans_of(name).values()
    )


def test_star_join_is_not_recomputed_for_range_partitioning(plans_of):
    (plan,) = [
        plan
        for path, plan in plans_of("batch_warehouse_load").items()
        if "_fact_" in path
    ]
    assert "SortMergeJoin" in plan and "rangepartitioning" not in plan


def test_shared_fact_avoids_full_outer_join_and_shuffling_derived_columns(plans_of):
    (plan,) = [
        plan
        for path, plan in plans_of("shared_warehouse_run").items()
        if "_fact_" in path
    ]
    assert "FullOuter" not in plan
    assert not any("ym#" in columns for columns in get_node_inputs("Exchange", plan))


def test_terminal_city_is_not_shuffled_when_terminals_are_broadcast(
    spark, data, capsys
):
    source = ParquetSource(spark, str(data / "sf0.001"))
    dimensions = Dimensions(*map(source.extract, DIMENSIONS))
    fact = dimensions.describe(
        source.extract(TRANSACTION), lambda df: df.repartition(2)
    )
    (shuffled_columns,) = get_node_inputs("Exchange", get_query_plan(fact, capsys))
    assert "card_number" in shuffled_columns and "terminal_city" not in shuffled_columns


def test_fact_rows_without_alerts_are_not_shuffled(spark, data, warehouse):
    source = str(data / "sf0.001")
    expected = catalog.queries()["shared_warehouse_run"](
        spark, source, warehouse.location
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact = fact_with_alerts(warehouse)
        assert_same_rows(fact, expected)
        assert 0 < measure_shuffle_ratio(fact, "account_number") < 0.1


def test_orphan_repair_does_not_shuffle_fact_table(plans_of):
    plans = plans_of("fact_orphan_repair")
    build_plan, repair_plan = [
        plan for path, plan in plans.items() if "/ods_fact_" in path
    ]
    assert get_node_inputs("Exchange", build_plan) and not get_node_inputs(
        "Exchange", repair_plan
    )


def test_latest_transactions_applies_group_limit_before_shuffle(spark, data, capsys):
    latest_transactions = catalog.queries()["card_latest_transactions"](
        spark, str(data / "sf0.001")
    )
    assert "row_number(), 5, Partial" in get_query_plan(latest_transactions, capsys)


def test_cdc_messages_are_parsed_once(spark, data, capsys):
    plan = get_query_plan(
        catalog.queries()["approx_cdc_delay"](spark, str(data / "sf0.001")), capsys
    )
    assert plan.count('{"items":[') == 1


@pytest.mark.parametrize("kind", CDC_SOURCES, ids=lambda kind: kind.name)
def test_deduplication_shuffles_only_duplicate_messages(spark, data, monkeypatch, kind):
    monkeypatch.setattr("tellerlake.operators.skew._BYTES_OF_A_SMALL_SPLIT", 0)
    messages = read_table(spark, str(data / "sf0.001"), CDC_MESSAGE)
    distinct_events = parse_distinct_events(messages, kind)
    all_events = parse_events(messages, kind)
    assert_same_rows(distinct_events, all_events.distinct())
    assert distinct_events.count() < all_events.count()
    assert 0 < measure_shuffle_ratio(distinct_events, "payload_after") < 0.1
