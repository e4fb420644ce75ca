"""Test the generic operators against brute-force implementations on skewed data."""

from __future__ import annotations

from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tellerlake.operators import key_filter, ordered
from tellerlake.operators.as_of import as_of_join
from tellerlake.operators.components import connected_components
from tellerlake.operators.forward_window import WindowCount, events_near, forward_counts
from tellerlake.operators.gates import (
    filter_above_watermark,
    is_above_watermark,
    with_watermarks,
)
from tellerlake.operators.lookup import (
    lookup_join,
    resolve_foreign_key,
    sparse_lookup_join,
)
from tellerlake.operators.ranking import earliest, latest_per_key, sample_by_key
from tellerlake.operators.rows import repeat_rows
from tellerlake.operators.skew import HotKeys
from tests.support.compare import assert_same_rows, sorted_rows, sorted_values
from tests.support.frames import create_dataframe
from tests.support.settings import session_settings

EVENT_SCHEMA = "key bigint, second bigint, id bigint, place bigint"
ORDER_COLUMNS = ("second", "id")


def generate_random_events(seed: int) -> list[tuple]:
    """Return sorted events. Key 1 is a hot key with a narrow time range; other keys are sparse."""
    rng = Random(seed)
    hot_key_events = [(1, rng.randint(-12, 12)) for _ in range(300)]
    sparse_events = [
        (rng.randint(2, 30), rng.randint(-4, 4) * 40 + rng.randint(-6, 6))
        for _ in range(500)
    ]
    ids = rng.sample(range(10_000), 800)
    places = [None, 1, 2, 3, 4, 5, 6]
    return sorted(
        (*event, id_, rng.choice(places))
        for event, id_ in zip(hot_key_events + sparse_events, ids)
    )


def get_events_in_window(
    events: list[tuple], start_index: int, seconds: int
) -> list[tuple]:
    key, second, *_ = events[start_index]
    return [
        event
        for event in events[start_index:]
        if event[0] == key and event[1] <= second + seconds
    ]


def test_forward_counts_match_brute_force(spark, either_size):
    events = generate_random_events(seed=1)
    count_specs = {
        "rows": WindowCount(5),
        "same_second": WindowCount(0),
        "low_places": WindowCount(5, where=F.col("place") < 3),
        "places": WindowCount(3, distinct="place"),
    }
    expected = [
        (
            event[2],
            len(get_events_in_window(events, index, 5)),
            len(get_events_in_window(events, index, 0)),
            sum(
                place in (1, 2) for *_, place in get_events_in_window(events, index, 5)
            ),
            len(
                {place for *_, place in get_events_in_window(events, index, 3)} - {None}
            ),
        )
        for index, event in enumerate(events)
    ]
    counts_df = forward_counts(
        create_dataframe(spark, events, EVENT_SCHEMA), "key", ORDER_COLUMNS, count_specs
    )
    assert sorted_rows(counts_df, "id", *count_specs) == sorted(expected)


def test_forward_counts_keep_all_rows_in_windows_meeting_min_rows(spark, either_size):
    events = generate_random_events(seed=2)
    windows = {
        event[2]: get_events_in_window(events, index, 5)
        for index, event in enumerate(events)
    }
    bursts = {id_: window for id_, window in windows.items() if len(window) >= 3}

    counts_df = forward_counts(
        create_dataframe(spark, events, EVENT_SCHEMA),
        "key",
        ORDER_COLUMNS,
        {"n": WindowCount(5)},
        min_rows=3,
    )
    counts = dict(sorted_rows(counts_df, "id", "n"))
    assert {id_: n for id_, n in counts.items() if n} == {
        k: len(v) for k, v in bursts.items()
    }
    assert {event[2] for window in bursts.values() for event in window} <= set(counts)


def test_window_count_rejects_negative_duration():
    with pytest.raises(ValueError, match="-1 seconds"):
        WindowCount(-1)


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_groups_matches_brute_force(spark, either_size, keys):
    events = [
        (None if key == 1 else key, *rest)
        for key, *rest in generate_random_events(seed=3)
    ]
    if not keys:
        events.sort(key=lambda event: event[1:3])
    expected = []
    for _, group_events in groupby(events, lambda event: event[0] if keys else 0):
        _, seconds, ids, places = zip(*group_events)
        for index, id_ in enumerate(ids):
            adjacent_ids = (None, *ids, None)[index : index + 3 : 2]
            last_non_nulls = [
                [None, *filter(None, places[:end])][-1] for end in (index + 1, index)
            ]
            expected.append(
                (
                    id_,
                    index + 1,
                    sum(seconds[: index + 1]),
                    *adjacent_ids,
                    *last_non_nulls,
                )
            )

    scanned_df = ordered.scan_groups(
        create_dataframe(spark, events, EVENT_SCHEMA),
        keys,
        ORDER_COLUMNS,
        number=ordered.row_number(),
        total=ordered.running_sum(F.col("second")),
        before=ordered.previous_row(F.col("id").alias("before_id")),
        after=ordered.next_row(F.col("id").alias("after_id")),
        known=ordered.last_non_null(F.col("place")),
        known_before=ordered.last_non_null(F.col("place"), before_row=True),
    ).select("id", "number", "total", "before.*", "after.*", "known", "known_before")
    assert sorted_rows(scanned_df) == sorted(expected)


def test_row_numbers_are_contiguous_across_thousands_of_slices(spark, as_if_large):
    df = spark.range(70_000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        groups = ordered.OrderedGroups.of(df, [], ["id"])
    assert len(groups.cuts.points) > 2000
    assert (
        groups.scan(df, number=ordered.row_number())
        .filter("number <> id + 1")
        .isEmpty()
    )


def test_as_of_join_matches_brute_force(spark, either_size):
    events = generate_random_events(seed=4)
    versions = generate_random_events(seed=5)[::4]

    def get_version_id_as_of(key: int, second: int) -> int | None:
        return [
            None,
            *[row[2] for row in versions if row[0] == key and row[1] <= second],
        ][-1]

    joined_df = as_of_join(
        create_dataframe(spark, events, EVENT_SCHEMA),
        create_dataframe(spark, versions, EVENT_SCHEMA),
        "key",
        event_time=F.col("second"),
        version_order=ORDER_COLUMNS,
        columns=["id"],
    )
    expected = sorted(
        (id_, get_version_id_as_of(key, second)) for key, second, id_, _ in events
    )
    assert (
        sorted_rows(joined_df.select("id", F.col("version.id").alias("version_id")))
        == expected
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    events_df = create_dataframe(spark, generate_random_events(seed=6), EVENT_SCHEMA)
    lookup_df = create_dataframe(
        spark, [(1, "one"), (2, None), (9, "unused")], "place bigint, name string"
    )
    assert HotKeys.of(events_df, ["place"])
    joined_df = lookup_join(events_df, lookup_df, "place", how, spread_by="id")
    assert_same_rows(joined_df, events_df.join(lookup_df, "place", how))


def test_resolve_foreign_key_nulls_unmatched_keys(spark):
    df = create_dataframe(
        spark, [(1, 10), (2, 20), (3, None)], "id bigint, place bigint"
    )
    lookup_df = create_dataframe(spark, [(10,)], "place bigint")
    resolved_df = resolve_foreign_key(df, lookup_df, "place", spread_by="id")
    assert sorted_rows(resolved_df, "id", "place") == [(1, 10), (2, None), (3, None)]


def test_connected_components_handles_long_chains_and_large_stars(spark, either_size):
    chain = Random(7).sample(range(100, 700), 600)
    star, isolated = range(-20, 20), [50, 51]
    edges = [
        (node, f"link {n}") for n, pair in enumerate(pairwise(chain)) for node in pair
    ]
    edges += [(node, "shared") for node in star] * 2 + [(50, "own")]
    nodes_df = create_dataframe(
        spark, [(node,) for node in (*chain, *star, *isolated)], "id bigint"
    )

    components_df = connected_components(
        nodes_df, create_dataframe(spark, edges, "id bigint, via string"), "id", ["via"]
    )
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, star, [50], [51])
        for node in nodes
    ]
    assert sorted_rows(components_df) == sorted(expected)


def test_watermark_filter_matches_sequential_replay(spark, either_size):
    events = generate_random_events(seed=8)
    expected_ids = []
    for _, key_events in groupby(events, lambda event: event[0]):
        loaded_ids = [-1]
        for _, run_events in groupby(key_events, lambda event: event[1]):
            loaded_ids += [id_ for _, _, id_, _ in run_events if id_ > max(loaded_ids)]
        expected_ids += loaded_ids[1:]

    watermarked_df = with_watermarks(
        create_dataframe(spark, events, EVENT_SCHEMA),
        "second",
        "id",
        ["key"],
        spread_by="id",
    )
    assert sorted_values(
        watermarked_df.filter(is_above_watermark("id")), "id"
    ) == sorted(expected_ids)


def test_watermark_filter_keeps_all_rows_when_target_is_empty(spark):
    df = create_dataframe(spark, [(-1,), (5,), (6,)], "id bigint")
    assert sorted_values(filter_above_watermark(df, df.limit(0), "id"), "id") == [
        -1,
        5,
        6,
    ]
    assert sorted_values(
        filter_above_watermark(df, df.filter("id <= 5"), "id"), "id"
    ) == [6]


def test_earliest_and_latest_do_not_mix_values_across_rows(spark):
    df = create_dataframe(
        spark, [(1, 5, 2, None), (1, 5, 1, 7), (1, 4, 9, None)], EVENT_SCHEMA
    )
    assert sorted_rows(latest_per_key(df, ["key"], ORDER_COLUMNS)) == [(1, 5, 2, None)]
    assert sorted_rows(earliest(df, ["key"], ORDER_COLUMNS)) == [(1, 4, 9, None)]


def test_sample_depends_only_on_seed_and_keys(spark):
    ids_df = spark.range(10_000)
    sample = sorted_rows(sample_by_key(ids_df, "id", 400, seed=1))
    assert [rank for rank, _ in sample] == list(range(1, 401))
    assert sample == sorted_rows(
        sample_by_key(ids_df.repartition(3), "id", 400, seed=1)
    )
    assert sample != sorted_rows(sample_by_key(ids_df, "id", 400, seed=2))
    assert all(
        70 < count < 130 for count in Counter(id_ // 2500 for _, id_ in sample).values()
    )
    assert sorted_values(sample_by_key(ids_df.limit(3), "id", 10, seed=1), "id") == [
        0,
        1,
        2,
    ]


def test_rows_are_repeated_across_chunks(spark):
    df = create_dataframe(
        spark, [("none", 0), ("one", 1), ("many", 20_001)], "name string, times bigint"
    )
    expected = [("many", copy) for copy in range(1, 20_002)] + [("one", 1)]
    assert sorted_rows(repeat_rows(df, "times", "copy"), "name", "copy") == expected


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_sparse_lookup_matches_plain_join(spark, as_if_large, monkeypatch, how):
    keys = [None, 3, 3, *range(-50, 150)]
    df = create_dataframe(spark, enumerate(keys), "id bigint, key bigint")
    lookup_df = create_dataframe(
        spark, enumerate([None, 3, *range(-90, 90, 3)]), "value bigint, key int"
    )
    expected = df.join(lookup_df, "key", how).toArrow()
    assert_same_rows(
        sparse_lookup_join(df, lookup_df, "key", how, spread_by="id"), expected
    )
    # Shrink the key filter to a single word so that most keys are false positives.
    monkeypatch.setattr(key_filter, "_WORDS", 1)
    assert_same_rows(
        sparse_lookup_join(df, lookup_df, "key", how, spread_by="id"), expected
    )


@pytest.mark.parametrize("reach", [0, 5])
def test_events_near_keeps_nearby_events_and_drops_distant_ones(spark, reach):
    events = generate_random_events(seed=6)
    anchors = events[::9]

    def get_ids_within(seconds: int) -> set[int]:
        return {
            id_
            for key, second, id_, _ in events
            if any(
                anchor[0] == key and abs(anchor[1] - second) <= seconds
                for anchor in anchors
            )
        }

    events_df = create_dataframe(spark, events, EVENT_SCHEMA)
    anchors_df = create_dataframe(spark, anchors, EVENT_SCHEMA)
    nearby_ids = sorted_values(
        events_near(events_df, anchors_df, "key", "second", reach), "id"
    )
    assert get_ids_within(reach) <= set(nearby_ids) <= get_ids_within(3 * reach + 1)
    assert len(nearby_ids) == len(set(nearby_ids))


def test_range_partitioning_supports_more_tasks_than_shuffle_partitions(
    spark, as_if_large
):
    df = spark.range(20_000)
    partitioned_df = ordered.OrderedGroups.of(df, [], ["id"]).deal_in_order(
        df, min_tasks=20
    )
    partition_ids = [
        task
        for _, task in sorted_rows(
            partitioned_df.withColumn("task", F.spark_partition_id())
        )
    ]
    assert partition_ids == sorted(partition_ids)
    assert (len(partition_ids), set(partition_ids)) == (20_000, set(range(20)))
