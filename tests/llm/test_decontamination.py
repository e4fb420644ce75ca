"""Tests for benchmark decontamination, checked against a brute-force comparison of all windows."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tellerlake.llm import bloom
from tellerlake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    sort_rows,
    plain,
    random_text,
    windows,
)
from tests.support.frames import create_dataframe


def brute_force(rows, items, overlap):
    benchmark_windows = [
        (item_id, window)
        for item_id, text in items
        if plain(text)
        for window in windows(plain(text), min(len(plain(text)), overlap.window_words))
    ]
    for doc_id, text in rows:
        words = plain(text)
        matched_positions = set()
        matched_ids = set()
        for item_id, window in benchmark_windows:
            shingle_size = min(len(window), overlap.shingle_words)
            item_shingles, doc_shingles = windows(window, shingle_size), windows(
                words, shingle_size
            )
            for start in (
                range(len(words) - len(window) + 1)
                if set(item_shingles) & set(doc_shingles)
                else ()
            ):
                n_matches = sum(
                    a == b
                    for a, b in zip(
                        item_shingles, doc_shingles[start : start + len(item_shingles)]
                    )
                )
                if 100 * n_matches >= overlap.min_percent * len(item_shingles):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def assert_matches_brute_force(spark, rows, items, overlap=OverlapConfig()):
    benchmark_df = create_dataframe(spark, items, "item_id bigint, text string")
    result_df = find_contamination(documents(spark, rows), benchmark_df, overlap)
    assert collect_sorted(result_df, *result_df.columns) == sort_rows(
        brute_force(rows, items, overlap)
    )


def test_matches_brute_force_for_long_short_and_edge_case_items(spark, either_size):
    item = random_text(1, 14).split()
    items = [
        (10, " ".join(item)),
        (9, " ".join(item[:11])),
        (9, " ".join(item[:11])),
        (3, "One!"),
    ]
    items += [
        (4, "two words"),
        (5, None),
        (6, "?!"),
        (None, "no id at all"),
        (7, "again " * 12),
    ]
    rows = [
        (1, " ".join(item)),
        (
            2,
            f"{random_text(2, 20)} {', '.join(item[1:11]).replace('a', 'A')}. {random_text(3, 20)}",
        ),
        (3, " ".join(item[:9])),
        (4, " ".join(item[5:] + item[:5])),
        (5, "Two-words, two swords; no ID at all"),
        (None, " ".join(item[4:])),
        *EDGE_CASE_ROWS,
    ]
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(6, 2), OverlapConfig(8, 1, 75), OverlapConfig(9, 3, 50)]
)
def test_handles_small_vocabulary_with_saturated_bloom_filter(
    spark, monkeypatch, overlap
):
    monkeypatch.setattr(bloom, "MAX_BITS", 64)
    rng = Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(4, 30))) for _ in range(46)]
    assert_matches_brute_force(
        spark, list(enumerate(texts[6:])), list(enumerate(texts[:6])), overlap
    )


def test_drops_only_contaminated_documents(spark):
    docs_df = documents(
        spark, [(1, random_text(1, 40)), (2, random_text(2, 40)), (3, None)]
    )
    benchmark_df = create_dataframe(
        spark, [("q", random_text(1, 12))], "item_id string, text string"
    )
    assert collect_sorted(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        (2,),
        (3,),
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).select(F.xxhash64("id").alias("hash"), "id")
    bloom_filter = bloom.BloomFilter.of(hashes_df.filter("id < 1000"), "hash")
    hit_indices = bloom_filter.admitted(hashes_df.toArrow()["hash"].to_numpy())
    assert np.array_equal(hit_indices[:1000], np.arange(1000))
    assert len(hit_indices) < 1010
