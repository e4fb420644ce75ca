"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations, cycle

import pyarrow as pa
import pytest

from tellerlake.llm import near_duplicates
from tellerlake.llm.minhash import SimilarityConfig, CandidateBlock
from tellerlake.llm.near_duplicates import (
    BLOCK_BYTES,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    replace_random_words,
    sort_rows,
    ascii_lower,
    random_text,
    split_on_whitespace,
    windows,
)

STRICT = SimilarityConfig(shingle_words=3, min_percent=85)
IDS = range(300)


def brute_force(rows, similarity):
    def get_shingles(words):
        return (
            set(windows(words, min(len(words), similarity.shingle_words)))
            if words
            else set()
        )

    shingle_sets = [
        (doc_id, get_shingles(split_on_whitespace(ascii_lower(text))))
        for doc_id, text in rows
    ]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None], 2
    ):
        if left and 100 * len(left & right) >= similarity.min_percent * len(
            left | right
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sort_rows(
        (n, len(shingles), components[n], components[n] == n)
        for n, shingles in shingle_sets
    )


def collect_groups(spark, rows, similarity, block_bytes=BLOCK_BYTES):
    groups_df = near_duplicate_groups(documents(spark, rows), similarity, block_bytes)
    return collect_sorted(groups_df, "doc_id", "n_shingles", "component_id", "kept")


@pytest.mark.parametrize("similarity", [STRICT, SimilarityConfig()])
def test_matches_brute_force_for_duplicates_chains_thresholds_and_edge_cases(
    spark, similarity
):
    long_doc = random_text(1, 400).split()
    short_doc = random_text(2, 102).split()
    rows = [
        *[(100 - n, " ".join(long_doc[5 * n : 5 * n + 100])) for n in range(40)],
        *[(200 + n, random_text(3, 80)) for n in range(30)],
        (230, random_text(3, 80).replace("a", "A").replace(" ", "\n")),
        # With three-word shingles, Jaccard similarity to 301 is exactly 0.85 (302) and 0.84 (303).
        *[
            (301, " ".join(short_doc)),
            (302, " ".join(short_doc[:87])),
            (303, " ".join(short_doc[-86:])),
        ],
        *[
            (401, "a b"),
            (402, "A  B"),
            (403, "b a"),
            (404, "a"),
            (405, "a b b"),
            (406, ""),
        ],
        (None, random_text(3, 80)),
        *EDGE_CASE_ROWS,
    ]
    assert collect_groups(spark, rows, similarity) == brute_force(rows, similarity)


def test_small_block_size_preserves_connected_components(spark, as_if_large):
    base = random_text(4, 150)
    variants = [replace_random_words(base, n, 1 + n % 5) for n in range(70)]
    rows = list(enumerate(variants + [f"{text} more" for text in variants[4::5]]))
    expected = brute_force(rows, STRICT)
    assert 5 < sum(kept for *_, kept in expected) < 60
    assert collect_groups(spark, rows, STRICT, block_bytes=12_000) == expected


@pytest.mark.parametrize("own_words", [[12], [0, *[12] * 150], range(25)])
def test_shared_template_does_not_cause_all_pairs_comparison(
    spark, monkeypatch, own_words
):
    rows = [
        (n, f"{random_text(-1, 100)} {random_text(n + 2, size)}")
        for n, size in zip(IDS, cycle(own_words))
    ]
    tile_row_counts = []
    link_tiles = near_duplicates._link_tiles

    def spy_link_tiles(tiles_df, similarity):
        tile_row_counts.append(tiles_df.count())
        return link_tiles(tiles_df, similarity)

    monkeypatch.setattr(near_duplicates, "_link_tiles", spy_link_tiles)
    assert collect_groups(spark, rows, STRICT, block_bytes=40_000) == brute_force(
        rows, STRICT
    )
    assert tile_row_counts[1] < 4 * tile_row_counts[0]


def test_links_near_duplicates_larger_than_block_in_first_pass(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_remaining_tiles")
    rows = [(n, replace_random_words(random_text(7, 400), n, 1)) for n in range(60)]
    assert {row[2] for row in collect_groups(spark, rows, STRICT, block_bytes=100)} == {
        0
    }


def test_candidate_block_returns_spanning_tree_instead_of_all_pairs():
    ids = list(range(300))
    columns = {
        "id_key": ids,
        "component": ids,
        "block": [0] * 300,
        "lists": [[1]] * 300,
    }
    table = pa.table(
        {
            **columns,
            "text": [replace_random_words(random_text(5, 200), n, 1) for n in ids],
        }
    )
    assert (
        len(list(CandidateBlock(table, STRICT, STRICT.min_matches()).spanning_links()))
        == 299
    )


def test_minhash_collision_rate_matches_jaccard_similarity():
    texts = [random_text(seed, 102).split() for seed in range(400)]
    full_signatures, prefix_signatures = (
        STRICT.signatures(
            STRICT.shingle_sets(pa.array(" ".join(words[:size]) for words in texts))
        )
        for size in (102, 87)
    )
    matches = (full_signatures == prefix_signatures).sum(axis=1)
    assert matches.mean() == pytest.approx(0.85 * 128, abs=0.7)
    assert matches.std() == pytest.approx((128 * 0.85 * 0.15) ** 0.5, abs=0.5)
    assert matches.min() >= STRICT.min_matches()


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = documents(
        spark,
        [
            (2, random_text(6, 90)),
            (2, random_text(6, 90)),
            (3, random_text(6, 91)),
            (4, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "row") == [
        (2, "extra"),
        (4, "extra"),
    ]


def test_rejects_threshold_too_low_for_signature_length():
    with pytest.raises(ValueError, match="more coordinates"):
        SimilarityConfig(min_percent=10, coordinates=16)
