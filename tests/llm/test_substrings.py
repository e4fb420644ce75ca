"""Tests for substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

from random import Random

import pytest

from tellerlake.llm import substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    replace_random_words,
    sort_rows,
    random_text,
    split_on_whitespace,
    windows,
)


def brute_force(rows, length):
    def sort_key(doc_id):
        return float("inf") if doc_id is None else doc_id

    first_doc_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: sort_key(row[0])):
        for window in windows(split_on_whitespace(text), length):
            first_doc_by_window.setdefault(window, sort_key(doc_id))
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        duplicate_starts = [
            start
            for start, window in enumerate(windows(words, length))
            if first_doc_by_window[window] < sort_key(doc_id)
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), remaining_words


def assert_matches_brute_force(spark, rows, length, first_level=16):
    result_df = substrings.remove_duplicate_substrings(
        documents(spark, rows), length, first_level
    )
    actual = collect_sorted(result_df, "doc_id", "n_words", "n_removed", "text")
    expected = sort_rows(brute_force(rows, length))
    assert (
        sort_rows((*row[:3], split_on_whitespace(row[3])) for row in actual) == expected
    )


def test_handles_duplicate_documents_shared_passages_and_edge_cases(spark, either_size):
    article = random_text(1, 400)
    passage = random_text(2, 50)
    truncated_passage = passage.rsplit(" ", 1)[0]
    rows = [
        *[(n, article) for n in (7, 3, 11)],
        *[(20 + n, replace_random_words(article, n, n)) for n in range(1, 9)],
        (2, replace_random_words(article, 0, 3)),
        (40, f"{random_text(3, 30)} {passage} {random_text(4, 30)}"),
        (41, passage.replace(" ", " \n\t")),
        (42, f"{truncated_passage} other"),
        (43, passage.upper()),
        (44, f"{random_text(5, 60)} {random_text(5, 60)}"),
        (45, "again " * 120),
        (None, article),
        *EDGE_CASE_ROWS,
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize(("length", "first_level"), [(1, 1), (9, 2), (12, 16)])
def test_handles_ties_with_two_word_vocabulary(spark, length, first_level):
    random = Random(length)
    rows = [
        (n, " ".join(random.choices("ab", k=random.randrange(60)))) for n in range(40)
    ]
    assert_matches_brute_force(spark, rows, length, first_level)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, " á\n\nb  c d\te b c d")]
    result = (
        substrings.remove_duplicate_substrings(documents(spark, rows), 3)
        .filter("doc_id = 2")
        .first()
    )
    assert (result.text, result.removed) == (" á\n\ne ", [(1, 4), (5, 8)])


def test_search_stops_early_when_no_candidates_remain(spark, monkeypatch):
    searched_lengths = []
    original_search = substrings._repeated_windows

    def search_spy(passages, length, min_words):
        searched_lengths.append(length)
        return original_search(passages, length, min_words)

    monkeypatch.setattr(substrings, "_repeated_windows", search_spy)
    substrings.remove_duplicate_substrings(
        documents(spark, [(n, random_text(n, 80)) for n in range(5)])
    )
    assert (searched_lengths, substrings.level_window_lengths(50, 16)) == (
        [13],
        [13, 25, 50],
    )
