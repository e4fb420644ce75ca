"""Tests for removing boilerplate lines that appear on many sites."""

from __future__ import annotations

from tellerlake.llm.boilerplate import remove_boilerplate
from tests.llm.corpora import EDGE_CASE_ROWS, collect_sorted, documents, sort_rows

SOURCE_COLUMN_DDL = ", source string"
ROWS = [
    (1, "first\nAccept cookies\n\nown line", "a"),
    (2, " Accept cookies\r\n\nown line\nAccept cookies", "b"),
    (3, "Accept cookies", "c"),
    (4, "accept cookies\nAccept cookies\nown line\n", None),
    *[(5, "own line", "a")] * 4,
]


def test_counts_distinct_sites_not_occurrences(spark, either_size):
    cleaned_df = remove_boilerplate(
        documents(spark, ROWS, SOURCE_COLUMN_DDL), min_sites=3
    )
    assert collect_sorted(
        cleaned_df, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == [
        (1, "first\n\nown line", 4, 1),
        (2, "\nown line", 4, 2),
        (3, "", 1, 1),
        (4, "accept cookies\nown line\n", 4, 1),
        *[(5, "own line", 1, 0)] * 4,
    ]


def test_keep_first_preserves_line_in_first_document(spark):
    cleaned_df = remove_boilerplate(
        documents(spark, ROWS[:3], SOURCE_COLUMN_DDL), min_sites=3, keep_first=True
    )
    assert collect_sorted(cleaned_df, "doc_id", "n_removed_lines") == [
        (1, 0),
        (2, 2),
        (3, 1),
    ]


def test_threshold_is_exact_with_low_precision_sketch(spark):
    site_counts = [*range(190, 211), 20, 600]
    rows = [
        (n, "\n".join(f"on {k} sites" for k in site_counts if n < k), f"s{n}")
        for n in range(600)
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, rows, SOURCE_COLUMN_DDL), min_sites=200, sketch_bits=6
    )
    remaining_text = cleaned_df.filter("doc_id = 0").first().text
    assert remaining_text == "\n".join(f"on {k} sites" for k in site_counts if k < 200)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = documents(
        spark, [(*row, "a") for row in EDGE_CASE_ROWS], SOURCE_COLUMN_DDL
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=2)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines", "n_removed_lines"]
    assert collect_sorted(cleaned_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)


def test_splits_long_document_once_with_downstream_filter(spark):
    text = "\n".join(map(str, range(100_000)))
    docs_df = documents(
        spark, [(1, f"shared\n{text}", "a"), (2, "shared", "b")], SOURCE_COLUMN_DDL
    )
    assert collect_sorted(
        remove_boilerplate(docs_df, min_sites=2).filter("text != ''"), "text"
    ) == [(text,)]
