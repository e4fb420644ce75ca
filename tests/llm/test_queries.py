"""Tests for corpus queries: SQL parity on generated tables, empty inputs and the full pipeline."""

from __future__ import annotations

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tellerlake import plain_sql
from tellerlake.llm import queries
from tellerlake.llm.queries import read_table
from tellerlake.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    replace_random_words,
    sort_rows,
    random_text,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import create_dataframe

TABLES = ("documents", "pages", "benchmark")
SQL_BY_QUERY = {
    queries.license_scan: "license_phrases",
    queries.quality_rules: "quality_measures",
    queries.benchmark_decontamination: "benchmark_decontamination",
    queries.substring_dedup: "substring_dedup",
    queries.line_dedup: "line_dedup",
    queries.minhash_near_dedup: "minhash_near_dedup",
}
QUERIES_WITHOUT_SQL = (
    queries.html_extraction,
    queries.pii_surrogates,
    queries.harmonic_packing,
)


@pytest.fixture(scope="module")
def source(data) -> str:
    return str(data / "sf0.01")


@pytest.fixture(scope="module")
def empty_source(spark, source, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        read_table(spark, source, name).limit(0).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, source, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        expected = connection.sql(
            plain_sql.build_statement(SQL_BY_QUERY[query])
        ).to_arrow_table()
    assert_same_rows(query(spark, source).select(expected.column_names), expected)


@pytest.mark.parametrize(
    "query",
    [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL, queries.secret_scan, corpus_pipeline.run],
)
def test_empty_input_returns_empty_result(spark, empty_source, query):
    assert query(spark, empty_source).collect() == []


@pytest.mark.parametrize("query", [queries.license_scan, queries.quality_rules])
def test_plan_avoids_udfs_rdds_and_nested_loop_joins(spark, source, capsys, query):
    query(spark, source).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_html_extraction_returns_article_text(spark, source):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    pages = read_table(spark, source, "pages").collect()
    assert collect_sorted(
        queries.html_extraction(spark, source), "page_id", "text", "n_chars"
    ) == (
        sort_rows(
            (row.page_id, extract_article(row.html), len(extract_article(row.html)))
            for row in pages
        )
    )


def test_pseudonymization_replaces_contacts_and_preserves_clean_documents(
    spark, source
):
    contact_pattern = r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    after = dict(
        queries.pii_surrogates(spark, source).select("doc_id", "text").collect()
    )
    before = dict(
        read_table(spark, source, "documents").select("doc_id", "text").collect()
    )
    contacts = [
        (doc_id, contact)
        for doc_id, text in before.items()
        for contact in re.findall(contact_pattern, text)
    ]
    assert contacts and not any(
        contact in after[doc_id] for doc_id, contact in contacts
    )
    assert all(
        after[doc_id] == text
        for doc_id, text in before.items()
        if not re.search(r"\d\d", text)
    )


def test_secret_digests_and_counts_match_reported_spans(spark, source):
    rows = queries.secret_scan(spark, source).collect()
    for row in rows:
        base_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(base_spans)
    assert any(row.n_hex for row in rows)


def test_packed_checksums_match_token_ids(spark, data):
    source = str(data / "sf0.001")
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    token_ids = {
        row.doc_id: np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for row in read_table(spark, source, "documents").collect()
    }
    chunks = queries.harmonic_packing(spark, source).collect()
    assert all(
        chunk.ids_crc32
        == zlib.crc32(token_ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    assert sum(map(len, token_ids.values())) > 0.97 * 2048 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rows = [
        (n, f"{random_text(n, 80)}\nAccept our cookies", f"site {n}") for n in range(12)
    ]
    rows += [(20 + n, random_text(20, 70), f"site {n}") for n in range(12)]
    rows += [
        (40, replace_random_words(random_text(3, 80), 0, 1), None),
        (41, random_text(41, 80).upper(), None),
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS]
    docs_df = documents(spark, rows, ", source string")
    docs_df = docs_df.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text")}
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = create_dataframe(
        spark, [(1, random_text(5, 12))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == list(corpus_pipeline.COLUMNS)
        dropped_ids.append(
            {
                row[0]
                for row in input_df[["doc_id"]].exceptAll(docs_df[["doc_id"]]).collect()
            }
        )
    assert dropped_ids == [
        {41, *range(9001, 9007), None, -(2**63)},
        {*range(21, 32)},
        {40, 9008},
        {5},
    ]
    assert collect_sorted(
        docs_df.where(F.col("text").contains("cookies")), "doc_id"
    ) == [(0,)]
    assert docs_df.where(F.col("n_chars") != F.length("text")).isEmpty()

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted(packed_df.where("start = 0"), "doc_id") == collect_sorted(
        docs_df, "doc_id"
    )
