"""Run the text operators on a directory of Parquet tables with production settings.

Each query returns a compact report that can be compared across runs. Call the underlying operator
to get the full texts, spans and ids that a report summarizes as hashes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.llm.boilerplate import remove_boilerplate
from tellerlake.llm.decontamination import find_contamination
from tellerlake.llm.expressions import split_on_whitespace
from tellerlake.llm.extraction import extract_main_text
from tellerlake.llm.license_templates import BASE_PHRASES, TEMPLATES
from tellerlake.llm.licenses import find_licenses
from tellerlake.llm.minhash import SimilarityConfig
from tellerlake.llm.near_duplicates import near_duplicate_groups
from tellerlake.llm.packing import pack_documents
from tellerlake.llm.pseudonyms import pseudonymize
from tellerlake.llm.quality import evaluate_quality
from tellerlake.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tellerlake.llm.substrings import remove_duplicate_substrings

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

PSEUDONYM_KEY_ENV_VAR = "TELLERLAKE_PSEUDONYM_KEY"
DEMO_PSEUDONYM_KEY = "public key for trial runs"
"""Fallback when ``PSEUDONYM_KEY_ENV_VAR`` is unset. Anyone can reverse this key's surrogates."""


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``source``: ``documents``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes."""
    base_templates = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda m: m["verbatim"] & m["template"].isin(base_templates)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return find_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        _count(base_matches).alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it is suitable for training."""
    return evaluate_quality(read_table(spark, source, "documents")).drop("rejected_by")


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(read_table(spark, source, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag the documents that share ten consecutive words with a benchmark item."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, source: str, min_words: int = 50) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, source, "documents"), min_words
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.concat_ws(" ", split_on_whitespace("text")), 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, source: str, min_sites: int = 10) -> DataFrame:
    """Remove boilerplate lines shared across many sites from each document."""
    cleaned = remove_boilerplate(
        read_table(spark, source, "documents"), min_sites=min_sites
    )
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def pii_surrogates(
    spark: SparkSession, source: str, key: str | None = None
) -> DataFrame:
    """Replace the PII in each document with consistent surrogates."""
    secret_key = key or os.environ.get(PSEUDONYM_KEY_ENV_VAR) or DEMO_PSEUDONYM_KEY
    return pseudonymize(
        read_table(spark, source, "documents"), secret_key.encode()
    ).select(
        "doc_id",
        "text",
        _count("replaced").alias("n_replaced"),
        _format_spans(F.col("replaced")).alias("spans"),
    )


def minhash_near_dedup(
    spark: SparkSession, source: str, shingle_words: int = 3, min_percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents and mark the lowest id in each group as ``kept``."""
    similarity = SimilarityConfig(shingle_words, min_percent)
    return near_duplicate_groups(read_table(spark, source, "documents"), similarity)


def harmonic_packing(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of up to 2048 tokens."""
    documents = read_table(spark, source, "documents")
    return pack_documents(
        documents, tokenizer_path(tokenizer_dir), EOS_TOKEN_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Locate credentials and high-entropy tokens in each document.

    For assignments, ``spans`` starts at the variable name; ``value_spans`` covers only the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        F.sha2(_format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets")).alias("spans"),
        _format_spans(F.col("secrets"), "value_start").alias("value_spans"),
    )


def _count(values: Column | str) -> Column:
    return F.size(values).cast("bigint")


def _format_spans(spans: Column, start_field: str = "start") -> Column:
    formatted = F.transform(
        spans,
        lambda span: F.concat_ws(":", span["kind"], span[start_field], span["end"]),
    )
    return F.array_join(formatted, ",")
