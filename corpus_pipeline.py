"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the source directory. All but
the last return the columns of the documents table and ignore any others. The first stage drops null
and empty texts, and the third drops duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.llm.boilerplate import remove_boilerplate
from tellerlake.llm.corpus import store
from tellerlake.llm.decontamination import drop_contaminated
from tellerlake.llm.expressions import has_word
from tellerlake.llm.near_duplicates import drop_near_duplicates
from tellerlake.llm.packing import pack_documents
from tellerlake.llm.quality import drop_low_quality
from tellerlake.llm.queries import EOS_TOKEN_ID, read_table, tokenizer_path
from tellerlake.session import build_session, scratch_location, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs.select(*COLUMNS))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop documents left without words.

    The first document containing such a line keeps it, so a widely mirrored article isn't lost.
    Texts with no lines removed, including null texts, pass through unchanged.
    """
    has_removed_lines = F.col("n_removed_lines") > 0
    return (
        remove_boilerplate(docs.select(*COLUMNS), keep_first=True)
        .filter(~has_removed_lines | has_word(F.col("text")))
        .withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(*COLUMNS)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 0.8 similarity on five-word shingles. Texts without words never match."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Texts without words are kept."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with token ids. A text without words is one EOS token."""
    segments = pack_documents(docs, tokenizer_path(), EOS_TOKEN_ID)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each result to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        location = scratch_location(spark, name)
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), location)
    return docs


def main() -> None:
    """Run the pipeline from the command line and clean up its intermediate data."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
