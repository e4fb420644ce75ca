"""Remove boilerplate lines shared by many sites: cookie notices, share buttons, legal text.

A line repeated within one site is that site's own content, so the threshold applies to distinct
sites, not occurrences. Each task builds a HyperLogLog sketch of a line's sites, and aggregation
merges the sketches, which stay small at any cardinality. Only lines near the threshold are then
counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_document_keys,
    store,
    stored_alone,
    sanitize_text,
    join_findings,
)
from tellerlake.llm.expressions import let
from tellerlake.operators.lookup import lookup_join

_WHITE_SPACE = " \t\r\v\f"
_STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    site: str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove the lines that occur on ``min_sites`` or more distinct sites.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are kept, and
    null text stays null. A row without a site doesn't contribute to site counts but is still
    cleaned. Duplicate rows don't affect the counts. Text is never truncated, and empty input
    returns no rows.

    Args:
        site: The column that identifies a document's site.
        keep_first: Keep each line in the document with the smallest ``doc_id`` that contains it.
            This retains one copy of a widely mirrored article instead of removing them all.
        sketch_bits: Log2 of the number of buckets per sketch. With fewer buckets, more lines need
            an exact count.

    Returns:
        Every input row with all its columns, ``text`` cleaned, and ``n_lines`` and
        ``n_removed_lines`` added or replaced.
    """
    documents = with_document_keys(documents)
    text = F.col("row.text")
    removed_line_nos = F.coalesce("removed", F.array())
    all_lines = F.split(sanitize_text("row.text"), "\n")

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_line_nos
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    cleaned_row = (
        F.col("row")
        .withField(
            "text",
            F.when(
                F.size(removed_line_nos) > 0, let(all_lines, rebuild_text)
            ).otherwise(text),
        )
        .withField(
            "n_lines", F.when(text != "", F.size(all_lines)).otherwise(0).cast("bigint")
        )
        .withField("n_removed_lines", F.size(removed_line_nos).cast("bigint"))
    )
    lines_to_remove = _find_lines_to_remove(
        documents, site, min_sites, keep_first, sketch_bits
    )
    return (
        join_findings(documents, lines_to_remove)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


@stored_alone
def _find_lines_to_remove(
    documents: DataFrame, site: str, min_sites: int, keep_first: bool, sketch_bits: int
) -> DataFrame:
    lines = store(_hash_lines(documents, site))
    cross_site_lines = store(_find_cross_site_lines(lines, min_sites, sketch_bits))
    matches = lookup_join(lines, cross_site_lines, "line", "inner", spread_by="id_key")
    if keep_first:
        matches = matches.filter(F.col("id_key") > F.col("first_id"))
    return matches.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set("line_no").alias("removed")
    )


def _hash_lines(documents: DataFrame, site: str) -> DataFrame:
    """Return ``line_no``, ``site`` and a 128-bit hash for every non-blank line."""
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    return (
        documents.select(
            *DOC_KEY_COLUMNS,
            F.col("row")[site].cast("string").alias("site"),
            F.split("text", "\n").alias("lines"),
        )
        .select(
            *DOC_KEY_COLUMNS,
            "site",
            F.posexplode_outer("lines").alias("line_no", "line"),
        )
        .filter(trimmed != "")
        .withColumns(
            {"line": F.unhex(F.md5(trimmed)), "site": F.nullif("site", F.lit(""))}
        )
    )


def _find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites, with the ``first_id`` containing it."""
    error_margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    line_stats = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
        F.count("site").alias("occurrences"),
        F.min("id_key").alias("first_id"),
    )
    is_candidate = (F.col("sites") >= min_sites - error_margin) & (
        F.col("occurrences") >= min_sites
    )
    is_above_margin = F.col("sites") > min_sites + error_margin
    candidates = store(line_stats.filter(is_candidate))
    verified = (
        lookup_join(
            lines,
            candidates.filter(~is_above_margin),
            "line",
            "inner",
            spread_by="id_key",
        )
        .groupBy("line", "first_id")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .select("line", "first_id")
        .union(verified.drop("sites"))
    )
