"""Detect license text in documents by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is joined to its occurrences in the templates. Each match votes for
a diagonal: its position in the document minus its position in the template. A verbatim occurrence
puts all its votes on one diagonal, while an inserted or deleted word shifts later votes to an
adjacent one. Nearby diagonals are merged into a span, which is scored by its in-order word matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.llm.corpus import DOC_KEY_COLUMNS, with_document_keys
from tellerlake.llm.expressions import split_normalized_words
from tellerlake.llm.license_templates import TEMPLATES, LicenseTemplate

_MAX_BROADCAST_CHARS = 2_000_000


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 4,
    min_score: float = 0.85,
) -> DataFrame:
    """Find verbatim and fuzzy matches of the license templates in each document.

    Words are sequences of digits, letters and non-ASCII characters, with A to Z lowercased. Null
    or empty text has no words. Every verbatim match is reported. A fuzzy match is reported unless
    it overlaps a better match, as happens with the notices of related licenses.
    Duplicate rows get identical match lists.

    Texts are never truncated. Other columns are ignored; empty input returns no rows.

    Args:
        ngram_size: Words per n-gram. A template with fewer words raises ``ValueError``.
        max_drift: Diagonals at most this far apart are always merged. For longer templates, the
            limit grows to the longest insertion or deletion that can still reach ``min_score``.
        min_score: Minimum fraction of matching words, relative to the longer of template and span.

    Returns:
        One row per input row: ``doc_id``, ``n_words`` and ``matches``, in text order. A match has
        ``start`` and ``end`` (zero-based word offsets, end exclusive), the index of its
        ``template``, its ``label``, its ``score``, and a ``verbatim`` flag.
    """
    template_ngrams_df = _build_template_ngrams(
        documents.sparkSession, templates, ngram_size
    )
    tokenized_df = with_document_keys(documents).select(
        *DOC_KEY_COLUMNS, "doc_id", split_normalized_words("text").alias("words")
    )
    diagonals_df = (
        _collect_diagonal_votes(tokenized_df, template_ngrams_df, ngram_size)
        .withColumn("length", F.col("n_grams") + ngram_size - 1)
        .withColumn("slack", _max_length_difference(F.col("length"), min_score))
    )
    spans_df = _score_bands(_merge_diagonals(diagonals_df, max_drift), ngram_size)
    match_struct = F.struct("start", "end", "template", "label", "score", "verbatim")
    matches_df = (
        _resolve_overlapping_spans(spans_df.filter(F.col("score") >= min_score))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(match_struct)).alias("matches"))
    )
    word_counts_df = tokenized_df.select(
        *DOC_KEY_COLUMNS, "doc_id", F.size("words").cast("bigint").alias("n_words")
    )
    return word_counts_df.join(matches_df, DOC_KEY_COLUMNS, "left").select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _explode_ngrams(
    tokenized_df: DataFrame, ngram_size: int
) -> tuple[DataFrame, Column, Column]:
    """Explode ``words`` into one row per n-gram, with its ``position``.

    Return the DataFrame and column expressions for the n-gram's hash and text. A text shorter than
    ``ngram_size`` words produces one row, which matches nothing.
    """
    start_positions = F.sequence(
        F.lit(0), F.greatest(F.size("words") - ngram_size, F.lit(0))
    )
    word_cols = {
        f"word_{i}": F.get("words", F.col("position") + i) for i in range(ngram_size)
    }
    ngrams_df = (
        tokenized_df.withColumn("position", F.explode(start_positions))
        .withColumns(word_cols)
        .drop("words")
    )
    return ngrams_df, F.xxhash64(*word_cols), F.concat_ws(" ", *word_cols)


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return every template n-gram with its offset in the template (``place``)."""
    if not templates:
        raise ValueError("There is no template to look for")
    entries = [
        F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"))
        for label, text in templates
    ]
    tokenized_df = (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(F.array(*entries)).alias("template", "entry"))
        .select(
            "template",
            "entry.label",
            split_normalized_words("entry.text").alias("words"),
        )
    )
    if short_template := tokenized_df.filter(F.size("words") < ngram_size).first():
        raise ValueError(
            f"A template of {short_template.label} has fewer than {ngram_size} words"
        )
    counted_df = tokenized_df.withColumn("n_grams", F.size("words") - ngram_size + 1)
    ngrams_df, ngram_hash, ngram_text = _explode_ngrams(counted_df, ngram_size)
    template_ngrams_df = ngrams_df.select(
        "template",
        "label",
        "n_grams",
        F.col("position").alias("place"),
        ngram_hash.alias("gram_hash"),
        ngram_text.alias("gram"),
    )
    can_broadcast = (
        sum(len(template.text) for template in templates) <= _MAX_BROADCAST_CHARS
    )
    return (
        F.broadcast(template_ngrams_df)
        if can_broadcast
        else template_ngrams_df.hint("shuffle_hash")
    )


def _collect_diagonal_votes(
    tokenized_df: DataFrame, template_ngrams_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Collect ``votes`` per diagonal, flagging it ``verbatim`` if all template n-grams match."""
    ngrams_df, ngram_hash, ngram_text = _explode_ngrams(tokenized_df, ngram_size)
    # A plain equality would make the n-gram text a join key, computed for every word in the corpus.
    is_text_match = F.array_contains(F.array("gram"), ngram_text)
    diagonal = (F.col("position") - F.col("place")).alias("diagonal")
    return (
        ngrams_df.join(
            template_ngrams_df, (ngram_hash == F.col("gram_hash")) & is_text_match
        )
        .groupBy(*DOC_KEY_COLUMNS, "template", "label", "n_grams", diagonal)
        .agg(F.collect_set(F.struct("position", "place")).alias("votes"))
        .withColumn("verbatim", F.size("votes") == F.col("n_grams"))
    )


def _max_length_difference(length: Column, min_score: float) -> Column:
    """Return how many words a span can insert and still reach ``min_score``.

    This is also an upper bound on deletions.
    """
    if min_score <= 0:
        return F.lit(float("inf"))
    return F.floor(F.round(length / min_score, 6)) - length


def _merge_diagonals(diagonals_df: DataFrame, max_drift: int) -> DataFrame:
    """Merge the votes of nearby diagonals into bands. A verbatim diagonal gets its own band."""
    window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("template", "diagonal")
    allowed_drift = F.greatest("slack", F.lit(max_drift))
    continues_band = (
        (F.lag("template").over(window) == F.col("template"))
        & (F.col("diagonal") - F.lag("diagonal").over(window) <= allowed_drift)
        & ~(F.lag("verbatim").over(window) | F.col("verbatim"))
    )
    return (
        diagonals_df.withColumn("opens", ~continues_band.eqNullSafe(True))
        .withColumn("band", F.count_if("opens").over(window))
        .groupBy(
            *DOC_KEY_COLUMNS, "band", "template", "label", "length", "slack", "verbatim"
        )
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _score_bands(bands_df: DataFrame, ngram_size: int) -> DataFrame:
    """Score each band by its best chain of votes with increasing document and template offsets.

    The chain skips any spurious votes before, within or after the license text.
    """
    votes = F.col("votes")
    length = F.col("length")
    slack = F.col("slack")

    def build_chain(vote: Column, n_matched: Column) -> Column:
        return F.struct(vote.alias("last"), n_matched.alias("words"))

    def extend_chains(chains: Column, vote: Column) -> Column:
        def count_matched_words(chain: Column) -> Column:
            deltas = [
                vote[field] - chain["last"][field] for field in ("position", "place")
            ]
            added_words = F.least(*deltas, F.lit(ngram_size))
            return F.when(added_words > 0, chain["words"] + added_words)

        return F.concat(
            chains,
            F.array(
                build_chain(vote, F.array_max(F.transform(chains, count_matched_words)))
            ),
        )

    def build_span(first: Column, last: Column, n_matched: Column) -> Column:
        start = first["position"].cast("bigint")
        end = last["position"].cast("bigint") + ngram_size
        score = n_matched / F.greatest(end - start, length)
        sort_fields = {
            "score": score,
            "brevity": start - end,
            "start": start,
            "end": end,
        }
        return F.struct(*(value.alias(name) for name, value in sort_fields.items()))

    def find_best_span(first: Column, index: Column) -> Column:
        def can_follow(vote: Column) -> Column:
            is_in_range = (vote["position"] - first["position"]).between(
                1, length + slack
            )
            return is_in_range & (vote["place"] > first["place"])

        # Each document position has at most one vote per template offset, so votes past this
        # limit fall outside any span that can reach the minimum score.
        lookahead = F.least((length + slack) * length, F.size(votes) - index).cast(
            "int"
        )
        candidate_votes = F.filter(F.slice(votes, index + 1, lookahead), can_follow)
        chains = F.aggregate(
            candidate_votes,
            F.array(build_chain(first, F.lit(ngram_size))),
            extend_chains,
        )
        spans = F.transform(
            chains, lambda chain: build_span(first, chain["last"], chain["words"])
        )
        return F.when(first["place"] <= slack, F.array_max(spans))

    full_span = build_span(votes[0], F.element_at(votes, -1), length)
    best_span = F.when(F.col("verbatim"), full_span).otherwise(
        F.array_max(F.transform(votes, find_best_span))
    )
    return bands_df.select("*", F.inline(F.array(best_span))).drop("votes", "brevity")


def _resolve_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Keep the verbatim and highest-support spans in each group of overlapping spans."""
    window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "band")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    # Matching words increase a span's support; unmatched words reduce it.
    support = (2 * F.col("score") - 1) * (F.col("end") - F.col("start"))
    return (
        spans_df.withColumn(
            "opens", F.col("start") >= F.coalesce(prev_max_end, F.lit(0))
        )
        .withColumn("run", F.count_if("opens").over(window))
        .withColumn(
            "best", F.max(support).over(Window.partitionBy(*DOC_KEY_COLUMNS, "run"))
        )
        .filter(F.col("verbatim") | (support == F.col("best")))
    )
