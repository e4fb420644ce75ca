"""Detect benchmark passages in training documents with a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of shingles with their offsets. A document
that contains all but n of them must contain at least one of any n + 1, so only the n + 1 that are
rarest in the corpus are joined. Each match determines a candidate position for the window. Length
and position filters prune the candidates, and the rest are verified word by word.

The benchmark can be any size. Only Bloom filters of its shingles are broadcast, and the corpus is
scanned twice without being shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.bloom import BloomFilter
from tellerlake.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_document_keys,
    store,
    sanitize_text,
)
from tellerlake.llm.expressions import let, split_normalized_words, split_on_whitespace
from tellerlake.llm.words import ALNUM_LOWER_TABLE, Words, split_batches, window_hashes
from tellerlake.operators.lookup import lookup_join


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark passage.

    Attributes:
        window_words: Consecutive words per window. A shorter item forms a single window.
        shingle_words: Words per shingle. A shorter window forms a single shingle.
        min_percent: The percentage of a window's shingles that must match at the same offsets.
            Values below 100 also match passages with some words replaced.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Windows and shingles need a word, and the share is from 1 to 100"
            )

    def needed(self, num_shingles: Column) -> Column:
        """Return the minimum number of matching shingles required for a window to match."""
        return F.ceil(num_shingles * self.min_percent / 100)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report which words of each document fall within a match of a benchmark window.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Null or
    empty text has no words, in either input. Duplicate items count once. An item with a null id
    contributes to ``hit_words`` but not to ``item_ids``.

    Text is never truncated. Other columns are ignored, and empty input returns no rows.

    Args:
        benchmark: Benchmark items, with ``item_id`` and ``text`` columns.

    Returns:
        One row per document row: ``doc_id``, ``n_words``, ``hit_words`` (sorted, zero-based word
        positions) and ``item_ids`` (sorted as strings).
    """
    word_counts, hits = _find_benchmark_matches(
        with_document_keys(documents), benchmark, overlap
    )
    return word_counts.join(hits, DOC_KEY_COLUMNS, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all input columns."""
    documents = with_document_keys(documents)
    _, hits = _find_benchmark_matches(documents, benchmark, overlap)
    return documents.join(
        store(hits.select(*DOC_KEY_COLUMNS)), DOC_KEY_COLUMNS, "anti"
    ).select("row.*")


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the word count for every row and the hits for every contaminated document."""
    item_windows = store(_build_benchmark_windows(benchmark, overlap.window_words))
    shingles = store(
        item_windows.select(F.col("window").alias("text"))
        .distinct()
        .mapInArrow(
            partial(_window_shingles, shingle_words=overlap.shingle_words),
            "window string, length bigint, size bigint, place bigint, shingle bigint",
        )
    )
    prefixes = store(_select_prefix_shingles(documents, shingles, overlap))
    scanned = store(
        documents.select(*DOC_KEY_COLUMNS, "doc_id", "text").mapInArrow(
            partial(
                _scan, probe=_ShinglePrefilter.of(prefixes), reach=overlap.window_words
            ),
            "id_key bigint, text_key bigint, doc_id bigint, n_words bigint, "
            "sightings array<struct<shingle: bigint, position: bigint, context: string>>",
        )
    )
    candidates = scanned.select(*DOC_KEY_COLUMNS, "n_words", F.inline("sightings"))
    matches = store(_verify_candidates(candidates, prefixes, overlap))

    word_position = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    ).alias("word")
    matched_words = matches.select(*DOC_KEY_COLUMNS, word_position)
    hit_words = matched_words.groupBy(*DOC_KEY_COLUMNS).agg(
        _collect_sorted_set("word", "hit_words")
    )
    matched_items = lookup_join(
        matches, item_windows, "window", "inner", spread_by="id_key"
    )
    item_ids = matched_items.groupBy(*DOC_KEY_COLUMNS).agg(
        _collect_sorted_set("item_id", "item_ids")
    )
    return scanned.drop("sightings"), hit_words.join(item_ids, DOC_KEY_COLUMNS, "left")


def _collect_sorted_set(column: str, alias: str) -> Column:
    return F.sort_array(F.collect_set(column)).alias(alias)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, each window as space-separated words."""

    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - window_words, F.lit(0))
        )
        offsets = range(window_words)
        return F.transform(
            starts,
            lambda start: F.concat_ws(" ", *(F.get(words, start + i) for i in offsets)),
        )

    exploded = F.explode(
        let(split_normalized_words(sanitize_text()), build_windows)
    ).alias("window")
    pairs = benchmark.select(F.col("item_id").cast("string").alias("item_id"), exploded)
    return pairs.filter(F.col("window") != "").distinct()


def _select_prefix_shingles(
    documents: DataFrame, shingles: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Select each window's n + 1 rarest shingles, where n is the number of mismatches allowed."""
    counts = documents.select("text").mapInArrow(
        partial(_count, probe=_ShinglePrefilter.of(shingles)),
        "shingle bigint, count bigint",
    )
    frequencies = store(
        counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "place"
    )
    num_shingles = F.col("length") - F.col("size") + 1
    return (
        lookup_join(shingles, frequencies, "shingle", spread_by="window")
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(F.col("rank") <= num_shingles - overlap.needed(num_shingles) + 1)
        .filter(F.col("frequency").isNotNull())
        .select(*shingles.columns)
    )


def _verify_candidates(
    candidates: DataFrame, prefixes: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return ``window``, ``start`` and ``length`` for every verified match in a document."""
    start = F.col("start")
    length = F.col("length")
    size = F.col("size")
    context_start = F.greatest(F.col("position") - overlap.window_words, F.lit(0))
    aligned_words = F.slice(
        split_on_whitespace("context"), start - context_start + 1, length
    )
    match_mask = F.zip_with(
        aligned_words, F.split("window", " "), lambda x, y: x.eqNullSafe(y)
    )

    def count_matching_shingles(mask: Column) -> Column:
        positions = F.sequence(F.lit(1), length - size + 1)
        return F.size(
            F.filter(positions, lambda pos: F.array_min(F.slice(mask, pos, size)))
        )

    is_in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    return (
        lookup_join(candidates, prefixes, "shingle", "inner", spread_by="id_key")
        .withColumn("start", F.col("position") - F.col("place"))
        .filter(
            F.when(
                is_in_bounds,
                let(match_mask, count_matching_shingles)
                >= overlap.needed(length - size + 1),
            )
        )
        .select(*DOC_KEY_COLUMNS, "window", "start", "length")
    )


@dataclass(frozen=True)
class _ShinglePrefilter:
    """Finds candidate benchmark shingles in a batch using a broadcast Bloom filter."""

    sizes: list[int]
    wanted: Broadcast

    @classmethod
    def of(cls, shingles: DataFrame) -> _ShinglePrefilter:
        sizes = sorted(shingles.agg(F.collect_set("size")).first()[0])
        bitset = BloomFilter.of(shingles, "shingle").words
        return cls(sizes, shingles.sparkSession.sparkContext.broadcast(bitset))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word indexes and hashes of candidate shingles, sorted by index."""
        word_hashes = words.hashes()
        candidates = [np.empty((2, 0), np.int64)]
        for size in self.sizes:
            starts = words.window_starts(size)
            hashes = window_hashes(word_hashes, size)[starts].view(np.int64)
            candidate_indexes = BloomFilter(self.wanted.value).admitted(hashes)
            candidates.append(
                np.stack([starts[candidate_indexes], hashes[candidate_indexes]])
            )
        starts, hashes = np.hstack(candidates)
        order = np.argsort(starts)
        return starts[order], hashes[order]


def _window_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"], ALNUM_LOWER_TABLE)
        sizes = np.minimum(words.counts, shingle_words)
        for size in np.unique(sizes).tolist():
            starts = words.window_starts(size)
            starts = starts[sizes[words.locate(starts)[0]] == size]
            row_indexes, positions = words.locate(starts)
            yield pa.record_batch(
                {
                    "window": batch["text"].take(row_indexes),
                    "length": words.counts[row_indexes],
                    "size": sizes[row_indexes],
                    "place": positions,
                    "shingle": window_hashes(words.hashes(), size)[starts].view(
                        np.int64
                    ),
                }
            )


def _count(
    batches: Iterator[pa.RecordBatch], probe: _ShinglePrefilter
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        _, hashes = probe.find(Words(batch["text"], ALNUM_LOWER_TABLE))
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), ["shingle", "count"]
        )


def _scan(
    batches: Iterator[pa.RecordBatch], probe: _ShinglePrefilter, reach: int
) -> Iterator[pa.RecordBatch]:
    """Emit each row's candidate prefix shingles with only the context needed to verify them."""
    for batch in split_batches(batches):
        words = Words(batch["text"], ALNUM_LOWER_TABLE)
        starts, hashes = probe.find(words)
        row_indexes, positions = words.locate(starts)
        contexts = map(
            words.between,
            np.maximum(starts - reach, words.bounds[row_indexes]),
            np.minimum(starts + reach, words.bounds[row_indexes + 1]),
        )
        candidates = pa.StructArray.from_arrays(
            [hashes, positions, pa.array(contexts, pa.string())],
            ["shingle", "position", "context"],
        )
        offsets = np.searchsorted(starts, words.bounds).astype(np.int32)
        yield (
            batch.drop_columns("text")
            .append_column("n_words", pa.array(words.counts))
            .append_column("sightings", pa.ListArray.from_arrays(offsets, candidates))
        )
