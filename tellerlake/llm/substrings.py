"""Cross-document substring deduplication, doubling the window length at each level.

A window can only be a duplicate if all its subwindows are. The search therefore starts with short
windows and rescans only the passages around duplicates at twice the length, until no candidates
remain or the full length is reached. The first level prunes most of a corpus.

At each level a full window is represented by its minimizer, the subwindow with the lowest hash.
Duplicates share a minimizer, so none are missed. Adjacent windows usually do too, so the first
level shuffles about one row per twenty words. The last level compares 128-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_document_keys,
    store,
    stored_alone,
    join_findings,
)
from tellerlake.llm.words import (
    WHITESPACE_TABLE,
    Words,
    sliding_reduce,
    split_batches,
    window_hashes,
)
from tellerlake.operators.lookup import lookup_join

_PASSAGE = [*DOC_KEY_COLUMNS, "first_word"]
_PASSAGE_TYPES = "id_key bigint, text_key bigint, first_word bigint"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# A word span is packed into one integer: start * _SPAN_BASE + length.
_SPAN_BASE = 2**32


def remove_duplicate_substrings(
    documents: DataFrame, min_words: int = 50, first_level: int = 16
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on whitespace and compared without normalization. Duplicates are detected on
    the original input, and repeats within one id are kept. Null ids sort last. A null or empty
    text has no words.

    Texts are never truncated. Other columns are ignored; an empty input returns no rows.

    Args:
        first_level: Maximum window length, in words, at the first level of the search.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans
        (zero-based word offsets, end exclusive), and the remaining ``text`` with spacing preserved.
    """
    if min(min_words, first_level) < 1:
        raise ValueError("A window needs at least one word")
    documents = with_document_keys(documents)
    return (
        join_findings(
            documents, _find_spans_to_remove(documents, min_words, first_level)
        )
        .select("doc_id", "text", "spans")
        .mapInArrow(
            _remove_spans,
            "doc_id bigint, n_words bigint, n_removed bigint, "
            "removed array<struct<start: bigint, end: bigint>>, text string",
        )
    )


def level_window_lengths(min_words: int, first_level: int) -> list[int]:
    """Return the window length of each level, such as 13, 25 and 50."""
    lengths = [min_words]
    while lengths[0] > first_level:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


@stored_alone
def _find_spans_to_remove(
    documents: DataFrame, min_words: int, first_level: int
) -> DataFrame:
    passages = documents.select(
        *DOC_KEY_COLUMNS, F.lit(0).cast("bigint").alias("first_word"), "text"
    )
    duplicates = reduce(
        DataFrame.union, _find_duplicates_by_level(passages, min_words, first_level)
    )
    return duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set("span").alias("spans")
    )


def _find_duplicates_by_level(
    passages: DataFrame, min_words: int, first_level: int
) -> Iterator[DataFrame]:
    """Yield the duplicate spans confirmed at each level."""

    def to_document_spans(rows: DataFrame, span: Column) -> DataFrame:
        return rows.select(
            *DOC_KEY_COLUMNS, (F.col("first_word") * _SPAN_BASE + span).alias("span")
        )

    is_duplicate = F.col("id_key") > F.coalesce("first_id", "id_key")
    for length in level_window_lengths(min_words, first_level)[:-1]:
        candidates = _trim_passages_to_spans(
            passages, _find_candidate_spans(passages, length, min_words)
        )
        # An exact duplicate of an earlier document's passage is removed without further search.
        candidates = store(_join_first_doc_id(candidates, ["digest"], "left"))
        yield to_document_spans(candidates.filter(is_duplicate), F.col("n_words"))
        passages = candidates.filter(~is_duplicate).select(*_PASSAGE, "text")
        if passages.isEmpty():
            return
    repeated = _repeated_windows(passages, min_words, min_words)
    yield to_document_spans(repeated.filter(is_duplicate), F.col("span"))


def _join_first_doc_id(
    rows: DataFrame, fingerprint_columns: list[str], how: str
) -> DataFrame:
    """Join ``first_id``, the smallest id, to rows whose fingerprint occurs under multiple ids."""
    id_ranges = rows.groupBy(*fingerprint_columns).agg(
        F.min("id_key").alias("first_id"), F.max("id_key").alias("last_id")
    )
    first_ids = store(
        id_ranges.filter(F.col("first_id") < F.col("last_id")).drop("last_id")
    )
    return lookup_join(rows, first_ids, fingerprint_columns, how, spread_by="id_key")


def _repeated_windows(passages: DataFrame, length: int, min_words: int) -> DataFrame:
    """Return the repeated windows of ``length`` words, with the ``span`` that each represents."""
    windows = passages.mapInArrow(
        partial(_select_windows, length=length, min_words=min_words),
        f"{_PASSAGE_TYPES}, span bigint, high bigint, low bigint",
    )
    return _join_first_doc_id(store(windows), ["high", "low"], "inner")


@stored_alone
def _find_candidate_spans(
    passages: DataFrame, length: int, min_words: int
) -> DataFrame:
    """Return the ``spans`` of each passage that may still contain a full-length duplicate."""
    repeated = _repeated_windows(passages, length, min_words)
    return repeated.groupBy(*_PASSAGE).agg(F.collect_set("span").alias("spans"))


def _trim_passages_to_spans(passages: DataFrame, spans: DataFrame) -> DataFrame:
    """Trim the passages to their spans and add a ``digest`` of each resulting passage."""
    trimmed = passages.join(spans, _PASSAGE).mapInArrow(
        _slice_passages, f"{_PASSAGE_TYPES}, n_words bigint, text string"
    )
    return store(trimmed.withColumn("digest", F.unhex(F.sha2("text", 256))))


def _select_windows(
    batches: Iterator[pa.RecordBatch], length: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"], WHITESPACE_TABLE)
        starts = words.window_starts(min_words)
        high = window_hashes(words.hashes(), length)
        # Pack the window index into the low bits, so the minimum rank also gives its position.
        ranks = high >> 32 << 32 | np.arange(len(high), dtype=np.uint64)
        minimizers = sliding_reduce(ranks, min_words - length + 1, np.minimum)[
            starts
        ].astype(np.uint32)
        run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
        selected = minimizers[run_starts]
        run_lengths = np.diff(run_starts, append=len(minimizers))
        # Before the last level, a hash collision only keeps a passage for one extra level.
        is_last = length == min_words
        low = (
            window_hashes(words.hashes(seed=1), length)
            if is_last
            else np.zeros_like(high)
        )
        rows, positions = words.locate(starts[run_starts])
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _PASSAGE},
                "span": positions * _SPAN_BASE + run_lengths + min_words - 1,
                "high": high[selected].view(np.int64),
                "low": low[selected].view(np.int64),
            }
        )


def _merge_spans(spans: pa.ListScalar) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent packed spans into ``(start, end)`` word ranges."""
    if not spans.is_valid:
        return []
    starts, lengths = np.divmod(np.sort(spans.values.to_numpy()), _SPAN_BASE)
    ends = np.maximum.accumulate(starts + lengths)
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )


def _slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"], WHITESPACE_TABLE)
        slices = [
            (row, *span)
            for row, spans in enumerate(batch["spans"])
            for span in _merge_spans(spans)
        ]
        rows, starts, ends = np.array(slices).T
        texts = map(
            words.between, words.bounds[rows] + starts, words.bounds[rows] + ends
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in DOC_KEY_COLUMNS},
                "first_word": batch["first_word"].to_numpy()[rows] + starts,
                "n_words": ends - starts,
                "text": pa.array(texts, pa.string()),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"], WHITESPACE_TABLE)
        removed = [_merge_spans(spans) for spans in batch["spans"]]
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        for row, spans in enumerate(removed):
            if spans:
                starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
                byte_offsets = np.append(starts - words.offsets[row], len(texts[row]))
                bounds = [0, *byte_offsets[np.ravel(spans)], None]
                texts[row] = b"".join(
                    texts[row][a:b] for a, b in zip(bounds[::2], bounds[1::2])
                )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in removed
                ],
                "removed": pa.array(removed, _SPANS),
                "text": pa.array(texts, pa.string()),
            }
        )
