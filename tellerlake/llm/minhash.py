"""Shingling, MinHash signatures and per-block near-duplicate detection using posting lists."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tellerlake.llm.words import (
    WHITESPACE_LOWER_TABLE,
    Words,
    mix64,
    split_batches,
    window_hashes,
)

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text is treated as a single shingle.
        min_percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        coordinates: Length of the MinHash signature.
        miss_rate: False-negative probability for a pair exactly at the threshold. It drops
            sharply as similarity increases.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold is from 1 to 100 percent"
            )
        if self.min_matches() < 1:
            raise ValueError("This threshold and miss rate need more coordinates")

    def min_matches(self) -> int:
        """Return how many signature values to require in common without exceeding ``miss_rate``."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words(texts, WHITESPACE_LOWER_TABLE)
        word_hashes = words.hashes()
        shingles = window_hashes(word_hashes, self.shingle_words)
        shingle_sets = []
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count < self.shingle_words:
                shingle_sets.append(
                    window_hashes(word_hashes[start : start + count], count) + count
                )
            else:
                sorted_hashes = np.sort(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                shingle_sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per shingle set: its minimum hash under each permutation."""
        multipliers = (mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1)[
            :, None
        ]
        min_hashes = np.full(
            (len(shingle_sets), self.coordinates), 2**64 - 1, np.uint64
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return min_hashes.view(np.int64)


def sign(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``n_shingles``, a shingle set ``digest`` and a MinHash ``signature``."""
    for batch in split_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.column_names if name != "text"},
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "signature": list(similarity.signatures(shingle_sets)),
            }
        )


def list_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Explode each row's ``text`` into one row per distinct ``shingle``."""
    for batch in split_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        row_indices = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )
        shingles = pa.array(np.concatenate(shingle_sets).view(np.int64))
        yield batch.drop_columns("text").take(row_indices).append_column(
            "shingle", shingles
        )


class CandidateBlock:
    """A bounded set of candidate near-duplicate documents.

    Args:
        rows: Each document's ``id_key``, ``text``, posting list keys (``lists``), known connected
            ``component`` and ``block``. With two blocks, only cross-block pairs are compared.
    """

    def __init__(
        self, rows: pa.Table, similarity: SimilarityConfig, min_matches: int
    ) -> None:
        self._rows = rows
        self._min_percent = similarity.min_percent
        self._min_matches = min_matches
        batches = split_batches(rows.select(["text"]).to_batches())
        shingle_sets = [
            shingles
            for batch in batches
            for shingles in similarity.shingle_sets(batch["text"])
        ]
        self._signatures = similarity.signatures(shingle_sets)
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sets = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self._marks = np.zeros(len(vocabulary), bool)

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of verified near-duplicate pairs, with fewer edges than rows."""
        ids = self._rows["id_key"].to_pylist()
        blocks = self._rows["block"].to_numpy()
        sides = blocks if blocks.min() < blocks.max() else np.arange(len(ids))
        components = self._rows["component"].to_numpy().copy()
        for row, neighbors in enumerate(self._merged_lists()):
            neighbors = neighbors[
                (components[neighbors] != components[row])
                & (sides[neighbors] != sides[row])
            ]
            candidates = self._colliding(row, neighbors)
            # Verify the top candidate first: if it matches, the rest of its component is skipped.
            for subset in (candidates[:1], candidates[1:]):
                for matched_row in self._confirmed(
                    row, subset[components[subset] != components[row]]
                ):
                    if components[matched_row] != components[row]:
                        components[components == components[row]] = components[
                            matched_row
                        ]
                        yield ids[matched_row], ids[row]

    def _merged_lists(self) -> Iterator[np.ndarray]:
        """For each row, yield the earlier rows that share a posting list (stored as a bitset)."""
        postings: dict[int, int] = defaultdict(int)
        for row, posting_keys in enumerate(self._rows["lists"].to_pylist()):
            merged_bitset = 0
            for key in posting_keys:
                merged_bitset |= postings[key]
                postings[key] |= 1 << row
            packed_bits = np.frombuffer(
                merged_bitset.to_bytes(row // 8 + 1, "little"), np.uint8
            )
            yield np.flatnonzero(np.unpackbits(packed_bits, bitorder="little"))

    def _colliding(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates that meet the match threshold, by descending collision count.

        Long posting lists outside the prefix are never scanned, since signatures give membership.
        """
        match_counts = (self._signatures[candidates] == self._signatures[row]).sum(
            axis=1
        )
        order = np.argsort(-match_counts)
        return candidates[order][match_counts[order] >= self._min_matches]

    def _confirmed(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates whose exact Jaccard similarity meets the threshold."""
        if not len(candidates):
            return candidates
        sizes = self._sizes[candidates]
        self._marks[self._sets[row]] = True
        is_shared = self._marks[
            np.concatenate([self._sets[candidate] for candidate in candidates.tolist()])
        ]
        self._marks[self._sets[row]] = False
        n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            100 * n_shared >= self._min_percent * (self._sizes[row] + sizes - n_shared)
        ]
