"""A size-bounded Bloom filter for dropping non-matching rows before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 2**27
"""16 MB. At this cap, more keys raise the false positive rate but never cause false negatives."""

_BITS_PER_KEY = 64
_PROBE_SHIFTS = (0, 12, 24, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes, with false positives but no false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a bigint column of uniformly distributed hashes."""
        num_bits = min(_BITS_PER_KEY << rows.count().bit_length(), MAX_BITS)
        probes = [
            F.shiftright(column, shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        nonzero_words = (
            rows.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("value"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["value"].to_numpy()
        return cls(words)

    def admitted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indexes of the int64 hashes that may be in the set."""
        indexes = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bits = (hashes >> shift) & (64 * len(self.words) - 1)
            matches = np.flatnonzero((self.words[bits >> 6] >> (bits & 63)) & 1)
            indexes = indexes[matches]
            hashes = hashes[matches]
        return indexes
