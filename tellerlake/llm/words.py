"""Vectorized word splitting and hashing of text batches with NumPy, for use on executors."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 256 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WHITE_SPACE = string.whitespace.encode()
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables that map word separators to spaces.
WHITESPACE_TABLE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALNUM_LOWER_TABLE = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
).lower()


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to keep the arrays derived from ``text`` small."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = np.cumsum(sizes) // _SLICE_BYTES
        for offset, n_rows in zip(
            *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
        ):
            yield batch.slice(offset, n_rows)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: The concatenated texts, normalized with a byte translation table.
        starts, ends: Byte offsets of each word in ``data``.
        offsets: Byte offset of each text in ``data``.
        bounds: Index of each text's first word, followed by the total word count.
        counts: Number of words in each text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, table: bytes) -> None:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.data = b" ".join([b"", *encoded, b" " * 8]).translate(table)
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def between(self, start: int, end: int) -> bytes:
        """Return the normalized text from word ``start`` up to word ``end``, exclusive."""
        return self.data[self.starts[start] : self.ends[end - 1]]

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and its position within that text."""
        text_indices = np.searchsorted(self.bounds, word_indices, side="right") - 1
        return text_indices, word_indices - self.bounds[text_indices]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of every word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        salt = mix64(np.array([seed + 1], np.uint64)) | np.uint64(1)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            return mix64(
                (chunks[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * salt
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        extra_hashes = hash_chunks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            extra_hashes, np.cumsum(n_extra) - n_extra
        )
        return hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each window of ``length`` values by combining two subwindows, which may overlap."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each window of ``length`` words, including windows that cross text boundaries."""
    return sliding_reduce(
        word_hashes, length, lambda left, right: mix64(left * _HASH_MULTIPLIER + right)
    )
