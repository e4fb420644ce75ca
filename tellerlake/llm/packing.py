"""Pack tokenized documents into training sequences using harmonic bin packing.

A chunk larger than 1/(k+1) and at most 1/k of the capacity belongs to size class k, and a sequence
in that class is complete once it holds k chunks. This needs no search or coordination: each
partition packs its own sequences in a single pass, without a shuffle.

Standard harmonic packing can leave a sequence up to half empty. To limit padding, documents are
split at the longest length that packs efficiently in its class. At the end of each partition, the
incomplete sequences from all classes are concatenated and repacked.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.corpus import select_texts
from tellerlake.llm.tokens import ID_BYTES, Encoder

_SEQUENCES_PER_PARTITION = 2**32
_CHUNKS_PER_BATCH = 512
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")


class TokenChunk(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, length: int) -> TokenChunk:
        """Return a slice of ``length`` tokens starting at ``offset`` within this chunk."""
        ids = self.ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return TokenChunk(
            self.doc_id, self.start + offset, length, self.doc_tokens, ids
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize documents and assign each token to exactly one position in one sequence.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields
    only ``end_id``. Rows are sorted within partitions, so task retries produce the same sequences.

    Texts are never truncated. Extra columns are ignored, and empty input produces no rows.

    Args:
        max_padding: Maximum unused fraction of a sequence; only a partition's last sequence may
            exceed it. Higher values cause fewer splits. At 0.5 or above, documents are never
            split to reduce padding.

    Returns:
        One row per chunk: ``doc_id``, ``start`` and ``length`` in the document, ``doc_tokens``,
        ``sequence_id`` (unique, not consecutive), ``offset`` in the sequence, and binary ``ids``.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "A sequence needs room for a token, and padding is a share from 0 to 1"
        )
    encoder = Encoder(documents.sparkSession, tokenizer_file, end_id)
    sorted_texts = select_texts(documents).sortWithinPartitions("doc_id", "text")
    return sorted_texts.mapInArrow(
        partial(
            _pack_partition, encoder=encoder, capacity=capacity, max_padding=max_padding
        ),
        ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS) + ", ids binary",
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return each sequence's unpadded ``ids`` and the ``offsets`` of its attention boundaries."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return chunks.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


def pack_harmonic(
    documents: Iterable[TokenChunk], capacity: int, max_padding: float
) -> Iterator[list[TokenChunk]]:
    """Yield the chunks of each sequence, buffering at most one open sequence per size class."""
    within_padding_limit = [
        n and capacity % n <= max_padding * capacity for n in range(capacity + 1)
    ]
    max_valid_length = list(
        accumulate(
            (n * is_valid for n, is_valid in enumerate(within_padding_limit)), max
        )
    )
    open_sequences: dict[int, list[TokenChunk]] = defaultdict(list)
    for document in documents:
        offset = 0
        while offset < document.length:
            length = max_valid_length[min(document.length - offset, capacity)]
            size_class = capacity // length
            open_sequences[size_class].append(document.part(offset, length))
            offset += length
            if len(open_sequences[size_class]) == size_class:
                yield open_sequences.pop(size_class)
    yield from _concat_and_split(chain.from_iterable(open_sequences.values()), capacity)


def _concat_and_split(
    chunks: Iterable[TokenChunk], capacity: int
) -> Iterator[list[TokenChunk]]:
    """Concatenate chunks and split them into sequences of at most ``capacity`` tokens."""
    sequence, remaining = [], capacity
    for chunk in chunks:
        if chunk.length >= remaining:
            yield [*sequence, chunk.part(0, remaining)]
            chunk = chunk.part(remaining, chunk.length - remaining)
            sequence = []
            remaining = capacity
        if chunk.length:
            sequence.append(chunk)
            remaining -= chunk.length
    if sequence:
        yield sequence


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    capacity: int,
    max_padding: float,
) -> Iterator[pa.RecordBatch]:
    documents = (
        TokenChunk(doc_id, 0, len(ids) // ID_BYTES, len(ids) // ID_BYTES, ids)
        for batch in batches
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        )
    )
    first_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
    sequences = enumerate(
        pack_harmonic(documents, capacity, max_padding), first_sequence_id
    )
    rows = (
        (
            chunk.doc_id,
            chunk.start,
            chunk.length,
            chunk.doc_tokens,
            sequence_id,
            offset,
            chunk.ids,
        )
        for sequence_id, chunks in sequences
        for chunk, offset in zip(
            chunks, accumulate((c.length for c in chunks), initial=0)
        )
    )
    schema = pa.schema(
        [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
    )
    while batch_rows := list(islice(rows, _CHUNKS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )
