"""Tests that sequence packing round-trips to exactly the token IDs the tokenizer produces."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tellerlake.llm.packing import (
    TokenChunk,
    assemble_sequences,
    pack_harmonic,
    pack_documents,
)
from tellerlake.llm.queries import TOKENIZER_FILE, tokenizer_path
from tellerlake.llm.tokens import Encoder
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

# Shorten row 9006, because tokenization time is quadratic in word length.
ROWS = [(doc_id, text) for doc_id, text in EDGE_CASE_ROWS if doc_id != 9006] + [
    (9006, "x" * 5000)
]


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def expected_ids(rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, [*encoding.ids, 1]) for (doc_id, _), encoding in zip(rows, encodings)
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(spark, name):
    rng = Random(0)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    parts = [
        *"  \n\x0b\x1f\x85.,!?;:'sTtIİΣßé́ 7-",
        "the",
        "'ll",
        "<|endoftext|>",
        "日本",
    ]
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(400)] + ROWS
    encoded = Encoder(spark, tokenizer_file, end_id=1).encode(
        pa.array(text or "" for _, text in rows)
    )
    assert list(map(ids_of, encoded)) == [
        ids for _, ids in expected_ids(rows, tokenizer_file)
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, random_text(n, Random(n).randrange(300))) for n in range(150)] + ROWS[
        :6
    ]
    chunks_df = pack_documents(
        documents(spark, rows), tokenizer_path(), end_id=1, capacity=256
    )
    sequences = {
        row.sequence_id: ids_of(row.ids)
        for row in assemble_sequences(chunks_df).collect()
    }
    rebuilt = defaultdict(list)
    expected = dict(expected_ids(rows, tokenizer_path()))
    for chunk in chunks_df.orderBy("start").collect():
        assert (chunk.start, chunk.doc_tokens) == (
            len(rebuilt[chunk[0]]),
            len(expected[chunk[0]]),
        )
        rebuilt[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert rebuilt == expected
    assert sum(map(len, sequences.values())) == sum(map(len, expected.values()))
    assert max(map(len, sequences.values())) == 256


def test_packs_duplicate_rows_and_rows_with_null_id(spark):
    chunks_df = pack_documents(documents(spark, ROWS), tokenizer_path(), end_id=1)
    expected = Counter()
    for doc_id, ids in expected_ids(ROWS, tokenizer_path()):
        expected[doc_id] += len(ids)
    assert dict(chunks_df.groupBy("doc_id").sum("length").collect()) == expected


@pytest.mark.parametrize("max_padding", [0, 0.01, 0.5])
def test_harmonic_packing_groups_by_size_class_and_limits_padding(max_padding):
    lengths = [Random(n).randint(1, 2048) for n in range(5000)]
    chunks = (TokenChunk(n, 0, length, length, b"") for n, length in enumerate(lengths))
    sequences = [
        [chunk.length for chunk in seq]
        for seq in pack_harmonic(chunks, 2048, max_padding)
    ]
    assert sum(map(sum, sequences)) == sum(lengths)
    assert all((1 - max_padding) * 2048 <= sum(seq) <= 2048 for seq in sequences[:-1])
    non_harmonic = [
        seq for seq in sequences if {2048 // length for length in seq} != {len(seq)}
    ]
    assert len(non_harmonic) < 90
