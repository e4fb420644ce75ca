"""Document tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4
"""Token ids are packed as unsigned little-endian integers of this size."""

_MAX_CACHED_WORDS = 700_000
_MAX_CACHED_WORD_BYTES = 40
_PUNCTUATION = b".,;:!?"
_PROBE_TEXT = "The  quick Fox's den,\n\tTHE dens?! 1234 naïve Straße. 東京 a-b (c) end."


class Encoder:
    """Encodes texts as token ids on executors.

    Only the driver needs the tokenizer file, whose size is bounded by its vocabulary.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int) -> None:
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._end = _pack_ids([end_id])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's packed token ids, followed by ``end_id``. Texts must be non-null."""
        # Workers reuse broadcast values across tasks, so the word cache is reused too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _build_encoder(
                Tokenizer.from_str(worker_state["definition"])
            )
        for text in texts.cast(pa.large_binary()):
            yield worker_state["encoder"](text.as_py()) + self._end


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Return a per-word encoder if the tokenizer ignores case and spacing, else a full-text one."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = _WordIdCache(tokenizer)
    probe = _PROBE_TEXT.encode()
    return cache.by_word if cache.by_word(probe) == cache.whole(probe) else cache.whole


class _WordIdCache(dict):
    """Cache of token ids by word. A lookup is many times faster than encoding the word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model

    def whole(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def by_word(self, text: bytes) -> bytes:
        # Frequent words tend to be cached early, so evict the newest entries first.
        while len(self) > _MAX_CACHED_WORDS:
            self.popitem()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION).lower()
        if stem == word and stem.isalpha():
            ids = _pack_ids([token.id for token in self._model.tokenize(word.decode())])
        elif stem.isalpha():
            return self[stem] + self[word[len(stem) :]]
        else:
            ids = self.whole(word)
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids
