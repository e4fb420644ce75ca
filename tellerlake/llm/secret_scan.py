"""Credential detection using known patterns and randomness tests.

Every long token in a key encoding goes through the tests in :mod:`randomness`. Paths, identifiers
and padding are rejected as non-random; the rest is reported. Thresholds are computed over the whole
corpus with the Benjamini-Hochberg procedure, which bounds the expected fraction of rejected tokens
that are truly random. It runs per encoding and length bucket, because test power grows with length.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tellerlake.llm.corpus import store, select_texts
from tellerlake.llm.randomness import ALPHABETS, infer_encoding, randomness_p_value
from tellerlake.llm.words import split_batches

# Regex and minimum value length for each known secret format: a credential assignment, an access
# key id, and a hexadecimal key.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")

_VENDOR_PREFIX_PATTERN = re.compile(r"(?:[a-z]{2,8}[_-]){1,2}")
_LEVELS_PER_HALVING = 8
_SPAN_FIELDS = [("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64())]
_TEST_RESULT_FIELDS = [
    ("stratum", pa.string()),
    ("level", pa.int32()),
    ("digest", pa.binary()),
]
_SCAN_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shaped": pa.list_(pa.struct([*_SPAN_FIELDS, ("value_start", pa.int64())])),
        "tested": pa.list_(pa.struct([*_SPAN_FIELDS, *_TEST_RESULT_FIELDS])),
    }
)


def find_secrets(
    documents: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Find the secrets in each document.

    Spans of the same kind never overlap; spans of different kinds may. A random-looking token is
    reported unless pattern matches cover it. A null or empty text has no secrets. Thresholds are
    computed over distinct tokens, so duplicate rows don't affect them.

    Texts are never truncated. Other columns are ignored; an empty input returns no rows.

    Args:
        min_length: Minimum token length for the randomness tests.
        false_discovery_rate: Expected fraction of rejected tokens that are truly random.

    Returns:
        One row per input row: ``doc_id`` and ``secrets``, ordered by start and then as in
        ``SECRET_KINDS``. Each secret has a ``kind``, ``start`` and ``end`` (in code points, end
        exclusive), and ``value_start``, which skips the name in an assignment.
    """
    if not 8 <= min_length <= 1000:
        raise ValueError("The least token length must be from 8 to 1000")
    scan = partial(_scan, min_length=min_length)
    scanned = store(
        select_texts(documents).mapInArrow(scan, from_arrow_schema(_SCAN_RESULT_SCHEMA))
    )
    thresholds = _compute_fdr_thresholds(
        scanned.select(F.inline("tested")), false_discovery_rate
    )

    def looks_random(token: Column) -> Column:
        threshold = F.try_element_at(thresholds, token["stratum"])
        return threshold.isNull() | (token["level"] < threshold)

    def to_span(token: Column) -> Column:
        return token.dropFields(*dict(_TEST_RESULT_FIELDS)).withField(
            "value_start", token["start"]
        )

    def with_kind(span: Column) -> Column:
        return span.withField(
            "kind", F.lit(list(SECRET_KINDS))[span["rank"]]
        ).dropFields("rank")

    spans = F.concat("shaped", F.transform(F.filter("tested", looks_random), to_span))
    return scanned.select(
        "doc_id", F.transform(F.sort_array(spans), with_kind).alias("secrets")
    )


def _compute_fdr_thresholds(tokens: DataFrame, fdr: float) -> Column:
    """Map each stratum to the minimum level at which its tokens are rejected as non-random.

    Levels are p-values rounded up on a logarithmic scale, so a bounded histogram avoids sorting
    all tokens. There are at most 32 length buckets per alphabet.
    """
    histogram = tokens.groupBy("stratum", "level").agg(
        F.count_distinct("digest").alias("tokens")
    )
    window = Window.partitionBy("stratum")
    cume_dist = F.sum("tokens").over(window.orderBy(F.desc("level"))) / F.sum(
        "tokens"
    ).over(window)
    thresholds = (
        histogram.withColumn("bound", fdr * cume_dist)
        .where(F.pow(0.5, F.col("level") / _LEVELS_PER_HALVING) <= F.col("bound"))
        .groupBy("stratum")
        .agg(F.min("level"))
    )
    entries = (F.lit(value) for row in thresholds.collect() for value in row)
    return F.create_map(*entries).cast("map<string, int>")


def _scan(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    token_pattern = rf"([A-Za-z0-9+/_-]{{{min_length},}})={{0,2}}"
    for batch in split_batches(batches):
        pattern_spans, tested_tokens = (
            [[] for _ in range(batch.num_rows)] for _ in range(2)
        )
        for rank, (pattern, min_value_length) in enumerate(SECRET_PATTERNS.values()):
            for row, matches in _matches(batch["text"], pattern):
                valid_matches = (
                    match for match in matches if len(match[1]) >= min_value_length
                )
                pattern_spans[row] += [
                    (m.start(), rank, m.end(), m.start(1)) for m in valid_matches
                ]
        for row, matches in _matches(batch["text"], token_pattern):
            tested_tokens[row] = list(
                _test_token_randomness(matches, pattern_spans[row], min_length)
            )
        yield pa.record_batch(
            [batch["doc_id"], pattern_spans, tested_tokens], schema=_SCAN_RESULT_SCHEMA
        )


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, list[re.Match]]]:
    """Yield the index and matches of each matching row, prefiltering with Arrow for speed."""
    for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
        yield row, list(re.finditer(pattern, texts[row].as_py(), re.ASCII))


def _test_token_randomness(
    matches: list[re.Match], pattern_spans: list[tuple], min_length: int
) -> Iterator[tuple]:
    covered = np.zeros(matches[-1].end(), bool)
    for start, _, end, _ in pattern_spans:
        covered[start:end] = True
    for match in matches:
        token = match[1]
        prefix = _VENDOR_PREFIX_PATTERN.match(match[1])
        if prefix and len(token) - prefix.end() >= min_length:
            token = token[prefix.end() :]
        encoding = infer_encoding(token)
        if encoding and not covered[match.start() : match.end(1)].all():
            level = int(
                -math.log2(randomness_p_value(token, ALPHABETS[encoding]))
                * _LEVELS_PER_HALVING
            )
            stratum = f"{encoding}:{len(token).bit_length()}"
            digest = hashlib.blake2b(token.encode(), digest_size=8).digest()
            yield match.start(), SECRET_KINDS.index(
                "random"
            ), match.end(), stratum, level, digest
