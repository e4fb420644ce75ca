"""Pseudonymize PII across a corpus using realistic, consistent surrogates.

Mentions are deduplicated into entities, and each entity maps to one surrogate across the corpus.
This preserves coreference within and between documents. Surrogates that collide with each other or
with real names in the corpus are regenerated, so distinct entities remain distinct.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tellerlake.llm import entities
from tellerlake.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_document_keys,
    store,
    stored_alone,
    join_findings,
)
from tellerlake.llm.names import KIND_OF_GIVEN_NAME, NAME_KINDS
from tellerlake.llm.surrogates import surrogate, match_format
from tellerlake.llm.words import split_batches
from tellerlake.operators.lookup import lookup_join

_ENTITY_KEY = ["kind", "value"]
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}
_MENTION_SCHEMA = pa.schema(
    {**dict.fromkeys(DOC_KEY_COLUMNS, pa.int64()), **_SPAN_FIELDS, "value": pa.string()}
)
_OUTPUT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "replaced": pa.list_(pa.struct(_SPAN_FIELDS)),
    }
)


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace names, dates of birth, addresses and personal identifiers with surrogates.

    Covers street, email, IP and MAC addresses, as well as phone, card, account and social
    security numbers.

    Surrogates preserve the original's kind, script and format. Names also preserve gender, and
    numbers have valid check digits. All other text is unchanged, and null text stays null. Rows
    with identical text produce the same result regardless of id.

    Texts are never truncated. Extra columns are ignored, and empty input produces no rows.

    Args:
        key: Secret key. Anyone who has it can recover identifiers and verify guessed names. The
            scratch directory holds raw PII while the job runs, so secure it like the input.

    Returns:
        One row per input row: ``doc_id``, the new ``text``, and the ``replaced`` spans in it, each
        with ``start``, ``end`` (in code points, exclusive) and ``kind``.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    documents = with_document_keys(documents)
    originals = documents.select(
        *DOC_KEY_COLUMNS, "doc_id", F.make_valid_utf8("row.text").alias("text")
    )
    return (
        join_findings(
            originals, _build_edits(documents.select(*DOC_KEY_COLUMNS, "text"), key)
        )
        .drop(*DOC_KEY_COLUMNS)
        .mapInArrow(_rewrite_batches, from_arrow_schema(_OUTPUT_SCHEMA))
    )


@stored_alone
def _build_edits(texts: DataFrame, key: bytes) -> DataFrame:
    """Return the spans to replace in each text and their surrogates, omitting original values."""
    mentions = store(
        texts.mapInArrow(_find_mentions, from_arrow_schema(_MENTION_SCHEMA))
    )
    surrogate_lookup = assign_surrogates(mentions.select(*_ENTITY_KEY).distinct(), key)
    edit = F.struct("start", "end", "kind", "surrogate")
    return (
        lookup_join(
            mentions, surrogate_lookup, _ENTITY_KEY, "inner", spread_by="id_key"
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
    )


def assign_surrogates(distinct_entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each (``kind``, ``value``) a ``surrogate`` that is unique in its entity category."""
    category = (
        F.when(F.col("kind").isin(*NAME_KINDS), "name")
        .otherwise(F.col("kind"))
        .alias("sort")
    )
    collision_key = ["sort", "surrogate"]
    is_first_candidate = (
        F.row_number().over(Window.partitionBy(*collision_key).orderBy(*_ENTITY_KEY))
        == 1
    )
    pending = store(distinct_entities)
    # Common given names are permuted. Reserve all other real names so none becomes a surrogate.
    reserved = (
        pending.where(
            F.col("kind").isin(*NAME_KINDS) & ~F.col("value").isin(*KIND_OF_GIVEN_NAME)
        )
        .select(category, F.col("value").alias("surrogate"))
        .distinct()
    )
    assignments = []
    for attempt in count():
        candidates = pending.mapInArrow(
            partial(_generate_surrogates, key=key, attempt=attempt),
            "kind string, value string, surrogate string",
        )
        checked = store(
            candidates.select("*", category)
            .join(reserved.withColumn("taken", F.lit(True)), collision_key, "left")
            .withColumn("won", F.col("taken").isNull() & is_first_candidate)
        )
        assignments.append(checked.where("won").select(*_ENTITY_KEY, "surrogate"))
        reserved = reserved.union(checked.where("won").select(*collision_key))
        pending = checked.where("not won").select(*_ENTITY_KEY)
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)


def _find_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    detectors = {
        entities.IDENTIFIER_HINT: entities.find_identifiers,
        entities.NAME_HINT: entities.find_names,
    }
    for batch in batches:
        hint_matches = np.array(
            [pc.match_substring_regex(batch["text"], hint) for hint in detectors]
        )
        rows = []
        for row_index in np.flatnonzero(hint_matches.any(axis=0)).tolist():
            *doc_key, text = (column[row_index].as_py() for column in batch.columns)
            active_detectors = (
                detect
                for detect, has_hint in zip(
                    detectors.values(), hint_matches[:, row_index]
                )
                if has_hint
            )
            mentions = [
                mention for detect in active_detectors for mention in detect(text)
            ]
            last_end = 0
            # When mentions overlap (e.g. a name inside an address), keep the leftmost-longest.
            for mention in sorted(mentions, key=lambda m: (m.start, -m.end)):
                if mention.start >= last_end:
                    rows.append((*doc_key, *mention))
                    last_end = mention.end
        if rows:
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=_MENTION_SCHEMA
            )


def _generate_surrogates(
    batches: Iterator[pa.RecordBatch], key: bytes, attempt: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        surrogates = [
            surrogate(key, row["kind"], row["value"], attempt)
            for row in batch.to_pylist()
        ]
        yield batch.append_column("surrogate", pa.array(surrogates, pa.string()))


def _rewrite_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        results = map(
            _apply_edits, batch["text"].to_pylist(), batch["edits"].to_pylist()
        )
        yield pa.record_batch(
            [batch["doc_id"], *map(list, zip(*results))], schema=_OUTPUT_SCHEMA
        )


def _apply_edits(
    text: str | None, edits: list[dict] | None
) -> tuple[str | None, list[tuple]]:
    if not edits:
        return text, []
    parts, spans, last_end, shift = [], [], 0, 0
    for edit in edits:
        start = edit["start"]
        end = edit["end"]
        kind = edit["kind"]
        replacement = match_format(text[start:end], kind, edit["surrogate"])
        parts += [text[last_end:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        last_end = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[last_end:]]), spans
