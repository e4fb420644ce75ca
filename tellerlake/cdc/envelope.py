"""Parse CDC messages into events, or into dead letters with a rejection reason.

A message value is an envelope, either at the top level or nested in ``payload`` next to a schema::

    {"before": {...} or null, "after": {...} or null, "op": "u", "ts_ms": 1768900000000}

An event has the message's topic, partition, offset and ``broker_ts``, plus ``kind``, ``op``,
``entity_id``, ``src_ts`` and the row images ``payload_before`` and ``payload_after`` as JSON.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions import json_text
from tellerlake.functions.predicates import any_of
from tellerlake.functions.times import millis_to_timestamp
from tellerlake.operators.key_filter import with_bloom_filter_match
from tellerlake.operators.rows import compute_once
from tellerlake.operators.skew import has_split_per_core, repartition_if_small
from tellerlake.schemas import MESSAGE_KEY, to_ddl


@dataclass(frozen=True)
class CdcSource:
    """A CDC source table. Its topics end in ``.<name>``, and ``ops`` lists allowed operations."""

    name: str
    key: str
    ops: tuple[str, ...]

    def has_topic(self) -> Column:
        """Return a predicate that matches messages from this source's topics."""
        return F.col("topic").endswith(f".{self.name}")


# The ops are r (snapshot read), c (insert), u (update) and d (delete).
TRANSACTION_EVENTS = CdcSource("transaction", "txn_id", ("r", "c"))
CARD_EVENTS = CdcSource("card", "card_id", ("r", "c", "u", "d"))
CDC_SOURCES = (TRANSACTION_EVENTS, CARD_EVENTS)

_ENVELOPE_SCHEMA = {
    "op": "string",
    "ts_ms": "string",
    "before": "string",
    "after": "string",
}


def parse_events(messages: DataFrame, *sources: CdcSource) -> DataFrame:
    """Parse events from the given sources (default: all) without deduplicating redeliveries.

    For transactions, the before image is null and the after image falls back to ``before``.
    """
    sources = sources or CDC_SOURCES
    source_messages = messages.filter(any_of(source.has_topic() for source in sources))
    return _extract_valid_events(repartition_if_small(source_messages), sources)


def parse_distinct_events(messages: DataFrame, source: CdcSource) -> DataFrame:
    """Parse events from one source and deduplicate redeliveries.

    For large inputs, only the message keys and the candidate duplicates are shuffled.
    """
    if not has_split_per_core(messages):
        return parse_events(messages, source).distinct()
    source_messages = messages.filter(source.has_topic())
    duplicate_keys = (
        source_messages.groupBy(*MESSAGE_KEY).count().filter(F.col("count") > 1)
    )
    flagged = with_bloom_filter_match(
        source_messages, duplicate_keys, list(MESSAGE_KEY), "_may_repeat"
    )
    unique_events = _extract_valid_events(flagged.filter("NOT _may_repeat"), [source])
    return unique_events.union(
        _extract_valid_events(flagged.filter("_may_repeat"), [source]).distinct()
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return deduplicated rejected messages, each with the first matching rejection reason."""
    rejected = _classify_messages(repartition_if_small(messages), CDC_SOURCES).filter(
        "reason IS NOT NULL"
    )
    return rejected.select(*MESSAGE_KEY, "reason", "msg_value", "broker_ts").distinct()


def _extract_valid_events(
    messages: DataFrame, sources: Sequence[CdcSource]
) -> DataFrame:
    classified = _classify_messages(messages, sources)
    before, after = F.col("before"), F.col("after")
    is_transaction = TRANSACTION_EVENTS.has_topic()
    use_before_image = is_transaction & (after == json_text.EMPTY_OBJECT)
    return classified.filter("reason IS NULL").select(
        *MESSAGE_KEY,
        F.substring_index("topic", ".", -1).alias("kind"),
        "op",
        "entity_id",
        F.when(~is_transaction, before).alias("payload_before"),
        F.when(use_before_image, before).otherwise(after).alias("payload_after"),
        F.coalesce(millis_to_timestamp(F.col("ts_ms")), "broker_ts").alias("src_ts"),
        "broker_ts",
    )


def _classify_messages(messages: DataFrame, sources: Sequence[CdcSource]) -> DataFrame:
    """Add the envelope fields, ``entity_id`` and a rejection ``reason`` (null if valid)."""
    has_topic = {source: source.has_topic() for source in sources}
    id_candidates = [
        F.when(has_topic[source], json_text.get_integer_field(F.col(image), source.key))
        for source in sources
        for image in ("after", "before")
    ]
    is_allowed = any_of(
        has_topic[source] & F.col("op").isin(*source.ops) for source in sources
    )
    reason = (
        F.when(~any_of(has_topic.values()), "other_topic")
        .when(~F.col("has_envelope"), "no_envelope")
        .when(F.isnull("op"), "no_op")
        .when(~is_allowed, "op_not_allowed")
        .when(F.isnull("entity_id"), "no_key")
    )
    parsed = _parse_envelopes(messages)
    return compute_once(parsed, entity_id=F.coalesce(*id_candidates)).withColumn(
        "reason", reason
    )


def _parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add the envelope fields, handling top-level and nested envelopes in a single parse."""
    raw_json = F.col("msg_value")
    value = json_text.unwrap_parsed_object("_parsed")
    combined_schema = {
        **_ENVELOPE_SCHEMA,
        "payload": f"struct<{to_ddl(_ENVELOPE_SCHEMA)}>",
    }
    parsed_json = json_text.parse_with_sentinel(
        json_text.escape_long_number(raw_json, "amount"), combined_schema
    )
    top_level_envelope = F.when(
        ~json_text.has_field(raw_json, "payload"), value.dropFields("payload")
    )
    envelope = F.coalesce(value["payload"], top_level_envelope)
    parsed = compute_once(messages, _parsed=parsed_json).withColumn(
        "_envelope", envelope
    )
    return parsed.select(
        *messages.columns,
        F.isnotnull("_envelope").alias("has_envelope"),
        "_envelope.op",
        F.col("_envelope.ts_ms").try_cast("bigint").alias("ts_ms"),
        json_text.normalize_json_object(F.col("_envelope.before")).alias("before"),
        json_text.normalize_json_object(F.col("_envelope.after")).alias("after"),
    )
