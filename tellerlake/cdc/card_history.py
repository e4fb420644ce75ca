"""Build and query the SCD Type 2 card dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.cdc.envelope import CARD_EVENTS, parse_events
from tellerlake.functions.json_text import parse_fields
from tellerlake.functions.times import parse_iso_timestamp, utc_date, truncate_to_second
from tellerlake.operators.as_of import as_of_join
from tellerlake.operators.ordered import OrderedGroups, previous_row, row_number
from tellerlake.operators.ranking import latest_per_key
from tellerlake.operators.rows import compute_once, named_struct
from tellerlake.operators.versions import with_scd2_columns
from tellerlake.schemas import ARRIVAL_ORDER, MESSAGE_KEY
from tellerlake.session import materialize
from tellerlake.warehouse import tables
from tellerlake.warehouse.table import Table
from tellerlake.warehouse.version import Progress

CHANGE_ORDER_COLUMNS = ("valid_from", *ARRIVAL_ORDER)
UNKNOWN_STATUS = "UNKNOWN"
AUDITED_ATTRIBUTES = ("card_number", "account_id", "status", "is_deleted")

_VERSION_COLUMNS = ("version_no", "valid_to", "is_current")
_CARD_IMAGE_SCHEMA = {
    **dict.fromkeys(tables.CARD_STATE, "string"),
    "account_id": "bigint",
}


def card_changes(events: DataFrame) -> DataFrame:
    """Extract the card state from each event, effective from ``valid_from``.

    Delete events have no after image, so they use the before image.
    """
    is_delete = F.col("op") == "d"
    image = F.when(is_delete, F.col("payload_before")).otherwise(F.col("payload_after"))
    is_deleted = is_delete | F.col("image.is_deleted").isin("true", "1").eqNullSafe(
        True
    )
    return compute_once(events, image=parse_fields(image, _CARD_IMAGE_SCHEMA)).select(
        F.col("entity_id").alias("card_id"),
        "image.card_number",
        "image.account_id",
        "image.status",
        parse_iso_timestamp(F.col("image.opened_at")).alias("opened_at"),
        parse_iso_timestamp(F.col("image.closed_at")).alias("closed_at"),
        is_deleted.cast("int").alias("is_deleted"),
        F.col("src_ts").alias("valid_from"),
        *MESSAGE_KEY,
    )


def parse_card_changes(messages: DataFrame) -> DataFrame:
    """Parse card changes from raw messages without deduplicating redeliveries."""
    return card_changes(parse_events(messages, CARD_EVENTS))


def parse_status_changes(messages: DataFrame) -> DataFrame:
    """Return deduplicated changes with only the columns needed to check if a card is usable."""
    return (
        parse_card_changes(messages)
        .select("card_id", "status", "is_deleted", *CHANGE_ORDER_COLUMNS)
        .distinct()
    )


def get_latest_card_states(changes: DataFrame) -> DataFrame:
    """Return the latest change for each card."""
    return latest_per_key(changes, ["card_id"], CHANGE_ORDER_COLUMNS)


def build_history(changes: DataFrame) -> DataFrame:
    """Deduplicate the changes and build one SCD2 version for each."""
    versions = with_scd2_columns(changes.distinct(), "card_id", CHANGE_ORDER_COLUMNS)
    return versions.withColumn("card_sk", _surrogate_key()).select(
        *tables.CARD_HISTORY.columns
    )


def merge_into_history(
    table: Table, changes: DataFrame, progress: Progress | None = None
) -> Table:
    """Merge changes, including late arrivals, into the history, recomputing only affected cards.

    Only new versions and those whose version number or validity end changed are written.
    """
    if not table.exists():
        return table.append(build_history(changes), progress)
    if table.version().has_reached(progress):
        return table
    changes = materialize(changes)
    existing = materialize(table.read_matching(changes, ["card_id"]))
    merged = build_history(existing.select(*changes.columns).union(changes))
    return table.append(
        merged.join(existing, ["card_sk", *_VERSION_COLUMNS], "anti"), progress
    )


def with_merge_action(history: DataFrame, previous_history: DataFrame) -> DataFrame:
    """Add ``merge_effect``, labeling each version as ``inserted``, ``updated`` or ``kept``."""
    version_struct = F.struct(*_VERSION_COLUMNS)
    previous_versions = previous_history.select(
        "card_sk", version_struct.alias("_earlier")
    )
    merge_action = (
        F.when(F.col("_earlier").isNull(), "inserted")
        .when(F.col("_earlier") != version_struct, "updated")
        .otherwise("kept")
    )
    joined = history.join(previous_versions, "card_sk", "left")
    return joined.select(*history.columns, merge_action.alias("merge_effect"))


def with_card_state(
    transactions: DataFrame, changes: DataFrame, *columns: str
) -> DataFrame:
    """Add ``card_status_at_txn`` and ``card_is_deleted`` as of ``txn_ts``, truncated to seconds.

    Args:
        changes: Card changes or SCD2 versions.
        columns: Additional columns to select from the matched version.
    """
    matched = as_of_join(
        transactions,
        changes,
        "card_id",
        event_time=truncate_to_second("txn_ts"),
        version_order=CHANGE_ORDER_COLUMNS,
        columns=["status", "is_deleted", *columns],
    )
    return matched.select(
        *transactions.columns,
        *[f"version.{column}" for column in columns],
        F.coalesce("version.status", F.lit(UNKNOWN_STATUS)).alias("card_status_at_txn"),
        F.coalesce("version.is_deleted", F.lit(0)).alias("card_is_deleted"),
    )


def get_field_changes(changes: DataFrame) -> DataFrame:
    """Return one row per version and audited attribute that differs from the previous version."""
    states = changes.select(
        "card_id", *CHANGE_ORDER_COLUMNS, *AUDITED_ATTRIBUTES
    ).distinct()
    card_groups, states = OrderedGroups.of_costly(
        states, ["card_id"], CHANGE_ORDER_COLUMNS
    )
    previous_state = previous_row(*AUDITED_ATTRIBUTES)
    versions = card_groups.scan(states, version_no=row_number(), earlier=previous_state)
    comparisons = [
        named_struct(
            attribute_name=name,
            changed_at=F.col("valid_from"),
            old_value=F.col("earlier")[name].cast("string"),
            new_value=F.col(name).cast("string"),
        )
        for name in AUDITED_ATTRIBUTES
    ]
    return (
        versions.filter(F.col("version_no") > 1)
        .select(
            "card_id", F.col("version_no").cast("int"), F.inline(F.array(*comparisons))
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def daily_status_counts(changes: DataFrame) -> DataFrame:
    """Count the cards in each state at the end of every day from the first change to the last.

    To avoid a cross join of cards and days, each change counts as -1 for the old state and +1 for
    the new one. Only the running totals of these deltas are forward-filled across the date range.
    """
    deltas = materialize(_daily_status_deltas(changes))
    last_day = deltas.agg(F.max("day")).scalar()
    state_window = Window.partitionBy("state").orderBy("day")
    return (
        deltas.withColumn("card_cnt", F.sum("gain").over(state_window))
        .withColumn("until", F.date_sub(F.lead("day").over(state_window), 1))
        .withColumn("until", F.coalesce("until", last_day))
        .filter(F.col("card_cnt") > 0)
        .select(
            F.explode(F.sequence("day", "until")).alias("state_dt"),
            "state.*",
            "card_cnt",
        )
    )


def _daily_status_deltas(changes: DataFrame) -> DataFrame:
    """Return the net change in card count per ``state`` and ``day``."""
    status = F.coalesce(F.upper("status"), F.lit(UNKNOWN_STATUS))
    dated_changes = changes.select(
        "card_id",
        utc_date("valid_from").alias("day"),
        named_struct(card_status=status, is_deleted=F.col("is_deleted")).alias("state"),
        *CHANGE_ORDER_COLUMNS,
    )
    # A card has at most one row per calendar day in this window.
    card_window = Window.partitionBy("card_id").orderBy("day")
    deltas = F.array(
        named_struct(state=F.col("state"), gain=1),
        named_struct(state=F.col("left"), gain=-1),
    )
    return (
        latest_per_key(dated_changes, ["card_id", "day"], CHANGE_ORDER_COLUMNS)
        .withColumn("left", F.lag("state").over(card_window))
        .select("day", F.inline(deltas))
        .filter(F.col("state").isNotNull())
        .groupBy("state", "day")
        .agg(F.sum("gain").alias("gain"))
    )


def _surrogate_key() -> Column:
    """Derive a version's surrogate key from its message's topic, partition and offset.

    Hashing all three would start to produce collisions at a few billion versions. Leaving the
    offset unhashed guarantees unique keys within a Kafka partition.
    """
    return F.xxhash64("topic", "kafka_partition").bitwiseXOR(F.col("kafka_offset"))
