"""The ATM fact table: every transaction enriched with its card, account, customer and terminal."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.cdc.card_history import get_latest_card_states
from tellerlake.dimensions import Dimensions
from tellerlake.functions.times import utc_month
from tellerlake.operators.gates import filter_above_watermark
from tellerlake.operators.lookup import lookup_join, sparse_lookup_join
from tellerlake.operators.skew import materialize_if_large
from tellerlake.session import materialize
from tellerlake.warehouse import Warehouse, tables
from tellerlake.warehouse.layout import as_given, distribute_by_source_ranges
from tellerlake.warehouse.table import Table
from tellerlake.warehouse.version import Progress

_CHANGE_STREAM = "change_stream"


def rebuild_fact(
    warehouse: Warehouse,
    transactions_df: DataFrame,
    dimensions: Dimensions,
    streamed: bool = False,
) -> Table:
    """Rebuild the fact table from the given transactions, recording whether any were streamed."""
    fact_table = warehouse[tables.FACT]
    stream_progress = (
        Progress(_CHANGE_STREAM, fact_table.version().number) if streamed else None
    )
    distribute = partial(
        distribute_by_source_ranges(transactions_df), layout=fact_table.layout
    )
    return fact_table.replace(
        dimensions.describe(transactions_df, distribute), stream_progress, as_given
    )


def extend_fact(
    warehouse: Warehouse, transactions_df: DataFrame, dimensions: Dimensions
) -> Table:
    """Append transactions above the fact table's maximum id to their monthly partitions.

    A table built from the change stream is rejected, as ids below its maximum may be missing.
    """
    fact_table = warehouse[tables.FACT]
    if fact_table.version().writer == _CHANGE_STREAM:
        raise ValueError(
            f"{fact_table.location} comes from the change stream; rebuild it instead"
        )
    new_df = filter_above_watermark(transactions_df, fact_table.read(), "txn_id")
    return fact_table.append(
        dimensions.describe(new_df), spread=distribute_by_source_ranges(new_df)
    )


def repair_orphans(
    warehouse: Warehouse,
    transactions_df: DataFrame,
    dimensions: Dimensions,
    card_changes_df: DataFrame,
) -> DataFrame:
    """Backfill card and owner columns from CDC events for cards missing from the card dimension.

    Uses each card's latest change with a card number and account id. Only affected partitions are
    rewritten. Returns the fact rows of all orphan transactions, with a ``repaired`` flag.
    """
    warehouse.require(tables.FACT)
    fact_table = warehouse[tables.FACT]
    txn_cards_df = transactions_df.select("txn_id", "card_id")
    card_ids_df = dimensions.cards.select("card_id")
    orphans_df = materialize(
        lookup_join(txn_cards_df, card_ids_df, "card_id", "anti", spread_by="txn_id")
    )
    latest_cards_df = get_latest_card_states(
        card_changes_df.dropna(subset=["card_number", "account_id"])
    )
    owners_df = replace(
        dimensions, cards=materialize_if_large(latest_cards_df)
    ).card_owners()
    repairs_df = lookup_join(
        orphans_df, owners_df, "card_id", "inner", spread_by="txn_id"
    )
    unrepaired_df = (
        fact_table.read().filter(F.col("card_id").isNull()).drop(*owners_df.columns)
    )
    fact_table.upsert(unrepaired_df.join(repairs_df, "txn_id"), ["txn_id"])

    orphan_ids_df = orphans_df.select("txn_id")
    orphan_facts_df = sparse_lookup_join(
        fact_table.read(), orphan_ids_df, "txn_id", "semi", spread_by="txn_id"
    )
    return orphan_facts_df.withColumn("repaired", F.col("card_id").isNotNull())


def monthly_growth(previous_fact_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Compare two fact snapshots' monthly row counts, and count rows missing a card or terminal."""
    month = utc_month("txn_ts").alias("ym")
    before_df = previous_fact_df.groupBy(month).agg(F.count("*").alias("rows_before"))
    after_df = fact_df.groupBy(month).agg(
        F.count("*").alias("rows_after"),
        F.count_if(F.col("card_id").isNull()).alias("no_card_cnt"),
        F.count_if(F.col("terminal_id").isNull()).alias("no_terminal_cnt"),
    )
    is_rewritten = (F.col("rows_after") > F.col("rows_before")).alias("rewritten")
    return (
        after_df.join(before_df, "ym", "left")
        .fillna(0, "rows_before")
        .select(
            "ym",
            "rows_before",
            "rows_after",
            is_rewritten,
            "no_card_cnt",
            "no_terminal_cnt",
        )
    )
