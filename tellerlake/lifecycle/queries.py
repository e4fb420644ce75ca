"""Lifecycle queries over a directory of Parquet tables.

The source is never modified. Closures and blocks are applied to a working copy in the warehouse,
where changes accumulate across calls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.fraud.rules import PAYOUT_RULES, Rule
from tellerlake.lifecycle import eligibility, reissue
from tellerlake.lifecycle.working_copy import WorkingCopy, run_lifecycle
from tellerlake.operators.ranking import sample_by_key
from tellerlake.operators.rows import union_all
from tellerlake.schemas import ACCOUNT, CARD, CLOSE_REQUEST, CUSTOMER, TERMINAL, Entity
from tellerlake.sources.parquet import ParquetSource, read_table, read_tables
from tellerlake.warehouse import Warehouse

DEFAULT_BLOCKING_TIME = datetime(2026, 2, 1, tzinfo=UTC)

_STATE = ("status", "closed_at", "updated_at", "is_deleted", "changed")


def active_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return the active accounts of non-deleted customers."""
    return eligibility.get_eligible_accounts(
        *read_tables(spark, source, ACCOUNT, CUSTOMER)
    )


def active_cards(spark: SparkSession, source: str) -> DataFrame:
    """List the cards that may be used."""
    return eligibility.get_eligible_cards(
        *read_tables(spark, source, CARD, ACCOUNT, CUSTOMER)
    )


def sample_active_cards(
    spark: SparkSession, source: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample eligible cards for a spot check. Deterministic for a given seed and set of cards."""
    cards = active_cards(spark, source).select("card_id", "card_number")
    return sample_by_key(cards, "card_id", size, seed)


def closable_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the non-deleted customers with no active account."""
    customers, accounts = read_tables(spark, source, CUSTOMER, ACCOUNT)
    return eligibility.get_closable_customers(customers, accounts)


def lifecycle_run(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    blocked_at: datetime = DEFAULT_BLOCKING_TIME,
    rules: Sequence[Rule] = PAYOUT_RULES,
) -> DataFrame:
    """Apply all requests and fraud blocks, and union the four tables with their change reasons."""
    df = _union_entities(
        run_lifecycle(*_open(spark, source, warehouse), blocked_at, rules)
    )
    changed_by = F.when(F.col("changed"), F.col("changed_by")).alias("changed_by")
    return df.select("entity", "entity_id", *_STATE, "is_working", changed_by).drop(
        "changed"
    )


def cascade_close_accounts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Close the requested accounts and their active cards, and return all accounts and cards."""
    working_copy, requests = _open(spark, source, warehouse)
    working_copy.close_accounts(requests)
    return _union_entities(working_copy.store()).select("entity", "entity_id", *_STATE)


def soft_close_cards(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Apply the requests to close or block cards."""
    working_copy, requests = _open(spark, source, warehouse)
    working_copy.close_or_block_cards(requests)
    return working_copy.store()[CARD].select("card_id", "account_id", *_STATE)


def soft_close_customers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Apply customer close requests, rejecting those for customers with an active account."""
    working_copy, requests = _open(spark, source, warehouse)
    working_copy.close_customers(requests)
    working_copy.store()
    return working_copy[CUSTOMER].select(
        "customer_id", "updated_at", "is_deleted", "outcome"
    )


def retire_terminals(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Apply the requests to take terminals out of service."""
    working_copy, requests = _open(spark, source, warehouse)
    working_copy.retire_terminals(requests)
    return working_copy.store()[TERMINAL].select(
        "terminal_id",
        "terminal_code",
        "updated_at",
        "is_working",
        "is_deleted",
        "changed",
    )


def block_flagged_cards(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    blocked_at: datetime = DEFAULT_BLOCKING_TIME,
    rules: Sequence[Rule] = PAYOUT_RULES,
) -> DataFrame:
    """Block the active cards flagged for rapid withdrawals or amount probing."""
    working_copy = WorkingCopy(
        Warehouse.at(spark, warehouse), ParquetSource(spark, source)
    )
    working_copy.block_flagged_cards(blocked_at, rules)
    return working_copy.store()[CARD].select("card_id", "account_id", *_STATE)


def reissue_card_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Generate replacement card numbers for the blocked cards of active accounts."""
    return reissue.generate_replacement_cards(
        *read_tables(spark, source, CARD, ACCOUNT)
    )


def _open(
    spark: SparkSession, source: str, warehouse: str | None
) -> tuple[WorkingCopy, DataFrame]:
    working_copy = WorkingCopy(
        Warehouse.at(spark, warehouse), ParquetSource(spark, source)
    )
    return working_copy, read_table(spark, source, CLOSE_REQUEST)


def _union_entities(entity_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    return union_all(
        df.withColumns(
            {"entity": F.lit(entity.short_name), "entity_id": F.col(entity.key)}
        )
        for entity, df in entity_dfs.items()
    )
