"""Warehouse copy of the dimension tables, where closures and blocks accumulate across runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.fraud.rules import PAYOUT_RULES, Evidence, Rule, all_alerts
from tellerlake.functions.predicates import is_flag_set
from tellerlake.lifecycle import closing
from tellerlake.operators.rows import conform_to_schema, align_by_key, update_where
from tellerlake.operators.skew import materialize_if_large
from tellerlake.schemas import ACCOUNT, CARD, CUSTOMER, TERMINAL, TRANSACTION, Entity
from tellerlake.sources import Source
from tellerlake.warehouse import Warehouse, tables

# Write cards first so that an interrupted run cannot leave a closed account with active cards.
WRITE_ORDER = (CARD, ACCOUNT, CUSTOMER, TERMINAL)

_LOCALLY_MANAGED_COLUMNS = (
    "status",
    "closed_at",
    "is_deleted",
    "is_working",
    "changed_by",
    "changed_in",
)


class WorkingCopy:
    """Applies lifecycle steps to the warehouse tables in sequence, then writes the results.

    New and updated source rows are upserted first. A source update does not reactivate a row that
    was closed or blocked locally, because the source is unaware of those changes.
    """

    def __init__(self, warehouse: Warehouse, source: Source) -> None:
        self._tables = {
            entity: warehouse[layout] for entity, layout in tables.UPDATED.items()
        }
        self._source = source
        self._rows: dict[Entity, DataFrame] = {}
        self._next_versions: dict[Entity, int] = {}

    def __getitem__(self, entity: Entity) -> DataFrame:
        if entity not in self._rows:
            self._rows[entity] = self._refreshed(entity)
        return self._rows[entity]

    def close_or_block_cards(self, requests: DataFrame) -> None:
        """Apply the earliest valid request for each active card."""
        cards = closing.close_or_block_cards(
            requests, self[CARD], self[ACCOUNT], self[CUSTOMER]
        )
        self._note(
            CARD,
            cards,
            F.when(is_flag_set("is_deleted"), "close_card").otherwise("block_card"),
        )

    def close_accounts(self, requests: DataFrame) -> None:
        """Close the requested accounts, then the active cards of accounts closed in any run."""
        accounts = closing.close_eligible_accounts(
            requests, self[ACCOUNT], self[CUSTOMER]
        )
        self._note(ACCOUNT, accounts, "close_account")
        closed = self[ACCOUNT].filter(F.col("changed_by").isNotNull())
        self._note(
            CARD, closing.close_cards_for_accounts(closed, self[CARD]), "close_account"
        )

    def close_customers(self, requests: DataFrame) -> None:
        """Soft-delete the requested customers with no active account."""
        customers = closing.close_customers(
            requests, self[CUSTOMER].drop("outcome"), self[ACCOUNT]
        )
        self._note(CUSTOMER, customers, "close_customer")

    def retire_terminals(self, requests: DataFrame) -> None:
        """Take the requested terminals out of service."""
        terminals = closing.take_out_of_service(requests, self[TERMINAL])
        self._note(TERMINAL, terminals, "retire_terminal")

    def block_flagged_cards(
        self, blocked_at: datetime, rules: Sequence[Rule] = PAYOUT_RULES
    ) -> None:
        """Run the fraud rules on the source transactions and block the flagged active cards."""
        evidence = Evidence(*map(self._source.extract, (TRANSACTION, CARD, TERMINAL)))
        cards = closing.block_cards(self[CARD], all_alerts(evidence, rules), blocked_at)
        self._note(CARD, cards, "fraud_alert")

    def store(self) -> dict[Entity, DataFrame]:
        """Write the tables processed by the steps and return them with a ``changed`` flag."""
        entity_dfs = {}
        for entity in sorted(self._next_versions, key=WRITE_ORDER.index):
            df = self._tables[entity].replace(self[entity]).read()
            is_changed = F.col("changed_in").eqNullSafe(self._next_versions.pop(entity))
            entity_dfs[entity] = df.withColumn("changed", is_changed)
        return entity_dfs

    def _note(self, entity: Entity, updated: DataFrame, reason: Column | str) -> None:
        self._next_versions[entity] = self._tables[entity].version().number + 1
        audit_values = {"changed_by": reason, "changed_in": self._next_versions[entity]}
        with_audit = update_where(updated, F.col("changed"), audit_values).drop(
            "changed"
        )
        self._rows[entity] = materialize_if_large(with_audit)

    def _refreshed(self, entity: Entity) -> DataFrame:
        table = self._tables[entity]
        extracted = self._source.extract(entity).selectExpr(
            "*", "updated_at AS source_updated_at"
        )
        with_audit = extracted.withColumns(
            dict.fromkeys(("changed_by", "changed_in"), F.lit(None))
        )
        incoming = conform_to_schema(with_audit, table.layout.columns)
        if not table.exists():
            return incoming

        old, new = F.col("old"), F.col("new")
        is_newer = old.isNull() | (new["updated_at"] > old["source_updated_at"])
        is_newly_deleted = is_flag_set("new.is_deleted") & ~is_flag_set(
            "old.is_deleted"
        )
        keep_local = old["changed_by"].isNotNull() & ~is_newly_deleted

        def merge_column(name: str) -> Column:
            use_source = (
                is_newer & ~keep_local if name in _LOCALLY_MANAGED_COLUMNS else is_newer
            )
            return F.when(use_source, new[name]).otherwise(old[name]).alias(name)

        joined = align_by_key(entity.key, old=table.read(), new=incoming)
        return materialize_if_large(
            joined.select(*map(merge_column, table.layout.columns))
        )


def run_lifecycle(
    working_copy: WorkingCopy,
    requests: DataFrame,
    blocked_at: datetime,
    rules: Sequence[Rule] = PAYOUT_RULES,
) -> dict[Entity, DataFrame]:
    """Apply all requests and fraud blocks. Closures run first, so closed cards are not blocked."""
    working_copy.close_or_block_cards(
        requests.filter(F.col("request_type") == "close_card")
    )
    working_copy.close_accounts(requests)
    working_copy.close_customers(requests)
    working_copy.retire_terminals(requests)
    working_copy.close_or_block_cards(
        requests.filter(F.col("request_type") == "block_card")
    )
    working_copy.block_flagged_cards(blocked_at, rules)
    return working_copy.store()
