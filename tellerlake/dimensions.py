"""Star join of transactions to the card, account, customer and terminal dimensions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.lookup import resolve_foreign_key
from tellerlake.operators.skew import is_broadcastable, materialize_if_large
from tellerlake.schemas import DIMENSIONS
from tellerlake.warehouse import Warehouse, tables


@dataclass(frozen=True, eq=False)
class Dimensions:
    """The four dimension tables, read from the source or from any warehouse layer."""

    customers: DataFrame
    accounts: DataFrame
    cards: DataFrame
    terminals: DataFrame

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> Dimensions:
        """Read the dimensions from the raw layer. All of them must already be loaded."""
        warehouse.require(*[tables.RAW[entity] for entity in DIMENSIONS])
        return cls(*[warehouse[tables.RAW[entity]].read() for entity in DIMENSIONS])

    def card_owners(self) -> DataFrame:
        """Join cards to accounts and customers, with nulls from the first unmatched key onward."""
        customers = self.customers.select(
            "customer_id", F.col("city").alias("customer_city")
        )
        accounts = self.accounts.select("account_id", "account_number", "customer_id")
        cards = self.cards.select("card_id", "card_number", "account_id")
        customer_accounts = resolve_foreign_key(
            accounts, customers, "customer_id", spread_by="account_id"
        )
        return resolve_foreign_key(
            cards, customer_accounts, "account_id", spread_by="card_id"
        )

    def describe(
        self,
        transactions: DataFrame,
        repartition: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Enrich transactions with dimension columns. Unmatched foreign keys are set to null.

        Cards, accounts and customers are pre-joined, so transactions go through two joins instead
        of four. If the terminal join needs a shuffle, it runs first, while rows are still narrow.
        If terminals can be broadcast, they are joined last to avoid shuffling ``terminal_city``.

        Args:
            repartition: Optional function that applies the output partitioning after the card join.
        """
        terminals = self.terminals.select(
            "terminal_id", F.col("city").alias("terminal_city")
        )
        terminals, owners = materialize_if_large(terminals), self.card_owners()

        def join_terminals(df: DataFrame) -> DataFrame:
            return resolve_foreign_key(df, terminals, "terminal_id", spread_by="txn_id")

        def join_owners(df: DataFrame) -> DataFrame:
            df = resolve_foreign_key(
                df, owners, "card_id", spread_by="txn_id", sampled_from=transactions
            )
            return repartition(df) if repartition else df

        return (
            join_terminals(join_owners(transactions))
            if is_broadcastable(terminals)
            else join_owners(join_terminals(transactions))
        )
