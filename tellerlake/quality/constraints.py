"""Validate source database constraints on table snapshots taken at different times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.dimensions import Dimensions
from tellerlake.functions.predicates import has_valid_currency
from tellerlake.functions.text import join_matching_names
from tellerlake.operators.lookup import lookup_join
from tellerlake.operators.rows import named_struct, union_all, unpivot_records
from tellerlake.operators.skew import materialize_if_large
from tellerlake.warehouse import Warehouse, tables
from tellerlake.warehouse.table import Table

# Values allowed by the source database (exact, case-sensitive match).
ACCOUNT_AND_CARD_STATUSES = ("active", "blocked", "closed")
TRANSACTION_TYPES = ("atm_withdrawal", "atm_deposit")
TRANSACTION_STATUSES = ("approved", "declined", "reversed")


def with_rejection_reasons(
    transactions: DataFrame, cards: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Add ``reasons``, listing every check a transaction fails, or null if it is valid."""
    rejection_rules = {
        "unknown_card": _is_dangling("card_id"),
        "unknown_terminal": _is_dangling("terminal_id"),
        "bad_amount": F.col("amount") <= 0,
        "bad_currency": ~has_valid_currency(),
    }
    joined_df = _with_transaction_references(transactions, cards, terminals)
    return joined_df.select(
        *transactions.columns, join_matching_names(rejection_rules).alias("reasons")
    )


def quarantine_invalid(
    warehouse: Warehouse,
    transactions: DataFrame,
    cards: DataFrame,
    terminals: DataFrame,
) -> Table:
    """Overwrite the quarantine and clean transaction tables, and return the quarantine table."""
    validated_df = materialize_if_large(
        with_rejection_reasons(transactions, cards, terminals)
    )
    quarantine = warehouse[tables.QUARANTINE].replace(
        validated_df.filter(F.isnotnull("reasons"))
    )
    warehouse[tables.CLEAN_TRANSACTIONS].replace(
        validated_df.filter(F.isnull("reasons"))
    )
    return quarantine


def count_violations(transactions: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the number of rows checked and the number of violations for each rule."""
    accounts = dimensions.accounts
    cards = dimensions.cards
    terminals = dimensions.terminals
    has_invalid_status = ~F.col("status").isin(*ACCOUNT_AND_CARD_STATUSES)
    return union_all(
        [
            _count_rule_violations(
                _with_reference(
                    accounts, dimensions.customers, "customer_id", "account_id"
                ),
                {
                    "account_customer": _is_dangling("customer_id"),
                    "account_status": has_invalid_status,
                },
            ),
            _count_rule_violations(
                _with_reference(cards, accounts, "account_id", "card_id"),
                {
                    "card_account": _is_dangling("account_id"),
                    "card_status": has_invalid_status,
                },
            ),
            _count_rule_violations(
                _with_transaction_references(transactions, cards, terminals),
                {
                    "txn_card": _is_dangling("card_id"),
                    "txn_terminal": _is_dangling("terminal_id"),
                    "txn_type": ~F.col("txn_type").isin(*TRANSACTION_TYPES),
                    "txn_status": ~F.col("status").isin(*TRANSACTION_STATUSES),
                    "txn_currency": ~has_valid_currency(),
                },
            ),
            _count_duplicate_values(accounts, "account_number"),
            _count_duplicate_values(cards, "card_number"),
            _count_duplicate_values(terminals, "terminal_code"),
        ]
    )


def _with_reference(
    df: DataFrame,
    parent_df: DataFrame,
    key: str,
    primary_key: str,
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    parent_keys = parent_df.select(key, F.lit(True).alias(f"_found_{key}"))
    return lookup_join(
        df, parent_keys, key, spread_by=primary_key, sampled_from=sampled_from
    )


def _with_transaction_references(
    transactions: DataFrame, cards: DataFrame, terminals: DataFrame
) -> DataFrame:
    with_card_df = _with_reference(transactions, cards, "card_id", "txn_id")
    return _with_reference(
        with_card_df, terminals, "terminal_id", "txn_id", transactions
    )


def _is_dangling(key: str) -> Column:
    return F.col(key).isNotNull() & F.col(f"_found_{key}").isNull()


def _count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    violation_counts = [
        F.count_if(is_violated).alias(name) for name, is_violated in rules.items()
    ]
    counts_df = df.agg(F.count("*").alias("checked"), *violation_counts)
    rule_results = [
        named_struct(rule_name=name, checked=F.col("checked"), violations=F.col(name))
        for name in rules
    ]
    return unpivot_records(counts_df, rule_results)


def _count_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    occurrences = F.col("count")
    value_counts = df.groupBy(column).count()
    return value_counts.agg(
        F.lit(column).alias("rule_name"),
        F.zeroifnull(F.sum(occurrences)).alias("checked"),
        F.zeroifnull(F.sum(F.when(occurrences > 1, occurrences))).alias("violations"),
    )
