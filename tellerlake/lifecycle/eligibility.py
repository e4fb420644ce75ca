"""Eligibility rules for using accounts and cards and for closing customers.

An account or card is active if its status is exactly ``active`` and it is not deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.predicates import is_active, is_flag_set
from tellerlake.operators.lookup import lookup_join


def get_eligible_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the active accounts whose customer exists and is not deleted."""
    non_deleted_customers = customers.filter(~is_flag_set("is_deleted"))
    cities = non_deleted_customers.select(
        "customer_id", F.col("city").alias("customer_city")
    )
    active = accounts.filter(is_active())
    return lookup_join(
        active, cities, "customer_id", "inner", spread_by="account_id"
    ).select(
        "account_id",
        "account_number",
        "customer_id",
        "currency_code",
        "daily_transfer_limit",
        "customer_city",
    )


def get_eligible_cards(
    cards: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the active cards that belong to eligible accounts."""
    eligible = get_eligible_accounts(accounts, customers)
    joined = lookup_join(
        cards.filter(is_active()), eligible, "account_id", "inner", spread_by="card_id"
    )
    return joined.select(
        "card_id", "card_number", "account_id", "customer_id", "currency_code"
    )


def with_account_counts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add total (``account_cnt``) and active (``live_account_cnt``) account counts per customer."""
    counts = accounts.groupBy("customer_id").agg(
        F.count("*").alias("account_cnt"),
        F.count_if(is_active()).alias("live_account_cnt"),
    )
    joined = customers.join(counts, "customer_id", "left")
    return joined.fillna(0, ["account_cnt", "live_account_cnt"])


def get_closable_customers(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the non-deleted customers with no active account."""
    return (
        with_account_counts(customers.filter(~is_flag_set("is_deleted")), accounts)
        .filter(F.col("live_account_cnt") == 0)
        .select("customer_id", "full_name", "account_cnt")
    )
