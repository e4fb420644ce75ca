"""Apply close, block and retire requests. Rows are updated or soft-deleted, never removed.

Each function returns the full updated table, with ``changed`` set on the rows it modified.
Only active rows can change, so applying requests is idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.predicates import is_in_service, is_active, is_flag_set
from tellerlake.lifecycle.eligibility import (
    get_eligible_accounts,
    get_eligible_cards,
    with_account_counts,
)
from tellerlake.operators.lookup import lookup_join
from tellerlake.operators.ranking import earliest
from tellerlake.operators.rows import update_where

_REQUEST_ORDER_COLUMNS = ("requested_at", "request_id")


def close_eligible_accounts(
    requests: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Close the requested accounts that are eligible, each as of its earliest request."""
    request_times = _get_first_request_times(requests, "close_account", "account_id")
    closures = request_times.join(
        get_eligible_accounts(accounts, customers), "account_id", "semi"
    )
    return _close_by_account(accounts, closures, "account_id")


def close_cards_for_accounts(closed_accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Cascade account closures to their active cards, using each account's ``closed_at``."""
    closures = closed_accounts.select(
        "account_id", F.col("closed_at").alias("requested_at")
    )
    return _close_by_account(cards, closures, "card_id")


def close_or_block_cards(
    requests: DataFrame, cards: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Apply the earliest valid request for each active card. Only eligible cards can be closed."""
    is_close_request = F.col("request_type") == "close_card"
    is_block_request = F.col("request_type") == "block_card"
    candidates = requests.select(
        "card_id", "request_type", *_REQUEST_ORDER_COLUMNS
    ).dropna()
    closures = earliest(
        candidates.filter(is_close_request), ["card_id"], _REQUEST_ORDER_COLUMNS
    )
    valid_closures = closures.join(
        get_eligible_cards(cards, accounts, customers), "card_id", "semi"
    )
    valid_requests = valid_closures.unionByName(candidates.filter(is_block_request))

    closed_values = _closed_values()
    blocked_values = _blocked_values(F.col("requested_at"))
    updates = {
        name: F.when(is_close_request, value).otherwise(
            blocked_values.get(name, F.col(name))
        )
        for name, value in closed_values.items()
    }
    joined = cards.join(
        earliest(valid_requests, ["card_id"], _REQUEST_ORDER_COLUMNS), "card_id", "left"
    )
    updated = update_where(joined, _is_requested() & is_active(), updates)
    return updated.select(*cards.columns, "changed")


def block_cards(cards: DataFrame, alerts: DataFrame, blocked_at: datetime) -> DataFrame:
    """Block the active cards whose ``card_id`` appears in ``alerts``."""
    flagged_ids = alerts.select("card_id", F.lit(True).alias("is_flagged")).distinct()
    joined = cards.join(flagged_ids, "card_id", "left")
    updated = update_where(
        joined, F.col("is_flagged") & is_active(), _blocked_values(blocked_at)
    )
    return updated.drop("is_flagged")


def close_customers(
    requests: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Soft-delete the requested customers with no active account and add an ``outcome`` column."""
    request_times = _get_first_request_times(requests, "close_customer", "customer_id")
    outcome = (
        F.when(~_is_requested(), "not_requested")
        .when(is_flag_set("is_deleted"), "already_deleted")
        .when(F.col("live_account_cnt") > 0, "refused")
        .otherwise("closed")
    )
    with_outcome = (
        with_account_counts(customers, accounts)
        .join(request_times, "customer_id", "left")
        .withColumn("outcome", outcome)
    )
    updates = {"is_deleted": True, "updated_at": F.col("requested_at")}
    updated = update_where(with_outcome, F.col("outcome") == "closed", updates)
    return updated.select(*customers.columns, "changed", "outcome")


def take_out_of_service(requests: DataFrame, terminals: DataFrame) -> DataFrame:
    """Retire the requested terminals that are working and not deleted."""
    request_times = _get_first_request_times(requests, "retire_terminal", "terminal_id")
    joined = terminals.join(request_times, "terminal_id", "left")
    updates = {
        "is_working": False,
        "is_deleted": True,
        "updated_at": F.col("requested_at"),
    }
    return update_where(joined, _is_requested() & is_in_service(), updates).drop(
        "requested_at"
    )


def _close_by_account(df: DataFrame, closures: DataFrame, key: str) -> DataFrame:
    joined = lookup_join(df, closures, "account_id", spread_by=key)
    updated = update_where(joined, _is_requested() & is_active(), _closed_values())
    return updated.select(*df.columns, "changed")


def _get_first_request_times(
    requests: DataFrame, request_type: str, key: str
) -> DataFrame:
    matching_requests = requests.filter(F.col("request_type") == request_type)
    return matching_requests.groupBy(key).agg(
        F.min("requested_at").alias("requested_at")
    )


def _is_requested() -> Column:
    return F.col("requested_at").isNotNull()


def _closed_values() -> dict[str, object]:
    closed_at = F.col("requested_at")
    return {
        "status": "closed",
        "is_deleted": True,
        "closed_at": closed_at,
        "updated_at": closed_at,
    }


def _blocked_values(blocked_at: Column | datetime) -> dict[str, object]:
    return {"status": "blocked", "is_deleted": False, "updated_at": blocked_at}
