"""Column predicates for the bank's transaction types and entity statuses."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types and statuses, including legacy values. Matching ignores case but not whitespace.
WITHDRAWAL_TYPES = ("CASH_OUT", "ATM_WITHDRAWAL", "CASH_WITHDRAWAL")
DEPOSIT_TYPES = ("ATM_DEPOSIT",)
SUCCESS_STATUSES = ("SUCCESS", "APPROVED")
DECLINED_STATUSES = ("DECLINED",)

# Card statuses in which no transaction should be attempted.
INACTIVE_CARD_STATUSES = ("BLOCKED", "CLOSED")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Check whether a column matches any of the given values, ignoring case."""
    return F.upper(column).isin([value.upper() for value in values])


def is_withdrawal(types: Iterable[str] = WITHDRAWAL_TYPES) -> Column:
    """Check whether a transaction is a cash withdrawal."""
    return is_one_of("txn_type", types)


def is_deposit() -> Column:
    """Check whether a transaction is a cash deposit."""
    return is_one_of("txn_type", DEPOSIT_TYPES)


def is_successful(statuses: Iterable[str] = SUCCESS_STATUSES) -> Column:
    """Check whether a transaction succeeded."""
    return is_one_of("status", statuses)


def is_declined() -> Column:
    """Check whether a transaction was declined, as opposed to approved or reversed."""
    return is_one_of("status", DECLINED_STATUSES)


def is_flag_set(column: str) -> Column:
    """Check whether a boolean or 0/1 flag is set, treating null as false."""
    return F.col(column).cast("boolean").eqNullSafe(True)


def is_active() -> Column:
    """Check whether an account or card has the exact status ``active`` and is not deleted."""
    return (F.col("status") == "active") & ~is_flag_set("is_deleted")


def is_inactive_card(
    status_col: str, deleted_col: str, statuses: Iterable[str] = INACTIVE_CARD_STATUSES
) -> Column:
    """Check whether a card is blocked, closed or deleted, based on the given columns."""
    return is_one_of(status_col, statuses) | is_flag_set(deleted_col)


def is_in_service() -> Column:
    """Check whether a terminal is working and not deleted."""
    return is_flag_set("is_working") & ~is_flag_set("is_deleted")


def has_valid_currency() -> Column:
    """Check whether ``currency_code`` is exactly three uppercase ASCII letters."""
    return F.col("currency_code").rlike(r"^[A-Z]{3}\z")
