"""String helpers for normalizing contact details and listing matched conditions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def phone_digits(phone: Column | str) -> Column:
    """Return the digits of a phone number, or null if it has none."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or null if none are."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))
