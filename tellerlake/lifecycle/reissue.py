"""Generate sequential replacement numbers for blocked cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.predicates import is_active, is_flag_set
from tellerlake.operators.ordered import running_sum, scan_groups
from tellerlake.operators.rows import repeat_rows
from tellerlake.session import materialize

CARD_NUMBER_LENGTH = 16


def generate_replacement_cards(
    cards: DataFrame, accounts: DataFrame, prefix: str = "98", first_serial: int = 1
) -> DataFrame:
    """Assign gapless new numbers to the blocked cards of active accounts, ordered by account."""
    blocked_cards = cards.filter(
        (F.col("status") == "blocked") & ~is_flag_set("is_deleted")
    )
    counts = (
        blocked_cards.groupBy("account_id")
        .agg(F.count("*").alias("needed"))
        .join(accounts.filter(is_active()), "account_id", "semi")
    )
    totals = scan_groups(
        materialize(counts), [], ["account_id"], total=running_sum(F.col("needed"))
    )
    serial_no = F.col("total") - F.col("needed") + F.col("slot") + (first_serial - 1)
    padded_serial = F.lpad(
        serial_no.cast("string"), CARD_NUMBER_LENGTH - len(prefix), "0"
    )
    return repeat_rows(totals, times="needed", number="slot").select(
        "account_id",
        F.col("slot").cast("int"),
        serial_no.alias("serial_no"),
        F.concat(F.lit(prefix), padded_serial).alias("new_card_number"),
    )
