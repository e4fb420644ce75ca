"""The three fraud rules. Each raises at most one alert per card, for its first hit.

Timestamps are truncated to whole seconds, and a card's withdrawals are ordered by second, then ID.
A withdrawal's forward window contains itself and subsequent withdrawals up to ``window_seconds`` later.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.cdc.card_history import with_card_state
from tellerlake.functions import predicates
from tellerlake.functions.times import utc_date
from tellerlake.operators.forward_window import WindowCount, events_near, forward_counts
from tellerlake.operators.lookup import resolve_foreign_key
from tellerlake.operators.ranking import earliest
from tellerlake.operators.rows import union_all
from tellerlake.operators.skew import is_broadcastable, materialize_if_large
from tellerlake.session import run_concurrently

TXN_ORDER_COLUMNS = ("second", "txn_id")
"""The sort key for a card's transactions."""


def with_epoch_second(transactions: DataFrame) -> DataFrame:
    """Add a ``second`` column with the transaction time in whole epoch seconds."""
    return transactions.withColumn("second", F.unix_seconds("txn_ts"))


@dataclass(frozen=True, eq=False)
class Evidence:
    """The input DataFrames for the fraud rules.

    Attributes:
        transactions: Transactions from the source, a stream or the fact table.
        cards: The known cards. Unknown cards raise no alerts.
        terminals: The known terminals. Unknown terminal IDs are treated as null. None if they
            are already null, as in the fact table.
        card_changes: Card changes or versions. Only required by the blocked-card rule.
    """

    transactions: DataFrame
    cards: DataFrame
    terminals: DataFrame | None
    card_changes: DataFrame | None = None

    def at_known_terminals(self, df: DataFrame) -> DataFrame:
        """Set ``terminal_id`` to null where the terminal is unknown."""
        if self.terminals is None:
            return df
        terminal_ids = self.terminals.select("terminal_id")
        sample_source = self.transactions
        return resolve_foreign_key(
            df,
            terminal_ids,
            "terminal_id",
            spread_by="txn_id",
            sampled_from=sample_source,
        )


@dataclass(frozen=True, kw_only=True)
class Rule(ABC):
    """A pattern in a short window of one card's withdrawals. Adding rows never invalidates a hit.

    Attributes:
        carried: Extra columns to pass through to an alert from its first transaction.
    """

    fraud_type: ClassVar[str]
    details: ClassVar[tuple[str, ...]] = ()
    needs_card_changes: ClassVar[bool] = False

    window_seconds: int
    withdrawal_types: tuple[str, ...] = predicates.WITHDRAWAL_TYPES
    success_statuses: tuple[str, ...] = predicates.SUCCESS_STATUSES
    carried: tuple[str, ...] = ()

    def concerns(self) -> Column:
        """Return a predicate that selects the transactions relevant to this rule."""
        has_required_fields = predicates.all_of(
            F.col(name).isNotNull() for name in ("card_id", "txn_ts", "status")
        )
        return has_required_fields & predicates.is_withdrawal(self.withdrawal_types)

    @abstractmethod
    def hits(self, evidence: Evidence) -> DataFrame:
        """Return every withdrawal whose forward window matches the pattern."""

    def alerts(self, evidence: Evidence) -> DataFrame:
        """Return an alert for the first hit of each known card."""
        detail_columns = (*self.details, *self.carried)
        hits = self.hits(evidence).select(
            "card_id", *TXN_ORDER_COLUMNS, "terminal_id", *detail_columns
        )
        first_hits = earliest(hits, ["card_id"], TXN_ORDER_COLUMNS)
        fraud_ts = F.timestamp_seconds("second")
        return (
            evidence.at_known_terminals(first_hits)
            .join(evidence.cards.select("card_id", "card_number"), "card_id")
            .select(
                "card_id",
                "card_number",
                utc_date(fraud_ts).alias("fraud_dt"),
                fraud_ts.alias("fraud_ts"),
                F.col("txn_id").alias("fraud_txn_id"),
                "terminal_id",
                *detail_columns,
                F.lit(self.fraud_type).alias("fraud_type"),
            )
        )

    def _is_successful(self) -> Column:
        return predicates.is_successful(self.success_statuses)

    def _withdrawals(
        self, transactions: DataFrame, *columns: Column | str
    ) -> DataFrame:
        relevant_txns = with_epoch_second(transactions.filter(self.concerns()))
        return relevant_txns.select(
            "card_id", *TXN_ORDER_COLUMNS, "terminal_id", *self.carried, *columns
        )


@dataclass(frozen=True, kw_only=True)
class RapidWithdrawals(Rule):
    """A burst of successful withdrawals at multiple terminals, suggesting a cloned-card cash-out."""

    fraud_type = "rapid_withdrawals"

    window_seconds: int = 1200
    min_withdrawals: int = 4
    min_terminals: int = 3

    def concerns(self) -> Column:
        return super().concerns() & self._is_successful()

    def hits(self, evidence: Evidence) -> DataFrame:
        return self.bursts(evidence).filter(self.is_hit())

    def is_hit(self) -> Column:
        """Return a predicate that checks the :meth:`counts` columns against the thresholds."""
        withdrawal_count, terminal_count = map(F.col, self.counts())
        return (withdrawal_count >= self.min_withdrawals) & (
            terminal_count >= self.min_terminals
        )

    def counts(self) -> dict[str, WindowCount]:
        """Return this rule's two count specs, keyed by column names that include the window length."""
        seconds = self.window_seconds
        return {
            f"withdrawals_in_{seconds}": WindowCount(seconds),
            f"terminals_in_{seconds}": WindowCount(seconds, distinct="terminal_id"),
        }

    def bursts(self, evidence: Evidence, *variants: RapidWithdrawals) -> DataFrame:
        """Return the withdrawals in windows that meet the minimum row count, with their counts.

        Args:
            variants: Rules with other thresholds, whose counts are computed in the same shuffle.
        """
        rules = (self, *variants)
        withdrawals = self._withdrawals(evidence.transactions)
        return forward_counts(
            evidence.at_known_terminals(withdrawals),
            "card_id",
            TXN_ORDER_COLUMNS,
            {
                name: count_spec
                for rule in rules
                for name, count_spec in rule.counts().items()
            },
            min_rows=min(rule.min_withdrawals for rule in rules),
            sampled_from=withdrawals,
        )

    def windows(self, transactions: DataFrame) -> DataFrame:
        """Count the rows and distinct terminals in each successful withdrawal's forward window."""
        count_specs = dict(zip(("window_cnt", "terminal_cnt"), self.counts().values()))
        window_counts = forward_counts(
            self._withdrawals(transactions), "card_id", TXN_ORDER_COLUMNS, count_specs
        )
        return window_counts.select("txn_id", "card_id", *count_specs)


@dataclass(frozen=True, kw_only=True)
class BlockedCardAttempts(Rule):
    """Repeated failed withdrawals with a card that was blocked, closed or deleted at the time."""

    fraud_type = "blocked_card_attempts"
    details = ("card_status_at_txn",)
    needs_card_changes = True

    window_seconds: int = 600
    min_attempts: int = 3
    inactive_statuses: tuple[str, ...] = predicates.INACTIVE_CARD_STATUSES

    def concerns(self) -> Column:
        return super().concerns() & ~self._is_successful()

    def hits(self, evidence: Evidence) -> DataFrame:
        if evidence.card_changes is None:
            raise ValueError("The blocked-card rule needs the card changes")
        failed_withdrawals = materialize_if_large(
            self._withdrawals(evidence.transactions, "txn_ts")
        )
        was_inactive = predicates.is_inactive_card(
            "card_status_at_txn", "card_is_deleted", self.inactive_statuses
        )
        attempts = with_card_state(failed_withdrawals, evidence.card_changes).filter(
            was_inactive
        )
        count_specs = {"attempts": WindowCount(self.window_seconds)}
        window_counts = forward_counts(
            materialize_if_large(attempts),
            "card_id",
            TXN_ORDER_COLUMNS,
            count_specs,
            min_rows=self.min_attempts,
        )
        return window_counts.filter(F.col("attempts") >= self.min_attempts)


@dataclass(frozen=True, kw_only=True)
class AmountProbe(Rule):
    """Small card-testing withdrawals and a large successful one in the same window, in any order."""

    fraud_type = "amount_probe"

    window_seconds: int = 600
    min_small: int = 3
    small_up_to: Decimal = Decimal(10)
    large_from: Decimal = Decimal(5000)

    def hits(self, evidence: Evidence) -> DataFrame:
        requires_extra_row = self.large_from > self.small_up_to
        withdrawals = self._by_size(evidence.transactions)
        if self.min_small > 0 and not is_broadcastable(withdrawals):
            # Prefiltering is safe because every row in a hit's window is near a small withdrawal.
            small_withdrawals = self._withdrawals(
                evidence.transactions.filter(self._is_tiny())
            )
            candidates = events_near(
                withdrawals, small_withdrawals, "card_id", "second", self.window_seconds
            )
            withdrawals = materialize_if_large(candidates)
        window_counts = self._count(withdrawals, self.min_small + requires_extra_row)
        return window_counts.filter(
            (F.col("small_cnt") >= self.min_small) & (F.col("large_cnt") > 0)
        )

    def windows(self, transactions: DataFrame) -> DataFrame:
        """Count small withdrawals and flag a large successful one in each forward window."""
        has_large = (F.col("large_cnt") > 0).alias("has_big")
        window_counts = self._count(self._by_size(transactions))
        return window_counts.select("txn_id", "card_id", "small_cnt", has_large)

    def _is_tiny(self) -> Column:
        return F.col("amount") <= self.small_up_to

    def _by_size(self, transactions: DataFrame) -> DataFrame:
        return self._withdrawals(
            transactions,
            self._is_tiny().alias("is_tiny"),
            ((F.col("amount") >= self.large_from) & self._is_successful()).alias(
                "is_large"
            ),
        )

    def _count(self, withdrawals: DataFrame, min_rows: int = 1) -> DataFrame:
        count_specs = {
            "small_cnt": WindowCount(self.window_seconds, where=F.col("is_tiny")),
            "large_cnt": WindowCount(self.window_seconds, where=F.col("is_large")),
        }
        return forward_counts(
            withdrawals, "card_id", TXN_ORDER_COLUMNS, count_specs, min_rows=min_rows
        )


DEFAULT_RULES = (RapidWithdrawals(), BlockedCardAttempts(), AmountProbe())

PAYOUT_RULES = (RapidWithdrawals(), AmountProbe())
"""The rules that flag cards that can still withdraw cash and should therefore be blocked."""


def build_rules(overrides: Mapping[str, Mapping[str, object]]) -> list[Rule]:
    """Return the default rules with field overrides applied, keyed by fraud type."""
    unknown_types = set(overrides) - {rule.fraud_type for rule in DEFAULT_RULES}
    if unknown_types:
        raise ValueError(f"No such rule: {', '.join(sorted(unknown_types))}")
    return [
        replace(rule, **overrides.get(rule.fraud_type, {})) for rule in DEFAULT_RULES
    ]


def all_alerts(evidence: Evidence, rules: Iterable[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return the union of the given rules' alerts."""
    tasks = (partial(rule.alerts, evidence) for rule in rules)
    return union_all(run_concurrently(evidence.transactions.sparkSession, tasks))
