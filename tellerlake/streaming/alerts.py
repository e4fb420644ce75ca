"""Streaming jobs that maintain the fraud alerts and the daily mart.

They apply the same rules as the batch jobs, limited to the cards and time ranges affected by each
micro-batch. A late-arriving row can create, shift or retract an alert.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.cdc.card_history import (
    parse_card_changes,
    merge_into_history,
    parse_status_changes,
)
from tellerlake.cdc.envelope import CARD_EVENTS, TRANSACTION_EVENTS, parse_events
from tellerlake.cdc.transactions import last_forms, parse_transaction_images
from tellerlake.fraud.mart import (
    EvidenceStore,
    rebuild_mart,
    revise_alerts,
    get_affected_cards,
)
from tellerlake.fraud.rules import DEFAULT_RULES, Evidence, Rule
from tellerlake.operators.rows import union_all
from tellerlake.schemas import MESSAGE_KEY
from tellerlake.session import materialize, run_concurrently
from tellerlake.streaming.job import StreamJob
from tellerlake.warehouse import Warehouse, tables
from tellerlake.warehouse.table import Table
from tellerlake.warehouse.version import Progress

ReferenceDataReader = Callable[[], Sequence[DataFrame]]
"""Returns the card and terminal reference data. Called once per micro-batch."""


def alert_stream(
    warehouse: Warehouse,
    rule: Rule,
    read_reference_data: ReferenceDataReader,
    transactions: DataFrame,
    messages: DataFrame | None = None,
) -> StreamJob:
    """Build a job that maintains one rule's alerts from a transaction stream.

    Args:
        messages: The CDC stream, required if the rule needs card changes. Both streams share one
            checkpoint, and either may run ahead of the other.
    """
    if rule.needs_card_changes and messages is None:
        raise ValueError(
            f"The rule {rule.fraud_type} needs the stream of change messages"
        )
    withdrawals = warehouse[tables.LIVE_WITHDRAWALS[rule.fraud_type]]
    card_changes = warehouse[tables.LIVE_CARD_CHANGES]

    def apply_batch(batch: DataFrame, progress: Progress) -> None:
        reference_data = read_reference_data()
        new_withdrawals = batch.filter(F.col("txn_id").isNotNull())
        new_changes = parse_status_changes(batch) if rule.needs_card_changes else None
        steps = [
            partial(
                materialize,
                get_affected_cards(new_withdrawals, card_changes=new_changes),
            ),
            partial(withdrawals.append, new_withdrawals, progress),
        ]
        if rule.needs_card_changes:
            steps.append(partial(card_changes.append, new_changes, progress))
        affected_cards, *_ = run_concurrently(warehouse.spark, steps)
        evidence_store = _build_archive(withdrawals, card_changes, reference_data)
        revise_alerts(warehouse, rule, affected_cards, evidence_store, progress)

    streams = [transactions.filter(rule.concerns()).select(*withdrawals.layout.columns)]
    if rule.needs_card_changes:
        streams.append(messages.filter(CARD_EVENTS.has_topic()))
    return StreamJob(warehouse, rule.fraud_type, union_all(streams), apply_batch)


def fraud_mart_stream(
    warehouse: Warehouse,
    read_reference_data: ReferenceDataReader,
    messages: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that maintains all rules' alerts and the daily mart from the CDC stream alone."""
    run_parallel = partial(run_concurrently, warehouse.spark)
    transactions = warehouse[tables.LIVE_TRANSACTIONS]
    history = warehouse[tables.CARD_HISTORY]

    def apply_batch(batch: DataFrame, progress: Progress) -> None:
        reference_data = read_reference_data()
        parsed = (
            parse_transaction_images(parse_events(batch, TRANSACTION_EVENTS)),
            parse_card_changes(batch),
        )
        txn_images, card_changes = run_parallel(
            partial(materialize, df) for df in parsed
        )

        # A re-sent transaction also affects the card and time of its previous version. The append
        # supersedes that version, so persist the affected cards first in case of a replay.
        changelog = materialize(_build_changelog(transactions, txn_images))
        affected_cards = warehouse[tables.LIVE_TOUCHED_CARDS].replace(
            get_affected_cards(
                changelog.filter("in_force"),
                changelog.filter("in_force IS NULL"),
                card_changes,
            ),
            progress,
        )
        run_parallel(
            [
                partial(transactions.append, changelog, progress),
                partial(merge_into_history, history, card_changes, progress),
            ]
        )
        evidence_store = _build_archive(transactions, history, reference_data)
        run_parallel(
            partial(
                revise_alerts,
                warehouse,
                rule,
                affected_cards.read(),
                evidence_store,
                progress,
            )
            for rule in rules
        )
        rebuild_mart(warehouse)

    return StreamJob(warehouse, "fraud_mart", messages, apply_batch)


def _build_changelog(table: Table, txn_images: DataFrame) -> DataFrame:
    """Return newly current versions (``in_force`` true) and those they supersede (null)."""
    existing = table.read_matching(txn_images, ["txn_id"]).drop("in_force")
    latest = last_forms(existing.union(txn_images.select(*existing.columns)))
    version_key = ["txn_id", *MESSAGE_KEY]
    added = latest.join(existing, version_key, "anti").withColumn(
        "in_force", F.lit(True)
    )
    return union_all([added, existing.join(latest, version_key, "anti")])


def _build_archive(
    transactions: Table, card_changes: Table, reference_data: Sequence[DataFrame]
) -> EvidenceStore:
    return EvidenceStore(
        Evidence(transactions.read(), *reference_data, card_changes.read()),
        transactions.read_periods,
        partial(card_changes.read_matching, keys=["card_id"]),
    )
