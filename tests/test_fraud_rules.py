"""Edge cases for the three fraud rules. Each has one card's transactions and its first alert."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tellerlake.fraud import queries
from tellerlake.fraud.rules import (
    AmountProbe,
    BlockedCardAttempts,
    RapidWithdrawals,
    build_rules,
)
from tellerlake.schemas import CARD, CDC_MESSAGE, TERMINAL, TRANSACTION
from tests.support import bank
from tests.support.bank import Bank, at
from tests.support.compare import sorted_rows

UNKNOWN_TERMINAL = 99


def make_transactions(
    *time_terminal_pairs: tuple[float, int | None], **overrides
) -> list[dict]:
    return [
        {"seconds": seconds, "terminal_id": terminal_id, **overrides}
        for seconds, terminal_id in time_terminal_pairs
    ]


def amounts(*time_amount_pairs: tuple[float, int | str], **overrides) -> list[dict]:
    return [
        {"seconds": seconds, "amount": amount, **overrides}
        for seconds, amount in time_amount_pairs
    ]


def make_declined_transactions(*times: float) -> list[dict]:
    return [{"seconds": seconds, "status": "declined"} for seconds in times]


BURST = ((0, 1), (10, 2), (20, 3), (30, 1))
LATER_BURST = [(seconds + 5000, terminal_id) for seconds, terminal_id in BURST]

RAPID_USE_CASES = {
    "the last second counts": (
        make_transactions((0, 1), (400, 2), (800, 3), (1200, 1)),
        0,
    ),
    "one second too slow": (
        make_transactions((0, 1), (400, 2), (800, 3), (1201, 1)),
        None,
    ),
    "fractions are cut off": (
        make_transactions((0.2, 1), (400, 2), (800, 3), (1200.9, 1)),
        0,
    ),
    "two terminals": (make_transactions((0, 1), (10, 2), (20, 1), (30, 2)), None),
    "unknown terminals": (
        make_transactions((0, 1), (10, 2), (20, None), (30, UNKNOWN_TERMINAL)),
        None,
    ),
    "one is declined": (
        make_transactions(*BURST[:3]) + make_declined_transactions(30),
        None,
    ),
    "deposits": (make_transactions(*BURST, txn_type="atm_deposit"), None),
    "old spellings": (
        make_transactions(*BURST, txn_type="Cash_Out", status="Success"),
        0,
    ),
    "white space matters": (make_transactions(*BURST, status="approved "), None),
    "a lone use comes first": (make_transactions((0, 1), *LATER_BURST), 1),
    "two bursts": (make_transactions(*LATER_BURST, *BURST), 4),
    "ids order a second": (
        make_transactions((0.9, 1), (0.1, 2), (0.5, 3), (0.3, 1)),
        0,
    ),
}

PROBE_CASES = {
    "the limits count": (amounts((0, 5), (60, 10), (120, 10), (600, 5000)), 0),
    "large comes first": (amounts((0, 5000), (1, 1), (2, 0), (3, -1)), 0),
    "any row can start it": (amounts((0, 300), (1, 1), (2, 1), (3, 1), (4, 5000)), 0),
    "one second too slow": (amounts((0, 5), (1, 5), (2, 5), (601, 5000)), None),
    "a cent too much": (amounts((0, 5), (1, 5), (2, "10.01"), (3, 5000)), None),
    "large is declined": (
        amounts((0, 5), (1, 5), (2, 5)) + amounts((3, 5000), status="declined"),
        None,
    ),
    "small ones are declined": (
        amounts((0, 5), (1, 5), (2, 5), status="declined") + amounts((3, 5000)),
        0,
    ),
}

# These cards are active from second 0, blocked from 100, active from 2000 and deleted from 3000.
BLOCKED = {
    "both ends count": (make_declined_transactions(100, 300, 700), 0),
    "the first is too early": (make_declined_transactions(99, 300, 700), None),
    "one second too slow": (make_declined_transactions(100, 300, 701), None),
    "before any version": (make_declined_transactions(-3, -2, -1), None),
    "after the block is lifted": (make_declined_transactions(1999, 2000, 2001), None),
    "deleted": (make_declined_transactions(3000, 3001, 3002), 0),
    "one succeeds": (
        make_declined_transactions(100, 101) + make_transactions((102, 1)),
        None,
    ),
}


def create_source_data(source_dir, cases: dict) -> str:
    """Write source tables with one card per case and transaction IDs from ``card_id * 100``."""
    card_ids = range(len(cases))
    status_history = [(0, "active"), (100, "Blocked"), (2000, "active")]
    source_tables = {
        CARD: map(bank.card, card_ids),
        TERMINAL: map(bank.terminal, (1, 2, 3)),
        TRANSACTION: [
            bank.transaction(card_id * 100 + index, card_id, **row)
            for card_id, (rows, _) in enumerate(cases.values())
            for index, row in enumerate(rows)
        ],
        CDC_MESSAGE: [
            *[
                bank.card_deletion(card_id * 10 + 9, card_id, 3000)
                for card_id in card_ids
            ],
            *[
                bank.card_change(card_id * 10 + index, card_id, *change)
                for card_id in card_ids
                for index, change in enumerate(status_history)
            ],
        ],
    }
    return Bank(source_dir, source_tables).folder


def get_first_alerts_by_case(alerts, cases: dict) -> dict[str, int | None]:
    txn_id_by_card = dict(sorted_rows(alerts, "card_id", "fraud_txn_id"))
    return {
        name: txn_id_by_card[card_id] % 100 if card_id in txn_id_by_card else None
        for card_id, name in enumerate(cases)
    }


@pytest.mark.parametrize(
    ("detect", "cases"),
    [
        (queries.fraud_rapid_withdrawals, RAPID_USE_CASES),
        (queries.fraud_amount_probe, PROBE_CASES),
        (queries.fraud_blocked_card_attempts, BLOCKED),
    ],
)
def test_rules_flag_first_matching_transaction(spark, tmp_path, detect, cases):
    alerts = detect(spark, create_source_data(tmp_path, cases))
    assert get_first_alerts_by_case(alerts, cases) == {
        name: expected for name, (_, expected) in cases.items()
    }


@pytest.mark.parametrize(
    ("detect", "cases", "rule", "changed"),
    [
        (
            queries.fraud_rapid_withdrawals,
            RAPID_USE_CASES,
            RapidWithdrawals(
                window_seconds=1201, min_terminals=2, success_statuses=("approved",)
            ),
            {
                "one second too slow",
                "two terminals",
                "unknown terminals",
                "old spellings",
            },
        ),
        (
            queries.fraud_amount_probe,
            PROBE_CASES,
            AmountProbe(large_from=Decimal(5)),
            {"one second too slow", "large is declined"},
        ),
        (
            queries.fraud_blocked_card_attempts,
            BLOCKED,
            BlockedCardAttempts(min_attempts=2),
            {"the first is too early", "one second too slow", "one succeeds"},
        ),
    ],
)
def test_thresholds_are_configurable(spark, tmp_path, detect, cases, rule, changed):
    first_alerts = get_first_alerts_by_case(
        detect(spark, create_source_data(tmp_path, cases), rule=rule), cases
    )
    assert {
        name
        for name, (_, default_alert) in cases.items()
        if first_alerts[name] != default_alert
    } == changed


def test_overlapping_windows_merge_into_one_episode(spark, tmp_path):
    overlapping_burst = [(1200, 2), (2380, 1), (2390, 3), (2400, 1)]
    rows = make_transactions(*BURST[:3], *overlapping_burst, (3700, 1), *LATER_BURST)
    episodes = queries.fraud_episodes(
        spark, create_source_data(tmp_path, {"card": (rows, None)})
    )
    assert sorted_rows(episodes, "started_at", "ended_at", "txn_cnt") == [
        (at(0), at(2400), 7),
        (at(5000), at(5030), 4),
    ]


def test_build_rules_rejects_unknown_rules_and_thresholds():
    assert build_rules({"amount_probe": {"min_small": 2}})[2] == AmountProbe(
        min_small=2
    )
    with pytest.raises(ValueError, match="No such rule: probe"):
        build_rules({"probe": {}})
    with pytest.raises(TypeError, match="smallest"):
        build_rules({"amount_probe": {"smallest": 2}})
