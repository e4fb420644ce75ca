"""Query tests on small datasets with hand-calculated results, covering ties and boundary values."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

from tellerlake import catalog, schemas
from tellerlake.functions.times import END_OF_TIME
from tests.support import bank
from tests.support.bank import DAY, Bank, at, transaction
from tests.support.compare import sorted_rows
from tests.support.settings import LARGE_DATA_CONF, session_settings

TODAY, TOMORROW = at(0).date(), at(DAY).date()
MIDNIGHT = DAY // 2


@pytest.fixture
def result(spark, tmp_path):
    """Return a query runner that takes input tables keyed by their lowercase ``schemas`` names."""

    def run_query(query_name: str, *columns: str, **inputs) -> list[tuple]:
        tables = {
            getattr(schemas, table_name.upper()): rows
            for table_name, rows in inputs.items()
        }
        data_dir = Bank(tmp_path / query_name, tables).folder
        return sorted_rows(catalog.queries()[query_name](spark, data_dir), *columns)

    return run_query


def probe(
    card_id: int, seconds: float = 0, terminal_id: int = 1, span: int = 0
) -> list[dict]:
    """Build an amount probe: three small withdrawals, then a large one ``span`` seconds later."""
    small_txns = [
        transaction(10 * card_id + n, card_id, seconds, terminal_id, 10)
        for n in range(3)
    ]
    return [
        *small_txns,
        transaction(10 * card_id + 3, card_id, seconds + span, terminal_id, 5000),
    ]


def label(txn_id: int, is_fraud: int, seconds: int = 0) -> dict:
    return {"txn_id": txn_id, "is_fraud": is_fraud, "reviewed_at": at(seconds)}


def test_daily_fraud_counts_group_by_first_withdrawal_date(result):
    txns = (
        probe(1, MIDNIGHT - 0.5, span=600)
        + probe(2, MIDNIGHT)
        + probe(3, span=601)
        + probe(4)
    )
    counts = result("fraud_daily", transaction=txns, card=map(bank.card, [1, 2, 3]))
    assert counts == [(TODAY, "amount_probe", 1), (TOMORROW, "amount_probe", 1)]


def test_only_card_deactivation_counts_as_fraud_response(result):
    changes = [
        (1, 60, "blocked"),
        (1, 70, "closed"),
        (2, -5, "blocked"),
        (2, DAY, "blocked"),
    ]
    changes += [(3, 0, "active"), (3, 0, "BLOCKED")]
    cases = result(
        "fraud_response_times",
        transaction=[
            *probe(1),
            transaction(19, 1, 60),
            *probe(2),
            *probe(3),
            *probe(4),
        ],
        card=map(bank.card, [1, 2, 3, 4]),
        cdc_message=[
            bank.card_change(offset, *change) for offset, change in enumerate(changes)
        ],
    )
    assert cases == [
        (1, at(0), False, at(60), 60, 4),
        (2, at(0), True, None, None, 4),
        (3, at(0), False, at(0), 0, 0),
        (4, at(0), False, None, None, 4),
    ]


def test_compromised_terminals_use_one_to_thirty_day_lookback(result):
    txn_args = [
        (1, -30 * DAY, 1),
        (2, -DAY, 1),
        (1, -31 * DAY, 2),
        (1, 0, 2),
        (2, 0, 2),
    ]
    scores = result(
        "fraud_compromised_terminals",
        transaction=[transaction(n, *args) for n, args in enumerate(txn_args)],
        fraud_label=[label(3, 1), label(4, 0), label(4, 1)],
    )
    assert scores == [
        (1, 2, 2, 1, pytest.approx(2**0.5)),
        (2, 2, 0, 1, pytest.approx(-(2**0.5))),
    ]


def test_connector_outage_ends_at_next_healthy_probe(result):
    body = json.dumps({"connector": {"state": "RUNNING"}})
    probes = [
        {"polled_at": at(n), "connector": "cards", "http_status": status, "body": body}
        for n, status in enumerate([200, 500, None, 200, 503])
    ]
    assert result("connector_outages", connector_probe=probes * 2) == [
        ("cards", at(1), at(2), 2, at(3)),
        ("cards", at(4), at(4), 1, None),
    ]


def test_lag_alarm_requires_lag_above_threshold(result):
    offsets = [
        {
            "polled_at": at(n),
            "topic": "t",
            "kafka_partition": 0,
            "end_offset": end_offset,
        }
        for n, end_offset in enumerate([5001, 7000, 5000, 5001])
    ]
    episodes = result("lag_alarm_episodes", broker_offset=offsets * 2)
    assert episodes == [(at(0), at(1), 2, 7000, at(2)), (at(3), at(3), 1, 5001, None)]


def test_falling_amounts_require_strict_decrease_within_max_gap(result):
    attempts_by_card = {
        1: [(0.9, 900), (0.1, 800), (120, 700)],
        2: [(0, 900), (1, 900), (2, 700)],
        3: [(0, 900), (1, 800), (122, 700)],
    }
    txns = [
        transaction(
            10 * card_id + n,
            card_id,
            seconds,
            1,
            amount,
            "declined" if n < 2 else "approved",
        )
        for card_id, attempts in attempts_by_card.items()
        for n, (seconds, amount) in enumerate(attempts)
    ]
    alerts = result("fraud_falling_amounts", transaction=txns)
    assert alerts == [(10, 1, 1, at(0), 3, 900, 700, True)]


def test_risk_propagates_through_terminal_regardless_of_transaction_count(result):
    txn_args = [(1, 0, 7), (2, 0, 7), (2, 1, 7), (3, 0, 8), (4, 0, None)]
    scores = result(
        "fraud_risk_spread",
        transaction=[transaction(n, *args) for n, args in enumerate(txn_args)],
        fraud_label=[
            label(0, 0),
            label(0, 1),
            label(3, 1),
            label(3, 0, seconds=1),
            label(4, 1),
        ],
    )
    assert [row[1] for row in scores] == [1, 2, 3, 7, 8]
    assert [row[2] for row in scores] == pytest.approx([0.575, 0.425, 0, 0.5, 0])


def test_impossible_travel_flags_one_degree_of_longitude_in_under_445_seconds(result):
    terminals = [
        bank.terminal(n, latitude=Decimal(0), longitude=Decimal(n)) for n in (1, 2)
    ]
    txn_args = [(0, 1), (5, 3), (444, 2), (889, 1), (889, 2)]
    trips = result(
        "fraud_impossible_travel",
        transaction=[transaction(n, 1, *args) for n, args in enumerate(txn_args)],
        terminal=[*terminals, bank.terminal(3)],
    )
    distance_km = pytest.approx(111.195, abs=0.001)
    assert trips == [(2, 0, 1, 444, distance_km), (4, 3, 1, 0, distance_km)]


def test_terminal_ranking_cases_and_rule_quality_for_five_alerts(result):
    inputs = {
        "transaction": [
            row for card_id in range(1, 6) for row in probe(card_id, 0, min(card_id, 4))
        ],
        "card": [bank.card(card_id) for card_id in range(1, 6)],
        "terminal": [bank.terminal(terminal_id) for terminal_id in range(1, 5)],
        "fraud_label": [label(13, 1), label(23, 0), label(99, 1), label(404, 1)],
    }
    inputs["transaction"].append(transaction(99, card_id=9))
    ranking = result(
        "fraud_terminal_ranking", "rank_no", "terminal_id", "alert_cnt", **inputs
    )
    assert ranking == [(1, 4, 2), (2, 1, 1), (3, 2, 1)]
    columns = ("fraud_txn_id", "amount", "account_id", "rule_cnt")
    cases = result("fraud_alert_cases", *columns, **inputs)
    assert cases == [(10 * card_id, 10, None, 1) for card_id in range(1, 6)]
    assert result("fraud_rule_quality", **inputs)[1:3] == [
        ("any", 5, 1, 0.2, 0.5),
        ("blocked_card_attempts", 0, 0, None, 0),
    ]


def test_fraud_rings_link_cards_transitively_through_shared_terminals(result):
    card_ids = range(1, 121)
    linking_txns = [
        transaction(10 * n + 9, n, MIDNIGHT - (n != 100), n + 1) for n in card_ids
    ]
    rings = result(
        "fraud_rings",
        transaction=[
            *linking_txns,
            *[row for n in card_ids for row in probe(n, terminal_id=n)],
        ],
        card=map(bank.card, card_ids),
    )
    assert rings == [(n, 1, 100) if n <= 100 else (n, 101, 20) for n in card_ids]


def test_customers_are_linked_transitively_by_email_and_phone(result):
    linked = [
        bank.customer(
            n, email=f"{' A'[n % 2:]}{n // 2}@example.org", phone=f"+{(n + 1) // 2}"
        )
        for n in range(300)
    ]
    unlinked = [bank.customer(n, email=" ", phone="none") for n in (500, 501)]
    groups = result("linked_customers", customer=linked + unlinked)
    assert groups == [*[(n, 0, 300) for n in range(300)], (500, 500, 1), (501, 501, 1)]


def test_daily_limit_breach_requires_total_above_limit(result):
    txn_args = [(1, 0, 1, 3000), (2, 0, 1, 3000), (1, 0, 1, "0.01"), (1, 1, 1, 5)]
    txn_args.append((1, MIDNIGHT, 1, 6000))
    breaches = result(
        "daily_limit_breaches",
        transaction=[transaction(n, *args) for n, args in enumerate(txn_args)],
        card=map(bank.card, [1, 2]),
        account=[bank.account(1)],
    )
    assert breaches == [(1, TODAY, Decimal("6005.01"), 6000, 4, 2)]


def test_terminal_daily_cash_and_idle_days(result):
    txns = [transaction(1), transaction(2, status="declined")]
    txns.append(
        transaction(3, 1, 2 * DAY + MIDNIGHT, amount=30, txn_type="ATM_Deposit")
    )
    inputs = {"transaction": txns, "terminal": [bank.terminal(1)]}
    daily_cash = result(
        "terminal_daily_cash", "txn_dt", "txn_cnt", "running_net", **inputs
    )
    assert daily_cash == [(TODAY, 1, -100), (at(3 * DAY).date(), 1, -70)]
    daily_activity = [row[2:] for row in result("terminal_idle_days", **inputs)]
    assert daily_activity == [(2, 0), (0, 1), (0, 2), (1, 0)]


def test_active_closable_and_reissue_queries_select_eligible_records(result):
    inputs = {
        "customer": [
            bank.customer(1),
            bank.customer(2, is_deleted=True),
            bank.customer(3),
        ],
        "account": [
            bank.account(1),
            bank.account(2, 2),
            bank.account(3, 3, status="Active"),
        ],
        "card": [
            *map(bank.card, [1, 2, 3], [1, 2, 3]),
            *[
                bank.card(n, account_id, status="blocked")
                for n, account_id in ((4, 2), (5, 1), (6, 1))
            ],
        ],
    }
    assert result("active_accounts", "account_id", **inputs) == [(1,)]
    assert result("active_cards", "card_id", **inputs) == [(1,)]
    assert result("closable_customers", "customer_id", "account_cnt", **inputs) == [
        (3, 1)
    ]
    reissued = result(
        "reissue_card_numbers", "account_id", "slot", "serial_no", **inputs
    )
    assert reissued == [(1, 1, 1), (1, 2, 2), (2, 1, 3)]


def test_account_extracts_capture_untracked_update_late_row_and_hard_delete(result):
    first = [bank.account(n, extracted_at=at(0)) for n in (1, 2)]
    second = [bank.account(n, status="closed", extracted_at=at(1)) for n in (1, 3, 3)]
    missed_changes = result(
        "account_gate_losses", "account_id", "problem", account_extract=first + second
    )
    assert missed_changes == [(1, "stale"), (2, "removed"), (3, "missing")]
    versions = result("account_history_from_extracts", account_extract=first + second)
    assert [row[:3] for row in versions] == [
        (1, at(0), at(1)),
        (1, at(1), END_OF_TIME),
        (2, at(0), at(1)),
        (3, at(1), END_OF_TIME),
    ]


def test_cdc_events_with_equal_timestamps_are_ordered_by_offset(result):
    changes = [(0, "active"), (0, "blocked"), (MIDNIGHT, "closed")]
    messages = [
        bank.card_change(offset, 1, *change) for offset, change in enumerate(changes)
    ] * 2
    daily_status = result("card_status_daily", cdc_message=messages)
    assert daily_status == [(TODAY, "BLOCKED", 0, 1), (TOMORROW, "CLOSED", 0, 1)]
    columns = ("version_no", "old_value", "new_value")
    audit_rows = result("card_field_changes", *columns, cdc_message=messages)
    assert audit_rows == [(2, "active", "blocked"), (3, "blocked", "closed")]


def test_batch_and_stream_are_reconciled_over_overlapping_range(result):
    stream_txns = [
        transaction(2, amount="100.01", terminal_id=None),
        transaction(4),
        transaction(6),
    ]
    inputs = {
        "transaction": [transaction(n) for n in (1, 2, 5)],
        "cdc_message": [
            bank.transaction_event(n, row) for n, row in enumerate(stream_txns)
        ],
    }
    assert result("reconcile_transactions", **inputs) == [
        (2, "differs", "terminal_id,amount"),
        (4, "stream_only", None),
        (5, "batch_only", None),
    ]
    unified = result("transactions_unified", "txn_id", "amount", "origin", **inputs)
    assert unified[:3] == [(1, 100, "batch"), (2, 100, "both"), (4, 100, "stream")]


def test_dimension_loads_preserve_strings_historical_dates_and_nulls(result):
    birth_date = date(1900, 1, 1)
    customer = bank.customer(
        1, full_name=" Zoë\n", birth_date=birth_date, email="", is_deleted=True
    )
    customers = result("dim_customer_load", customer=[customer])
    assert customers == [(1, "uuid-1", " Zoë\n", birth_date, "", None, None, 1)]
    terminals = result(
        "dim_terminal_load", terminal=[bank.terminal(1, latitude=Decimal("1.5"))]
    )
    assert terminals == [(1, "ATM1", "Alder", "QA", 1.5, None, 1, 0)]
    accounts = [bank.account(1, status="Active ")]
    assert result("dim_account_load", "status", "closed_at", account=accounts) == [
        ("Active ", None)
    ]


def test_key_watermark_counts_late_lower_ids_as_lost_but_not_duplicates(result):
    arrivals = [(5, MIDNIGHT - 1), (3, MIDNIGHT), (5, MIDNIGHT), (6, MIDNIGHT)]
    messages = [
        bank.transaction_event(offset, transaction(txn_id), broker_ts=at(seconds))
        for offset, (txn_id, seconds) in enumerate(arrivals)
    ]
    runs = result("cdc_key_gate_runs", cdc_message=messages * 2)
    assert runs == [(TODAY, 1, 1, 0, 5), (TOMORROW, 3, 1, 1, 6)]


def test_constraint_check_counts_all_violating_rows(result):
    cards = [bank.card(1), bank.card(2, card_number=f"{1:016d}", status="Active")]
    txns = [transaction(1, terminal_id=None), transaction(2, 9, currency_code="QRN\n")]
    counts = result("source_constraint_check", card=cards, transaction=txns)
    assert {rule: violations for rule, _, violations in counts if violations} == {
        **dict.fromkeys(["card_account", "card_number"], 2),
        **dict.fromkeys(["card_status", "txn_card", "txn_currency", "txn_terminal"], 1),
    }


def test_reconciliation_ignores_cards_deleted_from_both_sources(result):
    changes = [(1, 0, "blocked"), (1, 0, "active"), (2, 0, "Active"), (4, 0, "active")]
    messages = [
        bank.card_change(offset, *change) for offset, change in enumerate(changes)
    ]
    messages.append(bank.card_deletion(9, 5, 0))
    assert result(
        "reconcile_cards", card=map(bank.card, [1, 2, 3]), cdc_message=messages
    ) == [
        (2, "differs", "active", "Active"),
        (3, "batch_only", "active", None),
        (4, "stream_only", None, "active"),
    ]


def test_transactions_are_ranked_by_timestamp_and_grouped_by_utc_month(result):
    times = [0.2, 0.1, 0.1, 16.5 * DAY, 16.5 * DAY - 1, -1]
    inputs = {
        "transaction": [
            transaction(n, 1, seconds, 1 + n % 2) for n, seconds in enumerate(times)
        ],
        "customer": [bank.customer(1, city="Alder")],
        "account": [bank.account(1)],
        "card": [bank.card(1)],
        "terminal": [bank.terminal(1), bank.terminal(2, city="alder")],
    }
    latest_txns = result("card_latest_transactions", "recency_no", "txn_id", **inputs)
    assert latest_txns == list(enumerate([3, 4, 0, 2, 1], start=1))
    monthly_activity = result(
        "customer_monthly_activity", "ym", "withdrawn_sum", "away_cnt", **inputs
    )
    assert monthly_activity == [("202601", 500, 2), ("202602", 100, 1)]


def test_threshold_sweep_window_end_is_inclusive(result):
    txn_args = [(0, 1), (0, 1), (600, 2), (1201, 3)]
    counts = result(
        "fraud_threshold_sweep",
        transaction=[transaction(n, 1, *args) for n, args in enumerate(txn_args)],
        card=[bank.card(1)],
        terminal=map(bank.terminal, [1, 2, 3]),
    )
    triggered_thresholds = [row[:3] for row in counts if row[3]]
    one_hour_thresholds = [
        (3600, min_txns, min_terminals)
        for min_txns in (3, 4)
        for min_terminals in (2, 3)
    ]
    assert triggered_thresholds == [(600, 3, 2), (1200, 3, 2), *one_hour_thresholds]


def test_large_transaction_table_joins_broadcast_dimensions(spark, result):
    bulk_txns = [
        transaction(1000 + n, 2, n * 1.000001, amount=11 + n) for n in range(4000)
    ]
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ):
        inputs = {
            "transaction": [*bulk_txns, *probe(1), *probe(2, 2000)],
            "card": [bank.card(2)],
        }
        assert result("fraud_amount_probe", "card_id", "fraud_txn_id", **inputs) == [
            (2, 2400)
        ]
        assert result("batch_warehouse_load", "card_id", **inputs).count((2,)) == 4004
