"""Test lifecycle updates: closures, card blocking and terminal decommissioning."""

from __future__ import annotations

from itertools import permutations

import pytest

from tellerlake.lifecycle import closing, queries
from tellerlake.schemas import (
    ACCOUNT,
    CARD,
    CLOSE_REQUEST,
    CUSTOMER,
    DIMENSIONS,
    TRANSACTION,
)
from tellerlake.sources.parquet import read_tables
from tellerlake.warehouse import tables
from tests.support import bank
from tests.support.awkward import generate_edge_case_tables
from tests.support.bank import Bank, at
from tests.support.compare import sorted_rows, run_reference_sql, sorted_values
from tests.support.stops import stopping_at


def make_request(
    request_id: int, request_type: str, seconds: int, **target_ids
) -> dict:
    return {
        "request_id": request_id,
        "request_type": request_type,
        "requested_at": at(seconds),
        **target_ids,
    }


@pytest.fixture
def one_account(tmp_path) -> Bank:
    source_tables = {
        CUSTOMER: [bank.customer(1)],
        ACCOUNT: [bank.account(1)],
        CARD: [
            bank.card(1),
            bank.card(2, status="blocked"),
            bank.card(3, is_deleted=True),
        ],
        CLOSE_REQUEST: [
            make_request(n, "close_account", 9 - n, account_id=1) for n in (1, 2)
        ],
    }
    return Bank(tmp_path, source_tables)


def test_account_closure_cascades_only_to_active_cards(spark, one_account):
    changed = queries.cascade_close_accounts(spark, one_account.folder).filter(
        "changed"
    )
    assert sorted_rows(changed) == [
        ("account", 1, "closed", at(7), at(7), 1, True),
        ("card", 1, "closed", at(7), at(7), 1, True),
    ]


def test_account_closure_is_not_committed_before_card_closures(
    spark, one_account, warehouse
):
    with stopping_at(tables.UPDATED[CARD]):
        queries.cascade_close_accounts(spark, one_account.folder, warehouse.location)
    assert not warehouse[tables.UPDATED[ACCOUNT]].exists()


def test_invalid_request_does_not_suppress_later_valid_request(spark, tmp_path):
    source_tables = {
        CARD: [bank.card(1, account_id=404)],
        CLOSE_REQUEST: [
            make_request(1, "close_card", 1, card_id=1),
            make_request(2, "block_card", 2, card_id=1),
        ],
    }
    cards = queries.soft_close_cards(spark, Bank(tmp_path, source_tables).folder)
    assert sorted_rows(cards) == [(1, 404, "blocked", None, at(2), 0, True)]


def test_lifecycle_updates_are_idempotent(spark, tmp_path):
    source_dir = Bank(tmp_path, generate_edge_case_tables(seed=3)).folder
    requests, customers, accounts, cards, terminals = read_tables(
        spark, source_dir, CLOSE_REQUEST, *DIMENSIONS
    )
    closed_accounts = closing.close_eligible_accounts(
        requests, accounts, customers
    ).filter("changed")
    updates = [
        (accounts, lambda df: closing.close_eligible_accounts(requests, df, customers)),
        (cards, lambda df: closing.close_cards_for_accounts(closed_accounts, df)),
        (
            cards,
            lambda df: closing.close_or_block_cards(requests, df, accounts, customers),
        ),
        (cards, lambda df: closing.block_cards(df, requests, at(0))),
        (customers, lambda df: closing.close_customers(requests, df, accounts)),
        (terminals, lambda df: closing.take_out_of_service(requests, df)),
    ]
    for df, update in updates:
        first_run = update(df)
        second_run = update(first_run.select(*df.columns))
        assert True in sorted_values(first_run, "changed")
        assert sorted_rows(second_run, *df.columns, "changed") == [
            (*row, False) for row in sorted_rows(first_run, *df.columns)
        ]


@pytest.fixture
def four_cards(tmp_path) -> Bank:
    """Create four cards affected by different lifecycle updates.

    Card 1 closes with its account, card 2 has a close request, and card 3 triggers the amount
    probe rule. Card 4 has an account closure, a block request and an amount probe alert.
    """
    card_amounts = [
        (card_id, amount) for card_id in (3, 4) for amount in (1, 2, 3, 9000)
    ]
    source_tables = {
        CUSTOMER: map(bank.customer, [1, 2]),
        ACCOUNT: [bank.account(1, 1), bank.account(2, 2)],
        CARD: map(bank.card, [1, 2, 3, 4], [1, 2, 2, 1]),
        TRANSACTION: [
            bank.transaction(txn_id, card_id, amount=amount)
            for txn_id, (card_id, amount) in enumerate(card_amounts)
        ],
        CLOSE_REQUEST: [
            make_request(1, "close_account", -9 * bank.DAY, account_id=1),
            make_request(2, "close_card", 2, card_id=2),
            make_request(3, "block_card", 3, card_id=4),
            make_request(4, "close_customer", -10 * bank.DAY, customer_id=1),
        ],
    }
    return Bank(tmp_path, source_tables)


@pytest.mark.parametrize(
    "order",
    list(
        permutations(
            ["cascade_close_accounts", "soft_close_cards", "block_flagged_cards"]
        )
    ),
    ids="-".join,
)
def test_card_updates_accumulate_in_any_order(spark, four_cards, warehouse, order):
    for query_name in order:
        getattr(queries, query_name)(spark, four_cards.folder, warehouse.location)
    first_applied_status = (
        "closed" if order[0] == "cascade_close_accounts" else "blocked"
    )
    cards = sorted_rows(warehouse[tables.UPDATED[CARD]].read(), "card_id", "status")
    assert cards == [
        (1, "closed"),
        (2, "closed"),
        (3, "blocked"),
        (4, first_applied_status),
    ]


def test_lifecycle_job_recovers_from_failure_and_is_idempotent(
    spark, four_cards, warehouse
):
    def run_job():
        return queries.lifecycle_run(spark, four_cards.folder, warehouse.location)

    with stopping_at(tables.UPDATED[ACCOUNT]):
        run_job()
    resumed, rerun = run_job(), run_job()
    assert sorted_rows(
        resumed.dropna(subset="changed_by"), "entity", "entity_id", "changed_by"
    ) == [
        ("account", 1, "close_account"),
        ("customer", 1, "close_customer"),
    ]
    expected = sorted_rows(
        run_reference_sql(four_cards.folder, "lifecycle_run"), *rerun.columns[:-1]
    )
    assert sorted_rows(rerun) == [(*row, None) for row in expected]


def test_source_updates_are_merged_without_reopening_cards(
    spark, four_cards, warehouse, tmp_path
):
    queries.lifecycle_run(spark, four_cards.folder, warehouse.location)
    cards = [
        bank.card(2, 2, card_number="renumbered", updated_at=at(50)),
        bank.card(3, 2, status="closed", is_deleted=True, updated_at=at(50)),
        bank.card(5, 1),
        bank.card(6, 2),
    ]
    updated_source = Bank(tmp_path / "later", {CARD: cards})
    queries.cascade_close_accounts(spark, updated_source.folder, warehouse.location)
    stored = warehouse[tables.UPDATED[CARD]].read()
    assert sorted_rows(stored, "card_id", "status") == [
        *zip(range(1, 7), ["closed"] * 5 + ["active"])
    ]
    assert "renumbered" in sorted_values(stored, "card_number")


def test_sample_returns_ten_distinct_active_cards(spark, data):
    sampled_cards = sorted_rows(
        queries.sample_active_cards(spark, str(data / "sf0.01"))
    )
    active_cards = sorted_rows(
        run_reference_sql(data / "sf0.01", "active_cards"), "card_id", "card_number"
    )
    assert [row[0] for row in sampled_cards] == list(range(1, 11))
    assert len({row[1:] for row in sampled_cards} & set(active_cards)) == 10
