"""Small synthetic edge-case tables with ties, nulls, duplicates, hot keys and malformed messages."""

from __future__ import annotations

from decimal import Decimal
from random import Random

from tellerlake import schemas
from tests.support import bank
from tests.support.bank import DAY, at

_STATUSES = ["active"] * 5 + ["blocked", "blocked", "closed", "Blocked", "active "]
_REQUEST_TYPES = [
    "close_card",
    "block_card",
    "close_account",
    "close_customer",
    "retire_terminal",
]


def generate_edge_case_tables(seed: int) -> dict[schemas.SourceTable, list[dict]]:
    """Return rows for every source table, with about a third of foreign keys skewed to ID 1."""
    random = Random(seed)
    transactions = _generate_retries(random) + _generate_transactions(random)
    return {
        **_generate_dimensions(random),
        **_generate_monitor_readings(random),
        schemas.TRANSACTION: transactions[:-30],
        schemas.CDC_MESSAGE: _with_duplicates(
            random, _generate_messages(random, transactions[250:])
        ),
        schemas.ACCOUNT_EXTRACT: _with_duplicates(random, _generate_extracts(random)),
        schemas.CLOSE_REQUEST: _with_duplicates(random, _generate_requests(random)),
        schemas.LOAD_CONTROL: _with_duplicates(
            random,
            [bank.watermark(2000, -9), bank.watermark(900), bank.watermark(1000)],
        ),
        schemas.FRAUD_LABEL: [
            {
                "txn_id": random.choice(transactions[::20])["txn_id"],
                "is_fraud": random.choice([0, 0, 1]),
                "reviewed_at": at(random.randrange(3)),
            }
            for _ in range(60)
        ],
    }


def _random_skewed_id(random: Random, max_id: int) -> int:
    return 1 if random.random() < 1 / 3 else random.randint(-1, max_id)


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    all_rows = [
        *rows,
        *random.sample(rows, len(rows) // 10),
        *[rows[0]] * (len(rows) // 2),
    ]
    return random.sample(all_rows, len(all_rows))


def _generate_dimensions(random: Random) -> dict[schemas.SourceTable, list[dict]]:
    def random_flag() -> bool:
        return random.random() < 0.15

    def random_state() -> dict:
        return {"status": random.choice(_STATUSES), "is_deleted": random_flag()}

    def random_contact(*templates: str) -> str | None:
        return random.choice(
            [
                None,
                " ",
                *[template.format(random.randrange(14)) for template in templates],
            ]
        )

    def random_coordinate() -> Decimal | None:
        return random.choice([None, *[Decimal(random.randrange(-80, 80))] * 6])

    return {
        schemas.CUSTOMER: [
            bank.customer(
                customer_id,
                email=random_contact("n{}@example.test", " N{}@Example.test"),
                phone=random_contact("+0 (0) {}", "00-{}"),
                city=random.choice([None, "Alder", "alder"]),
                is_deleted=random_flag(),
            )
            for customer_id in range(30)
        ],
        schemas.ACCOUNT: [
            bank.account(account_id, _random_skewed_id(random, 33), **random_state())
            for account_id in range(40)
        ],
        schemas.CARD: [
            bank.card(
                card_id,
                _random_skewed_id(random, 43),
                card_number=f"{card_id % 55:016d}",
                **random_state(),
            )
            for card_id in range(60)
        ],
        schemas.TERMINAL: [
            bank.terminal(
                terminal_id,
                city=random.choice(["Alder", "Alder "]),
                latitude=random_coordinate(),
                longitude=random_coordinate(),
                is_working=not random_flag(),
                is_deleted=random_flag(),
            )
            for terminal_id in range(9)
        ],
    }


def _random_time(random: Random) -> float:
    """Return an offset in seconds near midnight, aligned so many rows fall on window boundaries."""
    midnight = DAY / 2 + random.choice([-20, 0, 16]) * DAY
    return (
        midnight + random.randint(-5, 5) * 300 + random.choice([0, 0, 0, 0.25, 0.75, 1])
    )


def _generate_transactions(random: Random) -> list[dict]:
    return [
        bank.transaction(
            txn_id,
            _random_skewed_id(random, 7),
            _random_time(random),
            random.choice([None, *[_random_skewed_id(random, 10)] * 9]),
            amount=random.choice([-5, 0, 10, "10.01", 300, 2000, "4999.99", 5000]),
            status=random.choice(
                ["approved", "SUCCESS", "declined", "Declined", "approved "]
            ),
            txn_type=random.choice(
                ["atm_withdrawal"] * 5 + ["Cash_Out", "ATM_DEPOSIT", "fee"]
            ),
            currency_code=random.choice(["QRN"] * 6 + ["QDL", "qrn", "QRN\n"]),
        )
        for txn_id in range(-6, 2700, 3)
    ]


def _generate_retries(random: Random) -> list[dict]:
    return [
        bank.transaction(
            attempt - 200,
            card_id=8,
            seconds=attempt // 2 * 120 + random.choice([0, 0, 0, 1]),
            terminal_id=random.choice([None, *[1] * 15]),
            amount=9000 - attempt - random.choice([0, 0, 0, 1]),
            status=random.choice(["approved", *["declined"] * 8]),
        )
        for attempt in range(100)
    ]


def _generate_messages(random: Random, transactions: list[dict]) -> list[dict]:
    offsets = iter(random.sample(range(1400), 1400))

    def next_kafka_metadata() -> dict:
        offset = next(offsets)
        broker_ts = at((offset // 100 + random.choice([0, 0, 0, 2])) * DAY)
        return {
            "offset": offset,
            "kafka_partition": random.choice([0, 0, 1]),
            "broker_ts": broker_ts,
        }

    def make_transaction_event(row: dict) -> dict:
        op = random.choice("ccccccru")
        return bank.transaction_event(
            row=row, sent=random.randrange(3), op=op, **next_kafka_metadata()
        )

    def make_card_event(card_id: int) -> dict:
        if random.random() < 0.1:
            return bank.card_deletion(
                card_id=card_id, seconds=_random_time(random), **next_kafka_metadata()
            )
        status = random.choice([*_STATUSES[3:], None])
        return bank.card_change(
            card_id=card_id,
            seconds=_random_time(random),
            status=status,
            **next_kafka_metadata(),
        )

    def maybe_wrap_or_corrupt(row: dict) -> dict:
        value = row["msg_value"]
        valid_payloads = [value] * 30 + [f'{{"schema":null,"payload":{value}}}'] * 8
        return {
            **row,
            "msg_value": random.choice(
                [*valid_payloads, value[:-1], None, '{"ts_ms":1}']
            ),
        }

    conflicting_transactions = [
        {
            **row,
            "card_id": _random_skewed_id(random, 7),
            "txn_ts": random.choice([None, at(0)]),
        }
        for row in random.sample(transactions, 80)
    ]
    card_events = [
        make_card_event(random.choice([_random_skewed_id(random, 7)] * 9 + [70, 71]))
        for _ in range(120)
    ]
    unknown_topic_messages = [
        bank.message(value="{}", topic="core.giftcard", **next_kafka_metadata())
        for _ in range(5)
    ]
    events = [
        *card_events,
        *map(make_transaction_event, transactions + conflicting_transactions),
    ]
    return [
        make_card_event(1),
        *map(maybe_wrap_or_corrupt, events),
        *unknown_topic_messages,
    ]


def _generate_extracts(random: Random) -> list[dict]:
    return [
        bank.account(
            account_id,
            status=random.choice(_STATUSES[:6]),
            updated_at=at(random.choice([0, 0, run - 1, run])),
            extracted_at=at(run * DAY + 0.5),
        )
        for run in range(4)
        for account_id in range(25)
        if random.random() < 0.8
    ]


def _generate_requests(random: Random) -> list[dict]:
    id_limits = {"card_id": 62, "account_id": 42, "customer_id": 32, "terminal_id": 10}
    requests = [
        {
            "request_id": request_id,
            "request_type": random.choice([*_REQUEST_TYPES, "CLOSE_CARD"]),
            "requested_at": at(random.randrange(3)),
            **{
                name: random.choice([None, *range(limit)])
                for name, limit in id_limits.items()
            },
        }
        for request_id in range(150)
    ]
    closure_fields = {"request_type": "close_account", "requested_at": at(1)}
    return requests + [
        {"request_id": -account_id, "account_id": account_id, **closure_fields}
        for account_id in range(1, 20)
    ]


def _generate_monitor_readings(random: Random) -> dict[schemas.SourceTable, list[dict]]:
    running_body = '{"connector": {"state": "RUNNING"}}'
    responses = [(200, running_body)] * 20 + [
        (None, None),
        (503, running_body),
        (200, "<p>RUNNING</p>"),
    ]
    offset_readings = [
        {
            "polled_at": at(poll * 300),
            "topic": bank.CARD_TOPIC,
            "kafka_partition": partition,
            "end_offset": random.choice([2500, 2501, 9000]),
            "committed_offset": random.choice([None, 0, 1, 9001]),
        }
        for poll in range(60)
        for partition in range(2)
    ]
    probes = [
        {
            "polled_at": at(poll * 300),
            "connector": name,
            "http_status": status,
            "body": body,
        }
        for poll in range(5, 65)
        for name, (status, body) in zip(
            ("cards", "transactions"), random.sample(responses, 2)
        )
    ]
    return {
        schemas.BROKER_OFFSET: _with_duplicates(random, offset_readings),
        schemas.CONNECTOR_PROBE: _with_duplicates(random, probes),
    }
