"""Builders for small source tables. All people, cards and contact details are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tellerlake.schemas import SOURCE_TABLES, SourceTable

START = datetime(2026, 1, 15, 12, tzinfo=UTC)
DAY = 86400
CARD_TOPIC = "core.bank.card"
TRANSACTION_TOPIC = "core.bank.transaction"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(9,6)": pa.decimal128(9, 6),
}


class Bank:
    """A directory of source tables, empty by default, with one Parquet file appended per batch."""

    def __init__(
        self,
        folder: Path,
        initial_rows: Mapping[SourceTable, Iterable[dict]] | None = None,
    ) -> None:
        self.folder = str(folder)
        self._deliveries = count()
        for table in SOURCE_TABLES:
            self.deliver(table, (initial_rows or {}).get(table, []))

    def deliver(self, table: SourceTable, rows: Iterable[dict]) -> None:
        """Append a Parquet file that streams read after earlier ones. Missing columns are null."""
        batch_id = next(self._deliveries)
        path = Path(self.folder, f"{table.name}.parquet", f"{batch_id:04d}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        schema = pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
        )
        temp_path = path.with_name(f".{path.name}")
        pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
        os.utime(temp_path, (START.timestamp() + batch_id,) * 2)
        temp_path.rename(path)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after :data:`START`."""
    return START + timedelta(seconds=seconds)


def customer(customer_id: int, **columns) -> dict:
    identity_fields = {
        "customer_uuid": f"uuid-{customer_id}",
        "full_name": f"Customer {customer_id}",
    }
    return {
        "customer_id": customer_id,
        **identity_fields,
        **_audit_columns(),
        **columns,
    }


def account(account_id: int, customer_id: int = 1, **columns) -> dict:
    return {
        "account_id": account_id,
        "account_number": f"ACC{account_id}",
        "customer_id": customer_id,
        "currency_code": "QRN",
        "opened_at": at(-DAY),
        "status": "active",
        "daily_transfer_limit": Decimal(6000),
        **_audit_columns(),
        **columns,
    }


def card(card_id: int, account_id: int = 1, **columns) -> dict:
    return {
        "card_id": card_id,
        "card_number": f"{card_id:016d}",
        "account_id": account_id,
        "status": "active",
        "opened_at": at(-DAY),
        **_audit_columns(),
        **columns,
    }


def terminal(terminal_id: int, **columns) -> dict:
    location = {"terminal_code": f"ATM{terminal_id}", "city": "Alder", "country": "QA"}
    return {
        "terminal_id": terminal_id,
        **location,
        "is_working": True,
        **_audit_columns(),
        **columns,
    }


def transaction(
    txn_id: int,
    card_id: int = 1,
    seconds: float = 0,
    terminal_id: int | None = 1,
    amount: int | str = 100,
    status: str = "approved",
    **columns,
) -> dict:
    return {
        "txn_id": txn_id,
        "card_id": card_id,
        "terminal_id": terminal_id,
        "txn_ts": at(seconds),
        "amount": Decimal(amount),
        "currency_code": "QRN",
        "txn_type": "atm_withdrawal",
        "status": status,
        **columns,
    }


def watermark(last_id: int, seconds: float = 0) -> dict:
    load_metadata = {
        "process_name": "transaction_load",
        "src_table": "bank.transaction",
    }
    return {**load_metadata, "last_id": last_id, "updated_at": at(seconds)}


def message(
    offset: int, value: str | None, topic: str = TRANSACTION_TOPIC, **columns
) -> dict:
    kafka_metadata = {"topic": topic, "kafka_partition": 0, "kafka_offset": offset}
    return {**kafka_metadata, "msg_value": value, "broker_ts": at(DAY), **columns}


def envelope(
    op: str, seconds: float, after: dict | None, before: dict | None = None
) -> str:
    def serialize_value(value):
        return value.isoformat() if isinstance(value, datetime) else float(value)

    ts_ms = round(at(seconds).timestamp() * 1000)
    return json.dumps(
        {"before": before, "after": after, "op": op, "ts_ms": ts_ms},
        default=serialize_value,
    )


def card_change(
    offset: int, card_id: int, seconds: float, status: str, **columns
) -> dict:
    value = envelope("u", seconds, card(card_id, status=status))
    return message(offset, value, CARD_TOPIC, **columns)


def card_deletion(offset: int, card_id: int, seconds: float, **columns) -> dict:
    value = envelope("d", seconds, None, before={"card_id": card_id})
    return message(offset, value, CARD_TOPIC, **columns)


def transaction_event(
    offset: int, row: dict, sent: float = 0, op: str = "c", **columns
) -> dict:
    return message(offset, envelope(op, sent, row), **columns)


def _audit_columns() -> dict:
    return {"created_at": at(-DAY), "updated_at": at(-DAY), "is_deleted": False}
