"""Schema definitions for the warehouse's source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

# The warehouse stores booleans as 1 or 0 and coordinates as doubles.
_STORED_TYPES = {"boolean": "int", "decimal(9,6)": "double"}


def to_ddl(columns: Columns) -> str:
    """Return the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def omit_columns(columns: Columns, *names: str) -> Columns:
    """Return all columns except those in ``names``."""
    return {name: data_type for name, data_type in columns.items() if name not in names}


@dataclass(frozen=True, eq=False)
class SourceTable:
    """The name and schema of a table ingested into the warehouse."""

    name: str
    columns: Columns

    @property
    def stored_columns(self) -> Columns:
        """The columns mapped to their warehouse storage types."""
        return {
            name: _STORED_TYPES.get(data_type, data_type)
            for name, data_type in self.columns.items()
        }


@dataclass(frozen=True, eq=False)
class Entity(SourceTable):
    """A source database table whose first column is a unique, monotonically increasing id."""

    changed_at: str = "updated_at"

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.columns))

    @property
    def short_name(self) -> str:
        """The table name in the source database, such as ``card``."""
        return self.name.removeprefix("bank_")


CUSTOMER = Entity(
    "bank_customer",
    {
        "customer_id": "bigint",
        "customer_uuid": "string",
        "full_name": "string",
        "birth_date": "date",
        "email": "string",
        "phone": "string",
        "city": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "is_deleted": "boolean",
    },
)

ACCOUNT = Entity(
    "bank_account",
    {
        "account_id": "bigint",
        "account_number": "string",
        "customer_id": "bigint",
        "currency_code": "string",
        "opened_at": "timestamp",
        "closed_at": "timestamp",
        "status": "string",
        "daily_transfer_limit": "decimal(18,2)",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "is_deleted": "boolean",
    },
)

CARD = Entity(
    "bank_card",
    {
        "card_id": "bigint",
        "card_number": "string",
        "account_id": "bigint",
        "status": "string",
        "opened_at": "timestamp",
        "closed_at": "timestamp",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "is_deleted": "boolean",
    },
)

TERMINAL = Entity(
    "bank_terminal",
    {
        "terminal_id": "bigint",
        "terminal_code": "string",
        "city": "string",
        "country": "string",
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "is_working": "boolean",
        "is_deleted": "boolean",
    },
)

TRANSACTION = Entity(
    "bank_transaction",
    {
        "txn_id": "bigint",
        "card_id": "bigint",
        "terminal_id": "bigint",
        "txn_ts": "timestamp",
        "amount": "decimal(18,2)",
        "currency_code": "string",
        "txn_type": "string",
        "status": "string",
    },
    changed_at="txn_ts",
)

DIMENSIONS = (CUSTOMER, ACCOUNT, CARD, TERMINAL)
ENTITIES = (*DIMENSIONS, TRANSACTION)

ACCOUNT_EXTRACT = SourceTable(
    "account_extract", {**ACCOUNT.columns, "extracted_at": "timestamp"}
)

MESSAGE_KEY: Columns = {
    "topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
}
"""Columns that uniquely identify a CDC message. A redelivery is an exact duplicate row."""

ARRIVAL_ORDER = ("kafka_partition", "kafka_offset", "topic")
"""Tie-breaker columns for events with the same primary key and timestamp."""

CDC_MESSAGE = SourceTable(
    "cdc_message",
    {
        **MESSAGE_KEY,
        "msg_key": "string",
        "msg_value": "string",
        "broker_ts": "timestamp",
    },
)

LOAD_CONTROL = SourceTable(
    "load_control",
    {
        "process_name": "string",
        "src_table": "string",
        "last_id": "bigint",
        "updated_at": "timestamp",
    },
)

BROKER_OFFSET = SourceTable(
    "broker_offset",
    {
        "polled_at": "timestamp",
        "topic": "string",
        "kafka_partition": "int",
        "end_offset": "bigint",
        "committed_offset": "bigint",
    },
)

CONNECTOR_PROBE = SourceTable(
    "connector_probe",
    {
        "polled_at": "timestamp",
        "connector": "string",
        "http_status": "int",
        "body": "string",
    },
)

CLOSE_REQUEST = SourceTable(
    "close_request",
    {
        "request_id": "bigint",
        "request_type": "string",
        "card_id": "bigint",
        "account_id": "bigint",
        "customer_id": "bigint",
        "terminal_id": "bigint",
        "requested_at": "timestamp",
    },
)

FRAUD_LABEL = SourceTable(
    "fraud_label", {"txn_id": "bigint", "is_fraud": "int", "reviewed_at": "timestamp"}
)

SOURCE_TABLES = (
    *ENTITIES,
    ACCOUNT_EXTRACT,
    CDC_MESSAGE,
    LOAD_CONTROL,
    BROKER_OFFSET,
    CONNECTOR_PROBE,
    CLOSE_REQUEST,
    FRAUD_LABEL,
)
