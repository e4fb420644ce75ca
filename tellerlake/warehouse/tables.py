"""Warehouse table definitions, grouped by layer.

``staging`` holds unmodified extracts and landed events, ``raw`` their accumulated rows, ``ods``
the dimension and fact tables, ``cdm`` the fraud alerts, ``dm`` the data mart and ``ctl`` the
control tables. ``live`` tables are maintained by streaming queries.
"""

from __future__ import annotations

from tellerlake.schemas import (
    ACCOUNT_EXTRACT,
    ARRIVAL_ORDER,
    CARD,
    DIMENSIONS,
    ENTITIES,
    LOAD_CONTROL,
    MESSAGE_KEY,
    TRANSACTION,
    Columns,
    omit_columns,
)
from tellerlake.warehouse.layout import (
    REVISION,
    Layout,
    by_hash,
    by_id_range,
    by_month,
    by_value,
    distribute_by_block,
    in_ranges,
    latest_per,
    totals_per,
)

ALL: dict[str, Layout] = {}
"""Registry of all table layouts, keyed by table name."""


def _register_table(name: str, columns: Columns, **layout) -> Layout:
    ALL[name] = Layout(name, columns, **layout)
    return ALL[name]


def _register_landing_table(event_kind: str) -> Layout:
    return _register_table(
        f"staging_cdc_{event_kind}",
        {
            **MESSAGE_KEY,
            "kind": "string",
            "op": "string",
            "entity_id": "bigint",
            "payload_before": "string",
            "payload_after": "string",
            "src_ts": "timestamp",
            "broker_ts": "timestamp",
        },
        sort_by=tuple(MESSAGE_KEY),
        partitioning=by_month("broker_ts"),
        stamp="ingested_at",
        dated_by="broker_ts",
    )


STAGING = {
    entity: _register_table(
        f"staging_{entity.short_name}",
        entity.stored_columns,
        sort_by=(entity.key,),
        stamp="extracted_at",
    )
    for entity in ENTITIES
}

LANDED_CARD_EVENTS = _register_landing_table("card")
LANDED_TRANSACTION_EVENTS = _register_landing_table("transaction")

DEAD_LETTERS = _register_table(
    "staging_cdc_dead_letter",
    {
        **MESSAGE_KEY,
        "reason": "string",
        "msg_value": "string",
        "broker_ts": "timestamp",
    },
    sort_by=tuple(MESSAGE_KEY),
    stamp="ingested_at",
    dated_by="broker_ts",
)

RAW = {
    entity: _register_table(
        f"raw_{entity.short_name}",
        entity.stored_columns,
        sort_by=(entity.key,),
        partitioning=by_month("txn_ts") if entity is TRANSACTION else None,
    )
    for entity in ENTITIES
}

# Partitioned by ID, because a correction can move a transaction to another month.
RAW_STREAMED_TRANSACTIONS = _register_table(
    "raw_transaction_cdc",
    {**TRANSACTION.columns, "src_ts": "timestamp", **MESSAGE_KEY},
    sort_by=("txn_id",),
    partitioning=by_id_range("txn_id"),
    spread=distribute_by_block("pmod(txn_id DIV 1000000, 64)"),
    dated_by="txn_ts",
)

# The rows an incremental load would capture using the maximum ID as its high-water mark.
RAW_KEY_GATED_TRANSACTIONS = _register_table(
    "raw_transaction_key_gated", TRANSACTION.columns, sort_by=("txn_id",)
)

RAW_ACCOUNT_EXTRACTS = _register_table(
    "raw_account_extract", ACCOUNT_EXTRACT.stored_columns, sort_by=("account_id",)
)

DIMENSION = {
    entity: _register_table(
        f"ods_dim_{entity.short_name}",
        omit_columns(entity.stored_columns, "created_at", "updated_at"),
        sort_by=(entity.key,),
    )
    for entity in DIMENSIONS
}

CARD_STATE: Columns = omit_columns(
    CARD.stored_columns, "card_id", "created_at", "updated_at"
)

# Each SCD2 version stores its message key so that late-arriving changes can be ordered correctly.
CARD_HISTORY = _register_table(
    "ods_dim_card_scd2",
    {
        "card_id": "bigint",
        "version_no": "int",
        "card_sk": "bigint",
        **CARD_STATE,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "int",
        **MESSAGE_KEY,
    },
    sort_by=("card_id", "valid_from", "version_no"),
    partitioning=by_hash("card_id"),
    spread=distribute_by_block("version_no DIV 20000"),
    fold=latest_per("card_id", "card_sk"),
)

FACT = _register_table(
    "ods_fact_atm_transaction",
    {
        "txn_id": "bigint",
        "txn_ts": "timestamp",
        "amount": "double",
        "currency_code": "string",
        "card_id": "bigint",
        "card_number": "string",
        "account_id": "bigint",
        "account_number": "string",
        "customer_id": "bigint",
        "customer_city": "string",
        "terminal_id": "bigint",
        "terminal_city": "string",
        "txn_type": "string",
        "status": "string",
    },
    sort_by=("txn_ts", "txn_id"),
    partitioning=by_month("txn_ts"),
    spread=in_ranges,
)

UNIFIED_TRANSACTIONS = _register_table(
    "ods_transaction_unified",
    {**TRANSACTION.columns, "origin": "string"},
    sort_by=("txn_id",),
    partitioning=by_month("txn_ts"),
)

CLEAN_TRANSACTIONS = _register_table(
    "ods_transaction_clean", TRANSACTION.columns, sort_by=("txn_id",)
)

QUARANTINE = _register_table(
    "ods_transaction_quarantine",
    {**TRANSACTION.columns, "reasons": "string"},
    sort_by=("txn_id",),
)

NUMBERED_EXPORT = _register_table(
    "export_transaction",
    {"row_no": "bigint", **TRANSACTION.columns, "part_no": "int"},
    sort_by=("row_no",),
    partitioning=by_value("part_no"),
)

_ALERT: Columns = {
    "card_id": "bigint",
    "card_number": "string",
    "fraud_dt": "date",
    "fraud_ts": "timestamp",
    "fraud_txn_id": "bigint",
    "terminal_id": "bigint",
    "card_status_at_txn": "string",
    "fraud_type": "string",
}

# An alert is retracted by appending a tombstone row that contains only the card ID.
ALERTS = {
    fraud_type: _register_table(
        f"cdm_fraud_{fraud_type}",
        columns,
        sort_by=("card_id",),
        fold=latest_per("card_id", unless_null="fraud_txn_id"),
    )
    for fraud_type, columns in {
        "rapid_withdrawals": omit_columns(_ALERT, "card_status_at_txn"),
        "blocked_card_attempts": _ALERT,
        "amount_probe": omit_columns(_ALERT, "card_status_at_txn"),
    }.items()
}

FRAUD_DAILY = _register_table(
    "dm_fraud_daily",
    {"fraud_dt": "date", "fraud_type": "string", "fraud_cnt": "bigint"},
    sort_by=("fraud_dt", "fraud_type"),
    spread=in_ranges,
)

FRAUD_MODEL = _register_table(
    "dm_fraud_model", {"feature": "string", "weight": "double"}, sort_by=("feature",)
)

# Copies of the source tables with close, block and retire requests applied. The audit columns
# record what changed each row, in which version, and the updated_at of its source row.
_AUDIT_COLUMNS = {
    "changed_by": "string",
    "changed_in": "bigint",
    "source_updated_at": "timestamp",
}
UPDATED = {
    entity: _register_table(
        f"updated_{entity.short_name}",
        {**entity.stored_columns, **_AUDIT_COLUMNS},
        sort_by=(entity.key,),
    )
    for entity in DIMENSIONS
}

LOAD_WATERMARKS = _register_table(
    "ctl_load",
    LOAD_CONTROL.columns,
    sort_by=("process_name", "src_table", "updated_at"),
)

CDC_OFFSETS = _register_table(
    "ctl_cdc_offsets",
    {
        "run_dt": "date",
        "topic": "string",
        "kafka_partition": "int",
        "event_cnt": "bigint",
        "txn_cnt": "bigint",
        "last_offset": "bigint",
    },
    sort_by=("topic", "kafka_partition", "last_offset"),
    fold=latest_per("run_dt", "topic", "kafka_partition"),
)

# The events counted in CDC_OFFSETS, stored so that a run can resume later the same day.
CDC_CONSUMED_EVENTS = _register_table(
    "ctl_cdc_taken",
    {"run_start": "timestamp", **MESSAGE_KEY, "txn_id": "bigint"},
    sort_by=("run_start", *MESSAGE_KEY),
    partitioning=by_month("run_start"),
    dated_by="run_start",
)

# The next offset that the landing stream will consume from each Kafka partition.
CONSUMER_OFFSETS = _register_table(
    "ctl_consumer_offsets",
    {"topic": "string", "kafka_partition": "int", "committed_offset": "bigint"},
    sort_by=("topic", "kafka_partition"),
    fold=totals_per("topic", "kafka_partition"),
)

METRICS = _register_table(
    "ctl_monitoring",
    {
        "ts": "timestamp",
        "metric": "string",
        "subject": "string",
        "value": "double",
        "labels": "string",
        "alarm": "boolean",
        "run_no": "bigint",
    },
    sort_by=("ts", "metric"),
    dated_by="ts",
)

# Polls whose metrics have been reported to the caller, with their input row counts at that time.
REPORTED_POLLS = _register_table(
    "ctl_reported_poll",
    {"polled_at": "timestamp", "consumer_group": "string", "row_cnt": "bigint"},
    sort_by=("polled_at",),
)

LIVE_CARDS = _register_table(
    "live_card",
    {"card_id": "bigint", **CARD_STATE, "valid_from": "timestamp", **MESSAGE_KEY},
    sort_by=("card_id",),
    partitioning=by_hash("card_id"),
    spread=distribute_by_block(),
    fold=latest_per("card_id", order=("valid_from", *ARRIVAL_ORDER)),
)

# A correction appends the new row plus a retraction: the old row with ``in_force`` set to null.
LIVE_TRANSACTIONS = _register_table(
    "live_transaction",
    {**RAW_STREAMED_TRANSACTIONS.columns, "in_force": "boolean"},
    sort_by=("txn_id",),
    partitioning=by_id_range("txn_id"),
    spread=RAW_STREAMED_TRANSACTIONS.spread,
    dated_by="txn_ts",
    fold=latest_per(
        "txn_id", order=("src_ts", *ARRIVAL_ORDER, REVISION), unless_null="in_force"
    ),
)

LIVE_TERMINAL_HOURS = _register_table(
    "live_terminal_hourly",
    {
        "terminal_id": "bigint",
        "hour_start": "timestamp",
        "txn_cnt": "bigint",
        "failed_cnt": "bigint",
        "last_ts": "timestamp",
    },
    sort_by=("hour_start", "terminal_id"),
    partitioning=by_month("hour_start"),
    fold=totals_per("terminal_id", "hour_start", sums=("txn_cnt", "failed_cnt")),
)

# Input history for each streaming rule, used to re-evaluate the rule when late data arrives.
LIVE_WITHDRAWALS = {
    fraud_type: _register_table(
        f"live_withdrawal_{fraud_type}",
        omit_columns(TRANSACTION.columns, "currency_code"),
        sort_by=("txn_ts",),
        partitioning=by_month("txn_ts"),
        dated_by="txn_ts",
    )
    for fraud_type in ALERTS
}

LIVE_CARD_CHANGES = _register_table(
    "live_card_change",
    {
        "card_id": "bigint",
        "status": "string",
        "is_deleted": "int",
        "valid_from": "timestamp",
        **MESSAGE_KEY,
    },
    sort_by=("card_id", "valid_from", "kafka_offset"),
    partitioning=by_hash("card_id"),
    spread=distribute_by_block(),
)

# Cards affected by the latest micro-batch of the CDC stream.
LIVE_TOUCHED_CARDS = _register_table(
    "live_touched_card",
    {
        "card_id": "bigint",
        "cause": "string",
        "first_second": "bigint",
        "last_second": "bigint",
    },
    sort_by=("card_id",),
)
