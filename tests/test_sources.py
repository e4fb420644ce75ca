"""Test the database source (using a database embedded in the Spark JVM) and the Kafka source."""

from __future__ import annotations

import uuid

import pytest

from tellerlake.plans.batch_load import load_new_transactions
from tellerlake.schemas import CDC_MESSAGE, CUSTOMER, TRANSACTION
from tellerlake.sources.broker import as_messages, broker_stream
from tellerlake.sources.parquet import read_table
from tests.support import bank
from tests.support.bank import at
from tests.support.compare import sorted_rows
from tests.support.frames import create_dataframe


@pytest.fixture(scope="module")
def originals(spark, data):
    return {
        table: read_table(spark, str(data / "sf0.001"), table)
        for table in (CUSTOMER, TRANSACTION)
    }


def test_converts_kafka_records_to_cdc_messages(spark):
    records = create_dataframe(
        spark,
        [(None, '{"op": "ä"}'.encode(), "bank.card", 3, 40, at(0))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    assert as_messages(records).dtypes == list(CDC_MESSAGE.columns.items())
    assert sorted_rows(as_messages(records)) == [
        ("bank.card", 3, 40, None, '{"op": "ä"}', at(0))
    ]


def test_broker_stream_requires_at_least_one_topic(spark):
    with pytest.raises(ValueError, match="at least one topic"):
        broker_stream(spark, "broker.invalid:9092", " , ")
