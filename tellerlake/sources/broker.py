"""Kafka source for the CDC stream. Requires the Spark Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGES_PER_BATCH = 1_000_000


def checked_topics(topics: str | Iterable[str]) -> list[str]:
    """Parse topic names from an iterable or comma-separated string; raise if there are none."""
    raw_names = topics.split(",") if isinstance(topics, str) else topics
    topic_names = [name.strip() for name in raw_names if name.strip()]
    if not topic_names:
        raise ValueError("Name at least one topic")
    return topic_names


def broker_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Iterable[str],
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Subscribe to the topics, starting from the earliest offsets."""
    reader = spark.readStream.format("kafka").options(
        subscribe=",".join(checked_topics(topics)),
        startingOffsets="earliest",
        maxOffsetsPerTrigger=messages_per_batch,
    )
    return as_messages(
        reader.option("kafka.bootstrap.servers", bootstrap_servers).load()
    )


def as_messages(kafka_df: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the ``cdc_message`` schema."""
    return kafka_df.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )
