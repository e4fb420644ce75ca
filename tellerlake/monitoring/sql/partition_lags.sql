SELECT DISTINCT
    polled_at, topic, kafka_partition,
    greatest(end_offset - coalesce(committed_offset, 0), 0) AS behind
FROM broker_offset
