-- uses: classified_messages
SELECT topic, kafka_partition, kafka_offset, reason, msg_value
FROM classified_messages
WHERE reason IS NOT NULL
