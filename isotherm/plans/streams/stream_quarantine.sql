SELECT message_id, partition_no, offset_no, reason, payload_bytes
FROM {{judged_messages}}
WHERE reason IS NOT NULL
