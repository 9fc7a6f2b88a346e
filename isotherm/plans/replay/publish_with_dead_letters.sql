SELECT
    message_id, partition_no, offset_no,
    octet_length(payload)::INTEGER AS payload_bytes,
    CASE WHEN payload_bytes > 1024 THEN 'too_large' END AS failure,
    CASE WHEN payload_bytes > 1024 THEN 2 ELSE 1 END AS sent_in_run
FROM topic_messages
WHERE payload IS NOT NULL
