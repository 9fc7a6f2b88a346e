SELECT device_id, timestamp_epoch, message_id, "timestamp", temp_f, temp_c
FROM {{accepted_messages}}
QUALIFY message_id = min(message_id) OVER (PARTITION BY device_id, timestamp_epoch)
