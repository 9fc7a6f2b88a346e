SELECT device_id, timestamp_epoch, message_id, "timestamp", actual_temp_c, predicted_temp_c
FROM {{scored_messages}}
QUALIFY message_id = max(message_id) OVER (PARTITION BY device_id, timestamp_epoch)
