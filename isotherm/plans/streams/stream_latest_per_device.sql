SELECT device_id, message_id, timestamp_epoch, temp_c, count(*) OVER (PARTITION BY device_id) AS n_messages
FROM {{decoded_messages}}
WHERE {{is_in_series}}
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY timestamp_epoch DESC, message_id DESC) = 1
