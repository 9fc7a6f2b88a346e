SELECT message_id, payload_bytes, timestamp_utc, timestamp_epoch, temp_f, temp_c, device_id
FROM {{decoded_messages}}
