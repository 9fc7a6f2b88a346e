SELECT
    message_id, "timestamp" AS timestamp_utc, timestamp_epoch, temp_f, temp_c, device_id,
    "timestamp"::DATE AS event_date
FROM {{accepted_messages}}
