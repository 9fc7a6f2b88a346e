SELECT device_id, reading_id, timestamp_epoch, temp_c, max(timestamp_epoch) OVER () - timestamp_epoch AS silent_seconds
FROM readings
WHERE {{is_in_series}}
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY timestamp_epoch DESC, reading_id DESC) = 1
