SELECT
    device_id, timestamp_epoch, reading_id, timestamp_utc, temp_f, temp_c,
    count(*) OVER copies AS n_copies,
    count(DISTINCT temp_c + 0) FILTER (isfinite(temp_c)) OVER copies > 1 AS conflicting
FROM readings
WHERE isfinite(device_id) AND isfinite(timestamp_epoch)
WINDOW copies AS (PARTITION BY device_id, timestamp_epoch)
QUALIFY reading_id = max(reading_id) OVER copies
