SELECT timestamp_epoch, temp_c
FROM readings
WHERE {{is_timed}} AND isfinite(temp_c)
ORDER BY timestamp_epoch DESC, reading_id DESC
LIMIT 1
