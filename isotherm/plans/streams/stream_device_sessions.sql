WITH silences AS (
    SELECT
        device_id,
        timestamp_epoch,
        timestamp_epoch - lag(timestamp_epoch) OVER (PARTITION BY device_id ORDER BY timestamp_epoch) AS silence
    FROM {{decoded_messages}}
    WHERE {{is_in_series}}
), numbered AS (
    SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY device_id ORDER BY timestamp_epoch) AS session
    FROM silences
)
SELECT device_id, min(timestamp_epoch) AS first_epoch, max(timestamp_epoch) AS last_epoch, count(*) AS n_rows
FROM numbered
GROUP BY device_id, session
