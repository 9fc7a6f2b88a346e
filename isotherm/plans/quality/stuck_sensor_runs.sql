WITH measurements AS (
    SELECT * FROM readings
    WHERE {{is_in_series}}
    QUALIFY row_number() OVER (PARTITION BY device_id, timestamp_epoch ORDER BY reading_id DESC) = 1
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY device_id ORDER BY timestamp_epoch)
            - row_number() OVER (PARTITION BY device_id, temp_c ORDER BY timestamp_epoch) AS run
    FROM measurements
)
SELECT device_id, min(timestamp_epoch) AS first_epoch, max(timestamp_epoch) AS last_epoch, count(*) AS n_rows, temp_c
FROM numbered
GROUP BY device_id, temp_c, run
HAVING n_rows >= 20
