WITH lateness AS (
    SELECT
        {{epoch_time}}::DATE AS event_date,
        max(timestamp_epoch) OVER (ORDER BY reading_id) - timestamp_epoch AS late
    FROM readings
    WHERE {{is_timed}}
)
SELECT
    event_date,
    CASE
        WHEN late = 0 THEN 'on_time'
        WHEN late <= 60 THEN 'minute'
        WHEN late <= 600 THEN 'ten_minutes'
        WHEN late <= 3600 THEN 'hour'
        WHEN late <= 86400 THEN 'day'
        ELSE 'longer'
    END AS band,
    count(*) AS n_rows,
    max(late) AS max_late_seconds
FROM lateness
GROUP BY ALL
