WITH agreement AS (
    SELECT
        device_id,
        date_trunc('minute', {{epoch_time}}) AS minute,
        try_strptime({{minute_text}}, '%d/%m/%Y %H:%M') IS NOT DISTINCT FROM minute AS day_first,
        try_strptime({{minute_text}}, '%m/%d/%Y %H:%M') IS NOT DISTINCT FROM minute AS month_first
    FROM readings
    WHERE {{is_timed}} AND isfinite(device_id)
)
SELECT
    device_id,
    count(*) FILTER (day_first AND NOT month_first) AS n_day_first,
    count(*) FILTER (month_first AND NOT day_first) AS n_month_first,
    count(*) FILTER (day_first AND month_first) AS n_both,
    count(*) FILTER (NOT day_first AND NOT month_first) AS n_neither,
    CASE sign(n_day_first - n_month_first) WHEN 1 THEN 'day_first' WHEN -1 THEN 'month_first' ELSE 'unknown' END
        AS verdict
FROM agreement
GROUP BY device_id
