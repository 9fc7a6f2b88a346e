WITH missed AS (
    FROM {{predictions}} JOIN {{minute_polls}} ON poll_minute = date_trunc('minute', inserted_at)
    WHERE "timestamp" > {{saved_cursor}} AND "timestamp" <= cursor_before
)
SELECT
    lookback_minutes,
    count(*) FILTER ("timestamp" > cursor_before - to_minutes(lookback_minutes)) AS n_recovered,
    count("timestamp") - n_recovered AS n_missed
FROM unnest([0, 1, 10, 60, 240, 1440]) AS lookbacks(lookback_minutes) LEFT JOIN missed ON true
GROUP BY lookback_minutes
