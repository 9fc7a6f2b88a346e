SELECT
    poll_minute,
    count(*) AS n_inserted,
    count(*) FILTER ("timestamp" > cursor_before) AS n_read,
    cursor_before,
    cursor_after
FROM {{predictions}} JOIN {{minute_polls}} ON poll_minute = date_trunc('minute', inserted_at)
GROUP BY ALL
