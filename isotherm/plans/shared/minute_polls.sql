-- The cursor around each poll of the one-minute sync.
WITH minutes AS (
    SELECT date_trunc('minute', inserted_at) AS poll_minute, max("timestamp") AS newest
    FROM {{predictions}}
    GROUP BY ALL
)
SELECT
    poll_minute,
    greatest(
        {{saved_cursor}},
        max(newest) OVER (ORDER BY poll_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) AS cursor_before,
    greatest({{saved_cursor}}, max(newest) OVER (ORDER BY poll_minute)) AS cursor_after
FROM minutes
