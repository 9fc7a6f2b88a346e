WITH copied AS (
    FROM {{predictions}}
    JOIN {{three_polls}} ON inserted_at < sees_until AND "timestamp" > cursor_before - INTERVAL 10 MINUTES
)
SELECT doc_id, "timestamp", actual_temp_c, predicted_temp_c, coalesce(poll, 0) AS last_poll
FROM (FROM {{documents}} UNION ALL BY NAME FROM copied)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY last_poll DESC, row_id DESC) = 1
