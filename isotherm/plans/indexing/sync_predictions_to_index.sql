WITH copied AS (
    FROM {{predictions}} JOIN {{three_polls}} ON inserted_at < sees_until AND "timestamp" > cursor_before
)
SELECT
    doc_id, "timestamp", actual_temp_c, predicted_temp_c,
    greatest({{saved_cursor}}, (SELECT max("timestamp") FROM copied)) AS final_cursor
FROM (FROM {{documents}} UNION ALL BY NAME FROM copied)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY poll DESC NULLS LAST, row_id DESC) = 1
