WITH fit_rows AS (
    SELECT 1 AS fit, 0.1 AS penalty, * FROM readings WHERE {{is_finite_reading}}
)
SELECT message_id, "timestamp", temp_c AS actual_temp_c, {{prediction}} AS predicted_temp_c
FROM {{accepted_messages}}, {{ridge_fits}}
