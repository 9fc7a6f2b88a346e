SELECT
    "timestamp"::DATE AS event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY abs_error DESC, row_id)::INTEGER AS place,
    row_id, actual_temp_c, predicted_temp_c, abs_error
FROM {{predictions}}
WHERE is_finite
QUALIFY place <= 10
