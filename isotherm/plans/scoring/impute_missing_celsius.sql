WITH fit_rows AS (
    SELECT 1 AS fit, 0.1 AS penalty, * FROM readings WHERE {{is_sound}}
)
SELECT reading_id, temp_f, {{prediction}} AS imputed_temp_c
FROM readings LEFT JOIN {{ridge_fits}} ON true
WHERE {{is_timed}} AND isfinite(temp_f) AND isfinite(device_id) AND isfinite(temp_c) IS NOT true
