WITH gaps AS (
    SELECT
        device_id,
        timestamp_epoch / 86400 AS day,
        (temp_f - 32) / 1.8 - temp_c AS any_gap,
        abs(any_gap) > greatest(10 * abs((temp_c - 32) / 1.8 - temp_f), 0.25) AS is_swapped,
        abs(any_gap) > greatest(10 * abs(temp_f - temp_c), 0.25) AS is_mislabelled,
        CASE WHEN NOT (is_swapped OR is_mislabelled) THEN any_gap END AS gap
    FROM readings
    WHERE {{is_sound}}
)
SELECT
    device_id,
    count(*) AS n_rows,
    count(*) FILTER (is_swapped) AS n_swapped,
    count(*) FILTER (is_mislabelled) AS n_mislabelled,
    max(day) - min(day) AS days_seen,
    nullif(regr_slope(gap, day), 'NaN'::DOUBLE) AS drift_c_per_day,
    regr_intercept(gap, day) + drift_c_per_day * max(day) AS latest_gap_c,
    abs(drift_c_per_day) * days_seen > 0.25 AS is_drifting
FROM gaps
GROUP BY device_id
HAVING days_seen >= 1
