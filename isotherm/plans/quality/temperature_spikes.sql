WITH baselines AS (
    SELECT reading_id, device_id, temp_c, count(*) OVER recent AS n_baseline, avg(temp_c) OVER recent AS mean
    FROM readings
    WHERE {{is_in_series}}
    WINDOW recent AS (
        PARTITION BY device_id ORDER BY timestamp_epoch RANGE BETWEEN 600 PRECEDING AND CURRENT ROW EXCLUDE GROUP
    )
)
SELECT reading_id, device_id, temp_c, n_baseline, if(abs(mean) <= 1e-9, 0, mean) AS baseline_temp_c
FROM baselines
WHERE n_baseline >= 3 AND round(abs(temp_c - mean), 6) > 5
