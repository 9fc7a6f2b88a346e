WITH hours AS (
    SELECT
        date_trunc('hour', "timestamp") AS hour_start,
        count(*) AS n_rows,
        count(*) FILTER (is_finite) AS n_finite,
        avg(actual_temp_c) FILTER (is_finite) AS mean_actual_c,
        avg(predicted_temp_c) FILTER (is_finite) AS mean_predicted_c,
        sqrt(avg(abs_error * abs_error) FILTER (is_finite)) AS rmse,
        max(abs_error) FILTER (is_finite) AS max_abs_error
    FROM {{predictions}}
    GROUP BY ALL
)
SELECT * REPLACE (
    if(abs(mean_actual_c) <= 1e-9, 0, mean_actual_c) AS mean_actual_c,
    if(abs(mean_predicted_c) <= 1e-9, 0, mean_predicted_c) AS mean_predicted_c
)
FROM hours
