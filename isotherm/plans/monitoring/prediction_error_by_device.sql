WITH errors AS (
    SELECT device_id, {{prediction}} - temp_c AS error FROM readings, {{current_model}} WHERE {{is_sound}}
)
SELECT
    device_id,
    count(*) AS n_rows,
    avg(error) AS bias,
    sqrt(avg(error * error)) AS rmse,
    sum(error * error) / nullif(sum(sum(error * error)) OVER (), 0) AS error_share
FROM errors
GROUP BY device_id
