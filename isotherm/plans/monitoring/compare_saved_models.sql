WITH errors AS (
    SELECT model_id, {{prediction}} - temp_c AS error FROM readings, saved_models WHERE {{is_sound}}
)
SELECT
    model_id,
    count(*) AS n_rows,
    avg(error) AS bias,
    avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse,
    row_number() OVER (ORDER BY rmse, model_id DESC) = 1 AS is_best
FROM errors
GROUP BY model_id
