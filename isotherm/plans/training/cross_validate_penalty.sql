WITH trials AS (
    SELECT {'penalty': penalty, 'held_out': held_out} AS fit, *, (reading_id % 5 + 5) % 5 = held_out AS is_held_out
    FROM readings, unnest([0.001, 0.01, 0.1, 1, 10]::DOUBLE[]) AS penalties(penalty), range(5) AS folds(held_out)
    WHERE {{is_sound}}
), fit_rows AS (
    SELECT fit, penalty, timestamp_epoch, temp_f, device_id, temp_c FROM trials WHERE NOT is_held_out
), errors AS (
    SELECT penalty, held_out, sqrt(avg(pow({{prediction}} - temp_c, 2))) AS rmse
    FROM trials JOIN {{ridge_fits}} USING (fit)
    WHERE is_held_out
    GROUP BY ALL
)
SELECT
    penalty,
    avg(rmse) AS mean_rmse,
    max(rmse) AS max_rmse,
    row_number() OVER (ORDER BY avg(rmse), penalty DESC) = 1 AS is_best
FROM errors
GROUP BY penalty
HAVING count(*) = 5
