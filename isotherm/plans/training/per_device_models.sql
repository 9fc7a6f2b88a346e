WITH fit_rows AS (
    SELECT device_id AS fit, 0.1 AS penalty, * FROM readings WHERE {{is_sound}}
)
SELECT device_id, count(*) AS n_rows, intercept, w_epoch, w_temp_f, sqrt(avg(pow({{prediction}} - temp_c, 2))) AS rmse
FROM fit_rows JOIN {{ridge_fits}} USING (fit)
WHERE n_fitted >= 10
GROUP BY ALL
