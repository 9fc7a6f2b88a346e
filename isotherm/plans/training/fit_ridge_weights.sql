WITH fit_rows AS (
    SELECT 1 AS fit, 0.1 AS penalty, * FROM readings WHERE {{is_finite_reading}}
)
SELECT
    count(*) AS n_rows,
    any_value(intercept) AS intercept,
    any_value(w_epoch) AS w_epoch,
    any_value(w_temp_f) AS w_temp_f,
    any_value(w_device) AS w_device,
    sqrt(avg(pow({{prediction}} - temp_c, 2))) AS rmse
FROM fit_rows JOIN {{ridge_fits}} USING (fit)
