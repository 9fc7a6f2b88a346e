WITH sound AS (
    SELECT *, {{epoch_time}}::DATE AS day FROM readings WHERE {{is_sound}}
), fit_rows AS (
    SELECT fit, 0.1 AS penalty, timestamp_epoch, temp_f, device_id, temp_c
    FROM sound JOIN (SELECT DISTINCT day AS fit FROM sound) ON day < fit
)
SELECT
    day AS test_date,
    n_fitted AS n_train,
    count(*) AS n_test,
    w_temp_f,
    sqrt(avg(pow({{prediction}} - temp_c, 2))) AS rmse
FROM sound JOIN {{ridge_fits}} ON fit = day
WHERE n_fitted >= 100
GROUP BY ALL
