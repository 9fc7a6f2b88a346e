WITH fit_rows AS (
    SELECT 1 AS fit, 0.1 AS penalty, * FROM {{decoded_messages}} WHERE {{is_sound}}
)
SELECT coalesce(n_fitted, 0) AS n_rows, intercept, w_epoch, w_temp_f, w_device
FROM (SELECT 1 AS fit) LEFT JOIN {{ridge_fits}} USING (fit)
