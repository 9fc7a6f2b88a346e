WITH sound AS (
    SELECT *, timestamp_epoch < epoch(TIMESTAMP '2023-12-14') AS is_train FROM readings WHERE {{is_sound}}
), fit_rows AS (
    SELECT 1 AS fit, 0.1 AS penalty, * FROM sound WHERE is_train
), measured AS (
    SELECT
        (SELECT count(*) FROM sound WHERE is_train) AS n_train,
        (SELECT count(*) FROM sound WHERE NOT is_train) AS n_test,
        (SELECT model_id FROM {{current_model}}) AS current_model_id,
        (SELECT sqrt(avg(pow({{prediction}} - temp_c, 2))) FROM sound, {{current_model}} WHERE NOT is_train)
            AS current_rmse,
        (SELECT sqrt(avg(pow({{prediction}} - temp_c, 2))) FROM sound, {{ridge_fits}} WHERE NOT is_train)
            AS candidate_rmse
)
SELECT *, coalesce(candidate_rmse < current_rmse, false) AS promoted FROM measured
