-- A feature is left out by making it constant, which gives it no weight.
WITH subsets(fit) AS (
    VALUES
        ('none'), ('timestamp_epoch'), ('temp_f'), ('device_id'), ('timestamp_epoch,temp_f'),
        ('timestamp_epoch,device_id'), ('temp_f,device_id'), ('timestamp_epoch,temp_f,device_id')
), trials AS (
    SELECT
        fit,
        {{hashed_split}} AS split,
        if(contains(fit, 'timestamp_epoch'), timestamp_epoch, 0) AS timestamp_epoch,
        if(contains(fit, 'temp_f'), temp_f, 0) AS temp_f,
        if(contains(fit, 'device_id'), device_id, 0) AS device_id,
        temp_c
    FROM subsets, (SELECT * FROM readings WHERE {{is_sound}})
), fit_rows AS (
    SELECT 0.1 AS penalty, * FROM trials WHERE split = 'train'
)
SELECT
    fit AS features,
    sqrt(avg(pow({{prediction}} - temp_c, 2)) FILTER (split = 'train')) AS train_rmse,
    sqrt(avg(pow({{prediction}} - temp_c, 2)) FILTER (split = 'test')) AS test_rmse
FROM subsets LEFT JOIN trials USING (fit) LEFT JOIN {{ridge_fits}} USING (fit)
GROUP BY fit
