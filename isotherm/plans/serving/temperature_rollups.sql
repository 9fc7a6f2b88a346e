SELECT
    grain,
    device_id,
    date_trunc(grain, {{epoch_time}}) AS period_start,
    count(*) AS n_rows,
    min(temp_c) AS min_temp_c,
    max(temp_c) AS max_temp_c,
    if(abs(avg(temp_c)) <= 1e-9, 0, avg(temp_c)) AS mean_temp_c
FROM readings, (VALUES ('hour'), ('day')) AS grains(grain)
WHERE {{is_in_series}}
GROUP BY ALL
