SELECT
    time_bucket(INTERVAL 15 MINUTES, {{epoch_time}}) - to_minutes(15 * quarters_back) AS window_start,
    count(*) AS n_rows,
    sqrt(avg(pow({{prediction}} - temp_c, 2))) AS rmse,
    max(abs({{prediction}} - temp_c)) AS max_abs_error
FROM {{decoded_messages}}, {{current_model}}, range(4) AS shifts(quarters_back)
WHERE {{is_sound}}
GROUP BY ALL
