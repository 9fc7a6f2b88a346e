SELECT
    reading_id,
    coalesce(timestamp_epoch, 'NaN') AS f_epoch,
    coalesce(temp_f, 'NaN') AS f_temp_f,
    coalesce(device_id, 'NaN') AS f_device,
    temp_c AS actual_temp_c,
    coalesce({{prediction}}, 'NaN') AS predicted_temp_c
FROM readings, {{current_model}}
