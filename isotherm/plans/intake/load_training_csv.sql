SELECT file_name, timestamp_utc, timestamp_epoch, temp_f, temp_c, device_id, malformed
FROM {{csv_readings}}
WHERE source = 'training_lines'
