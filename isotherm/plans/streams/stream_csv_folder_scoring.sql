SELECT file_name, device_id, "timestamp", temp_c AS actual_temp_c, {{prediction}} AS predicted_temp_c
FROM {{csv_readings}}, {{current_model}}
WHERE source = 'replay_lines' AND {{has_four_numbers}} AND "timestamp" IS NOT NULL
