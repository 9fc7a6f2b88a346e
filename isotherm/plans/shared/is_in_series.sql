{{is_timed}} AND isfinite(device_id) AND isfinite(temp_c)
