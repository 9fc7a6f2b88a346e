isfinite(timestamp_epoch) AND isfinite(temp_f) AND isfinite(temp_c) AND isfinite(device_id)
