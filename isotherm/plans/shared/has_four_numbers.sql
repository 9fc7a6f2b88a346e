coalesce(NOT (isnan(timestamp_epoch) OR isnan(temp_f) OR isnan(temp_c) OR isnan(device_id)), false)
