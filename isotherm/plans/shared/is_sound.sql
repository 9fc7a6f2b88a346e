{{is_in_series}} AND isfinite(temp_f)
