SELECT reading_id, device_id, temp_f, temp_c, (temp_f - 32) / 1.8 - temp_c AS gap_c
FROM readings
WHERE isfinite(temp_f) AND isfinite(temp_c) AND abs(gap_c) > 0.25
