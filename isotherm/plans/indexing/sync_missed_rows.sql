SELECT row_id, "timestamp", actual_temp_c, predicted_temp_c, cursor_before
FROM {{predictions}} JOIN {{minute_polls}} ON poll_minute = date_trunc('minute', inserted_at)
WHERE "timestamp" > {{saved_cursor}} AND "timestamp" <= cursor_before
