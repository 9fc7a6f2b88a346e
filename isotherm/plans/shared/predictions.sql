-- The stored predictions with their times in UTC, their document id and their error.
SELECT
    row_id, batch_id, actual_temp_c, predicted_temp_c,
    make_timestamp(epoch_us(event_ts)) AS "timestamp",
    make_timestamp(epoch_us(inserted_at)) AS inserted_at,
    strftime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') AS doc_id,
    isfinite(actual_temp_c) AND isfinite(predicted_temp_c) AS is_finite,
    abs(predicted_temp_c - actual_temp_c) AS abs_error
FROM stored_predictions
