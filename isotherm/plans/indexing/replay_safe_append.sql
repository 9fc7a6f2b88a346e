SELECT batch_id, "timestamp", actual_temp_c, predicted_temp_c
FROM {{predictions}}
QUALIFY inserted_at = max(inserted_at) OVER (PARTITION BY batch_id)
