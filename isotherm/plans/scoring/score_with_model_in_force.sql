SELECT message_id, model_id, "timestamp", temp_c AS actual_temp_c, {{prediction}} AS predicted_temp_c
FROM {{accepted_messages}} LEFT JOIN saved_models ON epoch_us(saved_at) <= epoch_us(sent_at)
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY saved_at DESC, model_id DESC) = 1
