SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1
