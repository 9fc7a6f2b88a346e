WITH sound AS (
    SELECT *, {{epoch_time}}::DATE AS event_date FROM readings WHERE {{is_sound}}
), ids AS (
    SELECT min(model_id) AS oldest, max(model_id) AS newest FROM saved_models
)
SELECT reading_id, event_date, model_id, temp_c AS actual_temp_c, {{prediction}} AS predicted_temp_c
FROM sound, ids, saved_models
WHERE model_id = if(event_date BETWEEN '2023-12-04' AND '2023-12-10', newest, oldest)
