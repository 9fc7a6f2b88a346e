WITH retimed AS (
    SELECT * RENAME ("timestamp" AS text_time), try(date_trunc('minute', {{epoch_time}})) AS minute
    FROM {{decoded_messages}}
    WHERE {{is_sound}}
)
SELECT
    message_id,
    device_id,
    if(text_time IS NULL, 'dropped', 'misdated') AS cause,
    text_time,
    minute AS "timestamp",
    temp_c AS actual_temp_c,
    {{prediction}} AS predicted_temp_c
FROM retimed, {{current_model}}
WHERE text_time IS DISTINCT FROM minute
