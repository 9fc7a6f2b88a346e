WITH errors AS (
    SELECT message_id, device_id, {{prediction}} - temp_c AS error_c
    FROM {{decoded_messages}}, {{current_model}}
    WHERE {{is_sound}}
), runs AS (
    SELECT *, count(*) FILTER (abs(error_c) <= 1) OVER (PARTITION BY device_id ORDER BY message_id) AS run
    FROM errors
)
SELECT message_id, device_id, min(message_id) OVER breaches AS first_message_id, error_c
FROM runs
WHERE abs(error_c) > 1
WINDOW breaches AS (PARTITION BY device_id, run ORDER BY message_id)
QUALIFY row_number() OVER breaches = 3
