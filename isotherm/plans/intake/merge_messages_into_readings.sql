WITH history AS (
    SELECT * FROM readings
    WHERE {{has_four_numbers}}
    QUALIFY row_number() OVER (PARTITION BY device_id, timestamp_epoch ORDER BY reading_id DESC) = 1
), streamed AS (
    SELECT * FROM {{accepted_messages}}
    QUALIFY row_number() OVER (PARTITION BY device_id, timestamp_epoch ORDER BY message_id DESC) = 1
)
SELECT
    device_id,
    timestamp_epoch,
    coalesce(streamed.temp_f, history.temp_f) AS temp_f,
    coalesce(streamed.temp_c, history.temp_c) AS temp_c,
    CASE
        WHEN reading_id IS NULL THEN 'inserted'
        WHEN streamed.temp_f <> history.temp_f OR streamed.temp_c <> history.temp_c THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM history FULL JOIN streamed USING (device_id, timestamp_epoch)
