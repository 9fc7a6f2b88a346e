-- Every message with its five fields, whether it is one JSON object, and its parsed time.
WITH texts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at), try(decode(payload)) AS text
    FROM topic_messages
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body FROM texts
), fields AS (
    SELECT
        *,
        body ->> '$.timestamp_utc' AS timestamp_utc,
        [
            CASE
                WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    OR (value ->> '$') IN ('NaN', 'Infinity', '-Infinity')
                THEN try_cast(value ->> '$' AS DOUBLE)
            END
            FOR value IN json_extract(body, ['$.timestamp_epoch', '$.temp_f', '$.temp_c', '$.device_id'])
        ] AS numbers
    FROM objects
)
SELECT
    message_id, partition_no, offset_no, sent_at,
    octet_length(payload)::INTEGER AS payload_bytes,
    body IS NOT NULL AS readable,
    timestamp_utc,
    numbers[1] AS timestamp_epoch, numbers[2] AS temp_f, numbers[3] AS temp_c, numbers[4] AS device_id,
    try_strptime({{minute_text}}, '%d/%m/%Y %H:%M') AS "timestamp"
FROM fields
