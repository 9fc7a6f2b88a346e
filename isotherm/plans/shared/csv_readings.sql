-- The records of both CSV tables under the fixed schema, with their parsed time.
WITH typed AS (
    SELECT
        *,
        fields[1] AS timestamp_utc,
        [CASE WHEN {{is_number}} THEN try_cast(trim(field) AS DOUBLE) END FOR field IN fields[2:5]] AS numbers
    FROM {{csv_records}}
)
SELECT
    source, file_name, timestamp_utc,
    numbers[1] AS timestamp_epoch, numbers[2] AS temp_f, numbers[3] AS temp_c, numbers[4] AS device_id,
    len(fields) <> 5 OR list_count(numbers) < list_count(fields[2:5]) AS malformed,
    try_strptime({{minute_text}}, '%d/%m/%Y %H:%M') AS "timestamp",
    fields
FROM typed
