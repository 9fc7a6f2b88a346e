SELECT
    "timestamp"::DATE AS event_date,
    count(*) AS n_predictions,
    count(DISTINCT "timestamp") AS n_time_keys,
    count(DISTINCT (device_id, timestamp_epoch)) AS n_reading_keys,
    n_predictions - n_time_keys AS n_overwritten
FROM {{accepted_messages}}
GROUP BY event_date
