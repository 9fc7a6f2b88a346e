-- Every message with the first check that it fails; null if it is accepted.
SELECT
    *,
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN timestamp_utc IS NULL OR NOT {{has_four_numbers}} THEN 'incomplete'
        WHEN "timestamp" IS NULL THEN 'bad_time'
    END AS reason
FROM {{decoded_messages}}
