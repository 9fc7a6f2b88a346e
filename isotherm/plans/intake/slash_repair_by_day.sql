WITH repaired AS (
    -- As text, a blob shows each backslash as \x5C, which also works for bytes that are not UTF-8.
    SELECT * REPLACE (replace(payload::VARCHAR, '\x5C/', '/')::BLOB AS payload) FROM topic_messages
), judged_before AS {{judged_messages}},
judged_after AS (WITH topic_messages AS (FROM repaired) FROM {{judged_messages}})
SELECT
    earlier.sent_at::DATE AS sent_date,
    count(*) AS n_messages,
    count(*) FILTER (earlier.payload_bytes > later.payload_bytes) AS n_repaired,
    coalesce(sum(earlier.payload_bytes - later.payload_bytes), 0)::BIGINT AS n_slashes,
    count(*) FILTER (earlier.reason IS NULL) AS n_accepted_before,
    count(*) FILTER (later.reason IS NULL) AS n_accepted_after,
    count(*) FILTER ((earlier.reason IS NULL) <> (later.reason IS NULL)) AS n_outcome_changed
FROM judged_before AS earlier JOIN judged_after AS later USING (message_id)
GROUP BY ALL
