SELECT
    sent_at::DATE AS sent_date,
    partition_no,
    count(*) AS n_messages,
    coalesce(sum(payload_bytes), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (reason = 'unreadable') AS n_unreadable,
    count(*) FILTER (reason = 'incomplete') AS n_incomplete,
    count(*) FILTER (reason = 'bad_time') AS n_bad_time,
    count(*) FILTER (reason IS NULL) AS n_accepted
FROM {{judged_messages}}
GROUP BY ALL
