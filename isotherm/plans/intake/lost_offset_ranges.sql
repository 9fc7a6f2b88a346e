SELECT
    partition_no,
    lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no, sent_at) + 1 AS first_lost,
    offset_no - 1 AS last_lost,
    offset_no - first_lost AS n_lost,
    make_timestamp(epoch_us(sent_at)) AS resumed_at
FROM topic_messages
QUALIFY n_lost > 0
