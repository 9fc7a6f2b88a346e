WITH in_files AS (
    SELECT device_id, timestamp_epoch, count(*) AS n FROM {{csv_readings}}
    WHERE source = 'replay_lines' AND isfinite(device_id) AND isfinite(timestamp_epoch)
    GROUP BY ALL
), in_topic AS (
    SELECT device_id, timestamp_epoch, count(*) AS n FROM {{decoded_messages}}
    WHERE isfinite(device_id) AND isfinite(timestamp_epoch)
    GROUP BY ALL
)
SELECT
    device_id,
    timestamp_epoch,
    coalesce(in_files.n, 0) AS n_in_files,
    coalesce(in_topic.n, 0) AS n_in_topic,
    CASE WHEN n_in_topic < n_in_files THEN 'missing' WHEN n_in_files = 0 THEN 'foreign' ELSE 'repeated' END AS status
FROM in_files FULL JOIN in_topic USING (device_id, timestamp_epoch)
WHERE n_in_files <> n_in_topic
