WITH training AS (
    SELECT device_id, floor(temp_f / 5) AS bin FROM {{csv_readings}}
    WHERE source = 'training_lines' AND isfinite(temp_f) AND isfinite(device_id)
), streamed AS (
    SELECT sent_at::DATE AS sent_date, device_id, floor(temp_f / 5) AS bin FROM {{decoded_messages}}
    WHERE isfinite(temp_f) AND isfinite(device_id)
), days AS (
    SELECT
        sent_date,
        count(*) AS n_rows,
        count(*) FILTER (device_id NOT IN (SELECT device_id FROM training)) AS n_unseen
    FROM streamed
    GROUP BY sent_date
), signed_shares AS (
    SELECT sent_date, bin, count(*) / n_rows AS share FROM streamed JOIN days USING (sent_date)
    GROUP BY sent_date, bin, n_rows
    UNION ALL
    SELECT sent_date, bin, -share
    FROM days, (SELECT bin, count(*) / sum(count(*)) OVER () AS share FROM training GROUP BY bin)
), differences AS (
    SELECT sent_date, abs(sum(share)) AS difference FROM signed_shares GROUP BY sent_date, bin
)
SELECT sent_date, n_rows, n_unseen, CASE WHEN EXISTS (FROM training) THEN sum(difference) / 2 END AS distance
FROM days JOIN differences USING (sent_date)
GROUP BY sent_date, n_rows, n_unseen
