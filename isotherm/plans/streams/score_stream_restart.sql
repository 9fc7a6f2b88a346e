SELECT message_id, "timestamp", actual_temp_c, predicted_temp_c, if(sent_at < '2023-12-08', 1, 2) AS run_no
FROM {{scored_messages}}
