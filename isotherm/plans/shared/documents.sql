SELECT doc_id, make_timestamp(epoch_us(event_ts)) AS "timestamp", actual_temp_c, predicted_temp_c
FROM index_documents
