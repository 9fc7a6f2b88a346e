SELECT "timestamp", actual_temp_c, predicted_temp_c FROM {{scored_messages}}
