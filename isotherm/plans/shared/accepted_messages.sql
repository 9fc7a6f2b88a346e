SELECT * FROM {{judged_messages}} WHERE reason IS NULL
