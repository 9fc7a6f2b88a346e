SELECT *, temp_c AS actual_temp_c, {{prediction}} AS predicted_temp_c
FROM {{accepted_messages}}, {{current_model}}
