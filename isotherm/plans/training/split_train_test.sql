SELECT reading_id, {{hashed_split}} AS split FROM readings
