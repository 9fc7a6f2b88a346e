make_timestamp(floor(timestamp_epoch)::BIGINT * 1000000)
