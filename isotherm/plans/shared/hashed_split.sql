CASE WHEN ('0x' || md5(reading_id::VARCHAR)[1:8])::BIGINT % 100 < 90 THEN 'train' ELSE 'test' END
