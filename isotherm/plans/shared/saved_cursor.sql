SELECT make_timestamp(epoch_us(max(cursor_ts))) FROM sync_cursor
