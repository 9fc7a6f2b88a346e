timestamp_epoch >= 1e9 AND timestamp_epoch < 4e9
