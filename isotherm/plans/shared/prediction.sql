intercept + w_epoch * timestamp_epoch + w_temp_f * temp_f + w_device * device_id
