SELECT source, application, target_address AS target, epoch_ms(time_stamp) AS ds, byte_count, app_rsp_time
FROM appid_datapoint
