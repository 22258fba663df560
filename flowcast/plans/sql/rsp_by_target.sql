SELECT source, application, target_address, epoch_ms(time_stamp) AS ds,
       CAST(app_rsp_time AS DOUBLE) AS app_rsp_time
FROM appid_datapoint
WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0
