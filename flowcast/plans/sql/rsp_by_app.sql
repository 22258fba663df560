SELECT source, application, epoch_ms(time_stamp) AS ds, avg(CAST(app_rsp_time AS DOUBLE)) AS app_rsp_time
FROM appid_datapoint
GROUP BY source, application, time_stamp
HAVING avg(app_rsp_time) IS NOT NULL AND avg(app_rsp_time) <> 0
