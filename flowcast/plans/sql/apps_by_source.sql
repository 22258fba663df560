SELECT source, epoch_ms(time_stamp) AS ds, count(DISTINCT application) AS app_count
FROM appid_datapoint
GROUP BY source, time_stamp
