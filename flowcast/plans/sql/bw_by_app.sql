SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS bw
FROM appid_datapoint
GROUP BY source, application, time_stamp
