SELECT source, application, target_address, epoch_ms(time_stamp) AS ds, CAST(byte_count AS DOUBLE) / 28800.0 AS bw
FROM appid_datapoint
WHERE byte_count IS NOT NULL
