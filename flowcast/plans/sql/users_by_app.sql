SELECT source, application, epoch_ms(time_stamp) AS ds, count(DISTINCT target_address) AS user_count
FROM appid_datapoint
GROUP BY source, application, time_stamp
