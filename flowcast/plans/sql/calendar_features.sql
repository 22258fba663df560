SELECT time_stamp, epoch_ms(time_stamp) AS ds, CAST(epoch_ms(time_stamp) AS DATE) AS date,
       CAST(hour(epoch_ms(time_stamp)) AS INTEGER) AS hour,
       CAST(isodow(epoch_ms(time_stamp)) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT time_stamp FROM appid_datapoint WHERE time_stamp IS NOT NULL)
