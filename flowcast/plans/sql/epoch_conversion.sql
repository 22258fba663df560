SELECT time_stamp, epoch_ms(time_stamp) AS ds, epoch_ms(epoch_ms(time_stamp)) AS back_ms,
       epoch_ms(time_stamp + 3600000) AS plus_1h, epoch_ms(time_stamp + 86400000) AS plus_1d,
       date_trunc('day', epoch_ms(time_stamp)) AS midnight
FROM (SELECT DISTINCT time_stamp FROM appid_datapoint WHERE time_stamp IS NOT NULL)
