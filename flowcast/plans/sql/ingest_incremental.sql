SELECT *, CAST(epoch_ms(time_stamp) AS DATE) AS day
FROM datapoint_backlog
WHERE time_stamp > (SELECT max(time_stamp) FROM appid_datapoint)
