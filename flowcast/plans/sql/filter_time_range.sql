SELECT * FROM appid_datapoint
WHERE time_stamp < (SELECT max(time_stamp) FROM appid_datapoint)
