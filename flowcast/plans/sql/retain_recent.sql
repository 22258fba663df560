WITH s AS (
  SELECT * FROM appid_datapoint
  UNION ALL
  SELECT * FROM datapoint_backlog WHERE time_stamp > (SELECT max(time_stamp) FROM appid_datapoint))
SELECT *, CAST(epoch_ms(time_stamp) AS DATE) AS day
FROM s
WHERE time_stamp IS NOT NULL AND time_stamp >= (SELECT max(time_stamp) FROM s) - 7776000000
