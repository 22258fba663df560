WITH s AS (
  SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y
  FROM appid_datapoint GROUP BY source, application, time_stamp)
SELECT source, application, ds, y,
  CASE WHEN count(y) OVER w = 12 THEN avg(y) OVER w END AS roll_mean,
  CASE WHEN count(y) OVER w = 12 THEN stddev_samp(y) OVER w END AS roll_std
FROM s
WINDOW w AS (PARTITION BY source, application ORDER BY ds ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
