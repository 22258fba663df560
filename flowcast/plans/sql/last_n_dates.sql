WITH s AS (
  SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS bw
  FROM appid_datapoint GROUP BY source, application, time_stamp),
d AS (
  SELECT source, application, date_trunc('day', ds) AS ds, max(bw) AS y
  FROM s WHERE bw IS NOT NULL GROUP BY source, application, date_trunc('day', ds)),
r AS (SELECT *, dense_rank() OVER (PARTITION BY source, application ORDER BY CAST(ds AS DATE) DESC) AS rk FROM d)
SELECT source, application, ds, y FROM r WHERE rk <= 1
