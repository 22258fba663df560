WITH s AS (
  SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS bw
  FROM appid_datapoint GROUP BY source, application, time_stamp),
r AS (
  SELECT *, row_number() OVER (PARTITION BY source, application ORDER BY ds DESC) AS rn,
         count(*) OVER (PARTITION BY source, application) AS n
  FROM s)
SELECT source, application, ds, bw FROM r WHERE rn <= 90 AND n >= 90
