WITH last AS (
  SELECT source, application, max(time_stamp) AS last
  FROM appid_datapoint WHERE time_stamp IS NOT NULL GROUP BY source, application)
SELECT source, application, epoch_ms(last + k * 3600000) AS ds
FROM last, range(1, 25) AS t(k)
