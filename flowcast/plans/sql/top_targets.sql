WITH pts AS (
  SELECT source, target_address, time_stamp, sum(byte_count) AS b
  FROM appid_datapoint WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0
  GROUP BY source, target_address, time_stamp),
c AS (
  SELECT source, target_address, count(*) AS points
  FROM pts WHERE b IS NOT NULL AND b <> 0 GROUP BY source, target_address),
r AS (
  SELECT source, target_address, points,
         CAST(row_number() OVER (PARTITION BY source ORDER BY points DESC, target_address ASC) AS INTEGER) AS rank
  FROM c)
SELECT * FROM r WHERE rank <= 100
