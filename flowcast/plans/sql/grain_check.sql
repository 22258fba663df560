WITH p AS (
  SELECT source, application, target_address, time_stamp, count(*) AS n
  FROM appid_datapoint GROUP BY source, application, target_address, time_stamp)
SELECT source, application, target_address, sum(n) AS rows, count(time_stamp) AS stamps,
       max(CASE WHEN time_stamp IS NOT NULL THEN n END) AS max_per_stamp
FROM p GROUP BY source, application, target_address
