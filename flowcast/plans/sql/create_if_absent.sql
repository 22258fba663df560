WITH c AS (
  SELECT count(*) AS count, source, application, target_address
  FROM appid_datapoint
  WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0
  GROUP BY source, application, target_address)
SELECT count, source, application, target_address, CAST(1 AS INTEGER) AS count_flag
FROM c
WHERE count > 1400 AND source IS NOT NULL
  AND source NOT IN (SELECT source FROM filter_db WHERE source IS NOT NULL)
ORDER BY source, application, target_address
LIMIT 100
