WITH c AS (
  SELECT source, application, target_address FROM (
    SELECT count(*) AS n, source, application, target_address FROM appid_datapoint
    WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 GROUP BY source, application, target_address) x
  WHERE n > 1400 AND source IS NOT NULL
    AND source NOT IN (SELECT source FROM filter_db WHERE source IS NOT NULL)
  ORDER BY source, application, target_address LIMIT 100)
SELECT * FROM appid_datapoint WHERE (source, application, target_address) IN (SELECT * FROM c)
