SELECT * FROM appid_datapoint
WHERE source IS NOT NULL
  AND source NOT IN (SELECT source FROM filter_db WHERE source IS NOT NULL)
