WITH k AS (
  SELECT source, application, target_address FROM appid_datapoint
  WHERE source IS NOT NULL AND application IS NOT NULL AND target_address IS NOT NULL
  ORDER BY source, application, target_address LIMIT 1)
SELECT f.* FROM appid_datapoint f JOIN k
  ON f.source = k.source AND f.application = k.application AND f.target_address = k.target_address
