WITH p AS (
  SELECT DISTINCT application, source, target_address FROM appid_datapoint
  WHERE application IS NOT NULL AND source IS NOT NULL AND target_address IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY application ORDER BY source, target_address) AS rn FROM p)
SELECT application, source, target_address FROM r WHERE rn <= 12
