SELECT DISTINCT source, application, target_address FROM appid_datapoint
WHERE source IS NOT NULL AND application IS NOT NULL AND target_address IS NOT NULL
ORDER BY source, application, target_address LIMIT 100
