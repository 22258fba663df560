SELECT source, application, target_address, count(*) AS rows
FROM appid_datapoint
WHERE source IS NOT NULL AND application IS NOT NULL AND target_address IS NOT NULL
GROUP BY source, application, target_address
