SELECT CAST(application AS VARCHAR) AS value, count(*) AS count
FROM appid_datapoint
WHERE application IS NOT NULL
GROUP BY application
ORDER BY count DESC, value ASC
