SELECT source, application, target_address,
       replace(target_address, '/', '!') AS target_url,
       replace(target_address, '/', '') AS target_plain,
       source || '_' || replace(target_address, '/', '') AS file_key
FROM (SELECT DISTINCT source, application, target_address FROM appid_datapoint
      WHERE source IS NOT NULL AND application IS NOT NULL AND target_address IS NOT NULL)
