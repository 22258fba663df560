SELECT count(*) AS count, source, application, target_address,
       CAST(CASE WHEN count(*) > 1400 THEN 1 ELSE 0 END AS INTEGER) AS count_flag
FROM appid_datapoint WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0
GROUP BY source, application, target_address
