SELECT * FROM appid_datapoint
WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND byte_count IS NOT NULL AND byte_count <> 0
