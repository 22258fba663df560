SELECT source, application, target_address, time_stamp, byte_count, CAST(byte_count AS DOUBLE) / 28800.0 AS bw
FROM appid_datapoint
