SELECT *, CAST(epoch_ms(time_stamp) AS DATE) AS day
FROM appid_datapoint
WHERE time_stamp >= epoch_ms(TIMESTAMP '2026-08-29 00:00:00') - CAST(90 AS BIGINT) * 86400000
  AND time_stamp < epoch_ms(TIMESTAMP '2026-08-29 00:00:00')
