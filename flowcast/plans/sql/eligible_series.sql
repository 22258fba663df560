WITH h AS (
  SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y
  FROM appid_datapoint
  WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')
    AND app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND byte_count IS NOT NULL AND byte_count <> 0
  GROUP BY source, application, time_stamp),
d AS (
  SELECT source, application, date_trunc('day', ds) AS ds, max(y) AS y
  FROM h WHERE y IS NOT NULL AND y <> 0 GROUP BY source, application, date_trunc('day', ds))
SELECT source, application, count(*) AS points FROM d
WHERE source IS NOT NULL AND source NOT IN (SELECT source FROM filter_db WHERE source IS NOT NULL)
GROUP BY source, application HAVING count(*) > 60
