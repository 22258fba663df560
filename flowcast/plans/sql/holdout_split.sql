WITH s AS (
  SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y
  FROM appid_datapoint
  WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')
    AND app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND byte_count IS NOT NULL AND byte_count <> 0
  GROUP BY source, application, time_stamp),
r AS (
  SELECT *, row_number() OVER (PARTITION BY source, application ORDER BY ds DESC) AS rn,
         count(*) OVER (PARTITION BY source, application) AS n
  FROM s WHERE y IS NOT NULL AND y <> 0)
SELECT source, application, ds, y, rn <= 48 AS is_test FROM r WHERE n > 1400
