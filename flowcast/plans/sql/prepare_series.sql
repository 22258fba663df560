WITH s AS (
  SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y
  FROM appid_datapoint
  WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')
    AND app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND byte_count IS NOT NULL AND byte_count <> 0
  GROUP BY source, application, time_stamp),
nz AS (SELECT * FROM s WHERE y IS NOT NULL AND y <> 0),
r AS (
  SELECT *, row_number() OVER (PARTITION BY source, application ORDER BY ds DESC) AS rn,
         count(*) OVER (PARTITION BY source, application) AS n
  FROM nz),
g AS (SELECT *, rn <= 48 AS is_test FROM r WHERE n > 1400),
st AS (
  SELECT source, application,
         quantile_cont(y, 0.5) AS med, quantile_cont(y, 0.75) AS q75, max(y) AS mx,
         quantile_cont(y, 0.5) FILTER (WHERE NOT is_test) AS tmed,
         quantile_cont(y, 0.75) FILTER (WHERE NOT is_test) AS tq75,
         max(y) FILTER (WHERE NOT is_test) AS tmx
  FROM g GROUP BY source, application)
SELECT g.source, g.application, g.ds, g.y,
       CASE WHEN st.mx - st.med >= 2 * st.q75 AND g.y >= 2 * st.q75 THEN NULL ELSE g.y END AS y_fit,
       CASE WHEN g.is_test THEN NULL
            WHEN st.tmx - st.tmed >= 2 * st.tq75 AND g.y >= 2 * st.tq75 THEN NULL ELSE g.y END AS y_train,
       g.is_test
FROM g JOIN st ON g.source = st.source AND g.application = st.application
