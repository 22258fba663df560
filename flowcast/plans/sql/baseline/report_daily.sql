WITH f AS (SELECT * FROM appid_datapoint),
cat AS (
  SELECT source, application, target_address FROM (
    SELECT count(*) AS n, source, application, target_address FROM appid_datapoint
    WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 GROUP BY source, application, target_address) c
  WHERE n > 1400 AND source IS NOT NULL
    AND source NOT IN (SELECT source FROM filter_db WHERE source IS NOT NULL)
  ORDER BY source, application, target_address LIMIT 100),
cat_apps AS (SELECT DISTINCT application FROM cat ORDER BY application LIMIT 10),
cat_srcs AS (SELECT DISTINCT source FROM cat ORDER BY source LIMIT 2),
top4 AS (
  SELECT source, target_address FROM (
    SELECT source, target_address,
           row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, target_address) AS rk
    FROM (SELECT source, target_address, time_stamp, sum(byte_count) AS b
          FROM f WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND source IN (SELECT source FROM cat_srcs)
          GROUP BY source, target_address, time_stamp) p
    WHERE b IS NOT NULL AND b <> 0
    GROUP BY source, target_address) r
  WHERE rk <= 100),
series AS (
SELECT 'p1' AS report, source, application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'daily' AS profile, ds, y FROM (SELECT source, application, date_trunc('day', ds) AS ds, max(y) AS y FROM (SELECT * FROM (SELECT source, application, epoch_ms(time_stamp) AS ds, avg(CAST(app_rsp_time AS DOUBLE)) AS y FROM (SELECT * FROM f WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) s GROUP BY source, application, time_stamp) a WHERE y IS NOT NULL AND y <> 0) c WHERE y IS NOT NULL GROUP BY source, application, date_trunc('day', ds)) z
UNION ALL
SELECT 'p2' AS report, source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'daily' AS profile, ds, y FROM (SELECT source, date_trunc('day', ds) AS ds, max(y) AS y FROM (SELECT source, epoch_ms(time_stamp) AS ds, CAST(count(DISTINCT application) AS DOUBLE) AS y FROM (SELECT * FROM f WHERE TRUE) s GROUP BY source, time_stamp) c WHERE y IS NOT NULL GROUP BY source, date_trunc('day', ds)) z
UNION ALL
SELECT 'p3' AS report, source, application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'daily' AS profile, ds, y FROM (SELECT source, application, date_trunc('day', ds) AS ds, max(y) AS y FROM (SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(count(DISTINCT target_address) AS DOUBLE) AS y FROM (SELECT * FROM f WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) s GROUP BY source, application, time_stamp) c WHERE y IS NOT NULL GROUP BY source, application, date_trunc('day', ds)) z
UNION ALL
SELECT 'p6' AS report, CAST(NULL AS VARCHAR) AS source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, location, 'daily' AS profile, ds, y FROM (SELECT location, date_trunc('day', ds) AS ds, max(y) AS y FROM (SELECT * FROM (SELECT location, epoch_ms(time_stamp) AS ds, CAST(count(DISTINCT target_address) AS DOUBLE) AS y FROM (SELECT r.*, h.location FROM (SELECT * FROM f WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) r LEFT JOIN appid_attribute h ON r.target_attribute_id = h.attribute_id) s GROUP BY location, time_stamp) b WHERE location IS NOT NULL) c WHERE y IS NOT NULL GROUP BY location, date_trunc('day', ds)) z
UNION ALL
SELECT 'p7' AS report, CAST(NULL AS VARCHAR) AS source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, location, 'daily' AS profile, ds, y FROM (SELECT location, date_trunc('day', ds) AS ds, max(y) AS y FROM (SELECT * FROM (SELECT location, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y FROM (SELECT r.*, h.location FROM (SELECT * FROM f WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND byte_count IS NOT NULL AND byte_count <> 0 AND application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) r LEFT JOIN appid_attribute h ON r.target_attribute_id = h.attribute_id) s GROUP BY location, time_stamp) b WHERE y IS NOT NULL AND y <> 0 AND location IS NOT NULL) c WHERE y IS NOT NULL GROUP BY location, date_trunc('day', ds)) z
UNION ALL
SELECT 'p8' AS report, source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'daily' AS profile, ds, y FROM (SELECT source, date_trunc('day', ds) AS ds, max(y) AS y FROM (SELECT source, epoch_ms(time_stamp) AS ds, CAST(count(DISTINCT target_address) AS DOUBLE) AS y FROM (SELECT * FROM f WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) s GROUP BY source, time_stamp) c WHERE y IS NOT NULL GROUP BY source, date_trunc('day', ds)) z
UNION ALL
SELECT 'p9' AS report, source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'daily' AS profile, ds, y FROM (SELECT source, date_trunc('day', ds) AS ds, max(y) AS y FROM (SELECT * FROM (SELECT source, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y FROM (SELECT * FROM f WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND byte_count IS NOT NULL AND byte_count <> 0 AND application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) s GROUP BY source, time_stamp) b WHERE y IS NOT NULL AND y <> 0) c WHERE y IS NOT NULL GROUP BY source, date_trunc('day', ds)) z
UNION ALL
SELECT 'p10' AS report, source, application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'daily' AS profile, ds, y FROM (SELECT source, application, date_trunc('day', ds) AS ds, max(y) AS y FROM (SELECT * FROM (SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y FROM (SELECT * FROM f WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND byte_count IS NOT NULL AND byte_count <> 0 AND application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) s GROUP BY source, application, time_stamp) b WHERE y IS NOT NULL AND y <> 0) c WHERE y IS NOT NULL GROUP BY source, application, date_trunc('day', ds)) z
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY report, profile, source, application, target_address, location ORDER BY ds DESC) AS rn,
         count(*) OVER (PARTITION BY report, profile, source, application, target_address, location) AS n
  FROM series),
t AS (SELECT *, n AS length, rn <= 30 AS is_test, CASE WHEN report IN ('p1', 'p6', 'p10') THEN 'q75' WHEN report IN ('p7', 'p9') THEN 'median' END AS rule FROM r WHERE TRUE),
g AS (SELECT * FROM t WHERE length > 60),
st AS (
  SELECT report, profile, source, application, target_address, location,
         quantile_cont(y, 0.5) AS med, quantile_cont(y, 0.75) AS q75, max(y) AS mx,
         quantile_cont(y, 0.5) FILTER (WHERE NOT is_test) AS tmed,
         quantile_cont(y, 0.75) FILTER (WHERE NOT is_test) AS tq75,
         max(y) FILTER (WHERE NOT is_test) AS tmx,
         max(ds) FILTER (WHERE NOT is_test) AS last_train
  FROM g GROUP BY report, profile, source, application, target_address, location),
m AS (
  SELECT g.*, st.last_train,
    CASE WHEN g.rule = 'median' AND st.mx - st.med >= 2 * st.med AND g.y >= 2 * st.med THEN NULL
         WHEN g.rule = 'q75' AND st.mx - st.med >= 2 * st.q75 AND g.y >= 2 * st.q75 THEN NULL
         ELSE g.y END AS y_fit,
    CASE WHEN g.is_test THEN NULL
         WHEN g.rule = 'median' AND st.tmx - st.tmed >= 2 * st.tmed AND g.y >= 2 * st.tmed THEN NULL
         WHEN g.rule = 'q75' AND st.tmx - st.tmed >= 2 * st.tq75 AND g.y >= 2 * st.tq75 THEN NULL
         ELSE g.y END AS y_train
  FROM g JOIN st ON g.report IS NOT DISTINCT FROM st.report AND g.profile IS NOT DISTINCT FROM st.profile AND g.source IS NOT DISTINCT FROM st.source AND g.application IS NOT DISTINCT FROM st.application AND g.target_address IS NOT DISTINCT FROM st.target_address AND g.location IS NOT DISTINCT FROM st.location),
v AS (
  SELECT *, avg(y_train) OVER (PARTITION BY report, profile, source, application, target_address, location) AS pred,
         count(y_fit) OVER (PARTITION BY report, profile, source, application, target_address, location) AS nfit, count(y_train) OVER (PARTITION BY report, profile, source, application, target_address, location) AS ntrain
  FROM m)
SELECT report, source, application, target_address, location, ds, y, pred AS yhat, y - pred AS error_test,
       CASE WHEN y <> 0 THEN abs(100 * (y - pred) / y) END AS APE
FROM v
WHERE is_test AND pred IS NOT NULL
  AND (report <> 'p1' OR (nfit >= 10 AND ntrain >= 10))
  AND epoch_ms(ds) - epoch_ms(last_train) > 0
  AND (epoch_ms(ds) - epoch_ms(last_train)) % 86400000 = 0
  AND (epoch_ms(ds) - epoch_ms(last_train)) / 86400000 <= 30
