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
  WHERE rk <= 100)
SELECT 'p1' AS report, source, application, target_address, CAST(NULL AS VARCHAR) AS location, 'hourly' AS profile, ds, y FROM (SELECT source, application, target_address, epoch_ms(time_stamp) AS ds, CAST(app_rsp_time AS DOUBLE) AS y FROM (SELECT * FROM f WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND (source, application, target_address) IN (SELECT source, application, target_address FROM cat)) r WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0) z
UNION ALL
SELECT 'p2' AS report, source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'hourly' AS profile, ds, y FROM (SELECT source, epoch_ms(time_stamp) AS ds, CAST(count(DISTINCT application) AS DOUBLE) AS y FROM (SELECT * FROM f) s GROUP BY source, time_stamp) z
UNION ALL
SELECT 'p3' AS report, source, application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'hourly' AS profile, ds, y FROM (SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(count(DISTINCT target_address) AS DOUBLE) AS y FROM (SELECT * FROM f WHERE application IN (SELECT application FROM cat_apps)) s GROUP BY source, application, time_stamp) z
UNION ALL
SELECT 'p4' AS report, source, CAST(NULL AS VARCHAR) AS application, target_address, CAST(NULL AS VARCHAR) AS location, 'hourly' AS profile, ds, y FROM (SELECT * FROM (SELECT * FROM (SELECT source, target_address, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y FROM (SELECT * FROM f WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND source IN (SELECT source FROM cat_srcs)) s GROUP BY source, target_address, time_stamp) t WHERE (source, target_address) IN (SELECT source, target_address FROM top4)) b WHERE y IS NOT NULL AND y <> 0) z
UNION ALL
SELECT 'p5' AS report, source, application, target_address, CAST(NULL AS VARCHAR) AS location, 'hourly' AS profile, ds, y FROM (SELECT source, application, target_address, epoch_ms(time_stamp) AS ds, CAST(byte_count AS DOUBLE) / 28800.0 AS y FROM (SELECT * FROM f WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND byte_count IS NOT NULL AND byte_count <> 0 AND (source, application, target_address) IN (SELECT source, application, target_address FROM cat)) r WHERE byte_count IS NOT NULL) z
UNION ALL
SELECT 'p6' AS report, CAST(NULL AS VARCHAR) AS source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, location, 'hourly' AS profile, ds, y FROM (SELECT * FROM (SELECT location, epoch_ms(time_stamp) AS ds, CAST(count(DISTINCT target_address) AS DOUBLE) AS y FROM (SELECT r.*, h.location FROM (SELECT * FROM f) r LEFT JOIN appid_attribute h ON r.target_attribute_id = h.attribute_id) s GROUP BY location, time_stamp) b WHERE location IS NOT NULL) z
UNION ALL
SELECT 'p7' AS report, CAST(NULL AS VARCHAR) AS source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, location, 'hourly' AS profile, ds, y FROM (SELECT * FROM (SELECT location, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y FROM (SELECT r.*, h.location FROM (SELECT * FROM f) r LEFT JOIN appid_attribute h ON r.target_attribute_id = h.attribute_id) s GROUP BY location, time_stamp) b WHERE y > 0 AND location IS NOT NULL) z
UNION ALL
SELECT 'p8' AS report, source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'hourly' AS profile, ds, y FROM (SELECT source, epoch_ms(time_stamp) AS ds, CAST(count(DISTINCT target_address) AS DOUBLE) AS y FROM (SELECT * FROM f) s GROUP BY source, time_stamp) z
UNION ALL
SELECT 'p9' AS report, source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'hourly' AS profile, ds, y FROM (SELECT * FROM (SELECT source, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y FROM (SELECT * FROM f) s GROUP BY source, time_stamp) b WHERE y > 0) z
UNION ALL
SELECT 'p3' AS report, source, application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'hourly48' AS profile, ds, y FROM (SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(count(DISTINCT target_address) AS DOUBLE) AS y FROM (SELECT * FROM f WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) s GROUP BY source, application, time_stamp) z
UNION ALL
SELECT 'p10' AS report, source, application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'hourly48' AS profile, ds, y FROM (SELECT * FROM (SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y FROM (SELECT * FROM f WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND byte_count IS NOT NULL AND byte_count <> 0 AND application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) s GROUP BY source, application, time_stamp) b WHERE y IS NOT NULL AND y <> 0) z
UNION ALL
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
UNION ALL
SELECT 'p1' AS report, source, application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'short48' AS profile, ds, y FROM (SELECT * FROM (SELECT source, application, epoch_ms(time_stamp) AS ds, avg(CAST(app_rsp_time AS DOUBLE)) AS y FROM (SELECT * FROM f WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) s GROUP BY source, application, time_stamp) a WHERE y IS NOT NULL AND y <> 0) z
UNION ALL
SELECT 'p2' AS report, source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'short48' AS profile, ds, y FROM (SELECT source, epoch_ms(time_stamp) AS ds, CAST(count(DISTINCT application) AS DOUBLE) AS y FROM (SELECT * FROM f WHERE TRUE) s GROUP BY source, time_stamp) z
UNION ALL
SELECT 'p3' AS report, source, application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'short48' AS profile, ds, y FROM (SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(count(DISTINCT target_address) AS DOUBLE) AS y FROM (SELECT * FROM f WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) s GROUP BY source, application, time_stamp) z
UNION ALL
SELECT 'p6' AS report, CAST(NULL AS VARCHAR) AS source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, location, 'short48' AS profile, ds, y FROM (SELECT * FROM (SELECT location, epoch_ms(time_stamp) AS ds, CAST(count(DISTINCT target_address) AS DOUBLE) AS y FROM (SELECT r.*, h.location FROM (SELECT * FROM f WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) r LEFT JOIN appid_attribute h ON r.target_attribute_id = h.attribute_id) s GROUP BY location, time_stamp) b WHERE location IS NOT NULL) z
UNION ALL
SELECT 'p7' AS report, CAST(NULL AS VARCHAR) AS source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, location, 'short48' AS profile, ds, y FROM (SELECT * FROM (SELECT location, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y FROM (SELECT r.*, h.location FROM (SELECT * FROM f WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND byte_count IS NOT NULL AND byte_count <> 0 AND application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) r LEFT JOIN appid_attribute h ON r.target_attribute_id = h.attribute_id) s GROUP BY location, time_stamp) b WHERE y IS NOT NULL AND y <> 0 AND location IS NOT NULL) z
UNION ALL
SELECT 'p8' AS report, source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'short48' AS profile, ds, y FROM (SELECT source, epoch_ms(time_stamp) AS ds, CAST(count(DISTINCT target_address) AS DOUBLE) AS y FROM (SELECT * FROM f WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) s GROUP BY source, time_stamp) z
UNION ALL
SELECT 'p9' AS report, source, CAST(NULL AS VARCHAR) AS application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'short48' AS profile, ds, y FROM (SELECT * FROM (SELECT source, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y FROM (SELECT * FROM f WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND byte_count IS NOT NULL AND byte_count <> 0 AND application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) s GROUP BY source, time_stamp) b WHERE y IS NOT NULL AND y <> 0) z
UNION ALL
SELECT 'p10' AS report, source, application, CAST(NULL AS VARCHAR) AS target_address, CAST(NULL AS VARCHAR) AS location, 'short48' AS profile, ds, y FROM (SELECT * FROM (SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y FROM (SELECT * FROM f WHERE app_rsp_time IS NOT NULL AND app_rsp_time <> 0 AND byte_count IS NOT NULL AND byte_count <> 0 AND application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')) s GROUP BY source, application, time_stamp) b WHERE y IS NOT NULL AND y <> 0) z
