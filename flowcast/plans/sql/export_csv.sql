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
         quantile_cont(y, 0.5) FILTER (WHERE NOT is_test) AS tmed,
         quantile_cont(y, 0.75) FILTER (WHERE NOT is_test) AS tq75,
         max(y) FILTER (WHERE NOT is_test) AS tmx,
         max(ds) FILTER (WHERE NOT is_test) AS last_train
  FROM g GROUP BY source, application),
m AS (
  SELECT g.*, st.last_train,
         CASE WHEN g.is_test THEN NULL
              WHEN st.tmx - st.tmed >= 2 * st.tq75 AND g.y >= 2 * st.tq75 THEN NULL ELSE g.y END AS y_train
  FROM g JOIN st ON g.source = st.source AND g.application = st.application),
p AS (SELECT source, application, avg(y_train) AS pred FROM m GROUP BY source, application),
e AS (
  SELECT m.source, m.application, m.n, m.y, p.pred, m.y - p.pred AS err,
         CASE WHEN m.y <> 0 THEN abs(100 * (m.y - p.pred) / m.y) END AS ape
  FROM m JOIN p ON m.source = p.source AND m.application = p.application
  WHERE m.is_test AND p.pred IS NOT NULL
    AND epoch_ms(m.ds) - epoch_ms(m.last_train) > 0
    AND (epoch_ms(m.ds) - epoch_ms(m.last_train)) % 3600000 = 0
    AND (epoch_ms(m.ds) - epoch_ms(m.last_train)) / 3600000 <= 48),
q AS (SELECT source, application, quantile_cont(ape, 0.98) AS p98 FROM e GROUP BY source, application)
SELECT e.source, e.application, max(e.n) AS length, count(*) AS scored, max(e.pred) AS train_mean,
       sqrt(avg(e.err * e.err)) AS test_rmse, avg(e.ape) AS test_mape, stddev_pop(e.ape) AS std_mape,
       min(e.ape) / 100 AS min_error_rate, quantile_cont(e.ape, 0.5) / 100 AS median_error_rate,
       max(e.ape) / 100 AS max_error_rate, avg(e.ape) FILTER (WHERE e.ape < q.p98) AS test_mape_98
FROM e JOIN q ON e.source = q.source AND e.application = q.application
GROUP BY e.source, e.application
