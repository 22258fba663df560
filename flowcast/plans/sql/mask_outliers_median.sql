WITH s AS (
  SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y
  FROM appid_datapoint GROUP BY source, application, time_stamp),
st AS (
  SELECT source, application, quantile_cont(y, 0.5) AS med, quantile_cont(y, 0.75) AS q75, max(y) AS mx
  FROM s GROUP BY source, application)
SELECT s.source, s.application, s.ds, s.y,
       CASE WHEN st.mx - st.med >= 2 * med AND s.y >= 2 * med THEN NULL ELSE s.y END AS y_masked
FROM s JOIN st ON s.source IS NOT DISTINCT FROM st.source AND s.application IS NOT DISTINCT FROM st.application
