WITH s AS (
  SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800 AS y
  FROM appid_datapoint GROUP BY source, application, time_stamp HAVING sum(byte_count) IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY source, application ORDER BY ds) AS t,
             count(*) OVER (PARTITION BY source, application) AS n FROM s),
long AS (SELECT * FROM o WHERE n >= 48),
trends AS (
  SELECT a.source, a.application, a.t, sum(b.y * CASE WHEN abs(a.t - b.t) = 12 THEN 0.5 ELSE 1 END) / 24 AS trend
  FROM long a JOIN long b ON a.source = b.source AND a.application = b.application AND b.t BETWEEN a.t - 12 AND a.t + 12
  WHERE a.t > 12 AND a.t <= a.n - 12 GROUP BY ALL),
j AS (SELECT long.*, trend FROM long LEFT JOIN trends USING (source, application, t)),
places AS (SELECT source, application, (t - 1) % 24 AS place, avg(y - trend) AS m FROM j GROUP BY ALL),
pattern AS (SELECT source, application, place, m - avg(m) OVER (PARTITION BY source, application) AS seasonal FROM places)
SELECT j.source, j.application, ds, y, trend, seasonal, y - trend - seasonal AS resid
FROM j JOIN pattern p ON p.source = j.source AND p.application = j.application AND p.place = (j.t - 1) % 24
