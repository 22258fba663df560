WITH v AS (
  SELECT CAST(app_rsp_time AS DOUBLE) AS v FROM application_usage_default
  WHERE target NOT IN ('TOTAL', 'FULL-TOTAL') AND app_rsp_time IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
p AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS start,
             CASE WHEN lo = hi THEN 0.1 ELSE (hi - lo) / 10 END AS width, lo = hi AS flat FROM r),
b AS (
  SELECT CAST(CASE WHEN p.flat THEN 5 ELSE least(floor((v.v - p.start) / p.width), 9) END AS INTEGER) AS bin, count(*) AS n
  FROM v, p GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(0, 10) t(i))
SELECT g.bin, p.start + g.bin * p.width AS lower, p.start + (g.bin + 1) * p.width AS upper,
       CAST(coalesce(b.n, 0) AS BIGINT) AS count
FROM g CROSS JOIN p LEFT JOIN b ON g.bin = b.bin
ORDER BY g.bin
