WITH f AS (
  SELECT report, profile, test_mape, count(*) AS c FROM accuracy_history GROUP BY report, profile, test_mape),
m AS (
  SELECT report, profile, test_mape AS mode,
         row_number() OVER (PARTITION BY report, profile ORDER BY c DESC, test_mape ASC) AS rn
  FROM f WHERE test_mape IS NOT NULL)
SELECT f.report, f.profile, m.mode,
       max(CASE WHEN isfinite(f.test_mape) THEN f.test_mape END) AS max_finite,
       CAST(sum(CASE WHEN isinf(f.test_mape) THEN f.c ELSE 0 END) AS BIGINT) AS n_infinite
FROM f LEFT JOIN m ON f.report = m.report AND f.profile = m.profile AND m.rn = 1
GROUP BY f.report, f.profile, m.mode
