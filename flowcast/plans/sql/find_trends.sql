WITH hourly AS (
    SELECT source, application, time_stamp, sum(byte_count)::DOUBLE / 28800 AS bw FROM appid_datapoint GROUP BY ALL
), daily AS (
    SELECT source, application, make_timestamp(time_stamp * 1000)::DATE AS day, max(bw) AS y
    FROM hourly WHERE bw IS NOT NULL GROUP BY ALL
), long AS (
    SELECT *, count(*) OVER (PARTITION BY source, application) AS n FROM daily
    QUALIFY n > 60
), pairs AS (
    SELECT source, application, median((b.y - a.y) / (b.day - a.day)) AS slope, sum(sign(b.y - a.y)) AS s
    FROM long a JOIN long b USING (source, application) WHERE b.day > a.day GROUP BY ALL
), ties AS (
    SELECT source, application, sum(t * (t - 1) * (2 * t + 5)) AS tied
    FROM (SELECT source, application, y, count(*) AS t FROM long GROUP BY ALL) GROUP BY ALL
), sizes AS (
    SELECT source, application, count(*) AS n, median(y) AS middle FROM long GROUP BY ALL
), scored AS (
    SELECT *, CASE WHEN s = 0 THEN 0 ELSE (s - sign(s)) / sqrt((n * (n - 1) * (2 * n + 5) - tied) / 18) END AS z
    FROM pairs JOIN ties USING (source, application) JOIN sizes USING (source, application)
)
SELECT source, application, n AS days, slope, z,
       CASE WHEN z > 1.96 THEN 'up' WHEN z < -1.96 THEN 'down' ELSE 'none' END AS trend,
       30 * slope / nullif(middle, 0) AS monthly_growth
FROM scored
