WITH present AS (
  SELECT DISTINCT source, time_stamp // 3600000 AS h
  FROM (SELECT source, time_stamp FROM appid_datapoint UNION ALL SELECT source, time_stamp FROM datapoint_backlog)
), span AS (
  SELECT source, unnest(range(min(h), (SELECT max(h) + 1 FROM present))) AS h FROM present GROUP BY source
), absent AS (
  SELECT source, h, h - row_number() OVER (PARTITION BY source ORDER BY h) AS run
  FROM span ANTI JOIN present USING (source, h)
)
SELECT source, make_timestamp(min(h) * 3600000000) AS outage_start, make_timestamp(max(h) * 3600000000) AS outage_end,
       count(*) AS hours, max(h) = (SELECT max(h) FROM present) AS ongoing
FROM absent GROUP BY source, run
