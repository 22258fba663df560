WITH hours AS (
  SELECT source, time_stamp, CAST(epoch_ms(time_stamp) AS DATE) AS day, sum(byte_count) AS total
  FROM appid_datapoint WHERE byte_count IS NOT NULL GROUP BY ALL),
peaks AS (SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY source, day ORDER BY total DESC, time_stamp) = 1),
parts AS (
  SELECT p.source, p.day, p.time_stamp, p.total, f.target_address, f.application, sum(f.byte_count) AS bytes
  FROM peaks p JOIN appid_datapoint f ON f.source = p.source AND f.time_stamp = p.time_stamp
  WHERE f.byte_count IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source, day ORDER BY bytes DESC, target_address, application) AS rank FROM parts)
SELECT source, day, epoch_ms(time_stamp) AS peak_ds, CAST(rank AS INT) AS rank, target_address, application,
       CAST(bytes AS BIGINT) AS bytes, CAST(bytes AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS share
FROM ranked WHERE rank <= 10
