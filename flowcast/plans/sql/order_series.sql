SELECT source, application, ds, bw,
       CAST(row_number() OVER (PARTITION BY source, application ORDER BY ds) AS INTEGER) AS position
FROM (SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS bw
      FROM appid_datapoint GROUP BY source, application, time_stamp) s
