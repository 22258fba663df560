SELECT h.location, epoch_ms(f.time_stamp) AS ds, CAST(sum(f.byte_count) AS DOUBLE) / 28800.0 AS bw
FROM appid_datapoint f
LEFT JOIN appid_attribute h ON f.target_attribute_id = h.attribute_id
GROUP BY h.location, f.time_stamp
