SELECT h.location, epoch_ms(f.time_stamp) AS ds, count(DISTINCT f.target_address) AS user_count
FROM appid_datapoint f
LEFT JOIN appid_attribute h ON f.target_attribute_id = h.attribute_id
GROUP BY h.location, f.time_stamp
