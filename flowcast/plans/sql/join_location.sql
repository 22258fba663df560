SELECT f.*, h.location, h.target_type
FROM appid_datapoint f
LEFT JOIN appid_attribute h ON f.target_attribute_id = h.attribute_id
