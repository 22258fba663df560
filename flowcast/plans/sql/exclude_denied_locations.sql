SELECT f.*
FROM appid_datapoint f
WHERE f.target_attribute_id IN (
    SELECT attribute_id FROM appid_attribute
    WHERE attribute_id IS NOT NULL
    GROUP BY attribute_id
    HAVING count(location) > 0
       AND count(*) FILTER (WHERE location IN (SELECT location FROM filter_db WHERE location IS NOT NULL)) = 0)
