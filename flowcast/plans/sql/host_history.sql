WITH records AS (
    SELECT DISTINCT attribute_id, time_stamp, location, target_type FROM appid_attribute
), marked AS (
    SELECT *, lag(time_stamp) OVER w IS NULL OR lag(location) OVER w IS DISTINCT FROM location
              OR lag(target_type) OVER w IS DISTINCT FROM target_type AS begins
    FROM records WINDOW w AS (PARTITION BY attribute_id ORDER BY time_stamp)
), periods AS (
    SELECT attribute_id, time_stamp AS valid_from, location, target_type,
           lead(time_stamp) OVER w AS valid_to, row_number() OVER w = 1 AS earliest
    FROM marked WHERE begins WINDOW w AS (PARTITION BY attribute_id ORDER BY time_stamp)
)
SELECT p.attribute_id, make_timestamp(p.valid_from * 1000) AS valid_from, make_timestamp(p.valid_to * 1000) AS valid_to,
       p.location, p.target_type, count(f.time_stamp) AS fact_rows, coalesce(sum(f.byte_count), 0)::BIGINT AS byte_count
FROM periods p
LEFT JOIN appid_datapoint f ON f.target_attribute_id = p.attribute_id
    AND (p.earliest OR f.time_stamp >= p.valid_from) AND (p.valid_to IS NULL OR f.time_stamp < p.valid_to)
GROUP BY ALL
