WITH series AS (SELECT DISTINCT source, application, target_address FROM appid_datapoint),
ids AS (
  SELECT DISTINCT source, application, target_address, target_attribute_id
  FROM appid_datapoint WHERE target_attribute_id IS NOT NULL),
counts AS (
  SELECT i.source, i.application, i.target_address,
         sum(CASE WHEN h.target_type = 'SERVER' THEN 1 END) AS server_count,
         sum(CASE WHEN h.target_type = 'CLIENT' THEN 1 END) AS client_count
  FROM ids i JOIN appid_attribute h
    ON i.target_attribute_id = h.attribute_id AND i.source = h.source AND i.target_address = h.target_address
  GROUP BY i.source, i.application, i.target_address)
SELECT s.source, s.application, s.target_address,
       CAST(c.server_count AS BIGINT) AS SERVER_COUNT, CAST(c.client_count AS BIGINT) AS CLIENT_COUNT
FROM series s
LEFT JOIN counts c
  ON s.source IS NOT DISTINCT FROM c.source AND s.application IS NOT DISTINCT FROM c.application
 AND s.target_address IS NOT DISTINCT FROM c.target_address
