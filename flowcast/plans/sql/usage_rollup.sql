WITH newest AS (
  SELECT attribute_id, target_type FROM appid_attribute
  QUALIFY row_number() OVER (PARTITION BY attribute_id ORDER BY time_stamp DESC) = 1
), facts AS (
  SELECT f.*, n.target_type AS role FROM appid_datapoint f LEFT JOIN newest n ON f.target_attribute_id = n.attribute_id
), leveled AS (
  SELECT 'application' AS level, target_address AS target, application AS subtarget, role AS target_type, * FROM facts
  UNION ALL SELECT 'host', target_address, 'ALL', role, * FROM facts
  UNION ALL SELECT 'role', 'TOTAL', 'ALL', role, * FROM facts
  UNION ALL SELECT 'source', 'FULL-TOTAL', 'ALL', 'ALL', * FROM facts
)
SELECT level, time_stamp, source, target, subtarget, target_type,
       count(DISTINCT application) AS application_count,
       count(DISTINCT target_address) FILTER (role = 'CLIENT') AS client_count,
       count(DISTINCT target_address) FILTER (role = 'SERVER') AS server_count,
       sum(byte_count)::BIGINT AS byte_count, sum(rx_byte_count)::BIGINT AS rx_byte_count, sum(tx_byte_count)::BIGINT AS tx_byte_count,
       sum(flow_count)::BIGINT AS flow_count, sum(rx_flow_count)::BIGINT AS rx_flow_count, sum(tx_flow_count)::BIGINT AS tx_flow_count,
       coalesce(avg(tcp_rsp_time) FILTER (tcp_rsp_time <> 0), -1) AS tcp_rsp_time,
       coalesce(avg(app_rsp_time) FILTER (app_rsp_time <> 0), -1) AS app_rsp_time
FROM leveled GROUP BY ALL
