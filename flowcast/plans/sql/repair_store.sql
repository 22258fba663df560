WITH rows AS (
  SELECT *, false AS added FROM appid_datapoint
  UNION ALL
  SELECT *, true FROM datapoint_backlog WHERE time_stamp <= (SELECT max(time_stamp) FROM appid_datapoint)
)
SELECT time_stamp, source, zone, target_address, application, applicationgroup, target_attribute_id, byte_count,
       tx_byte_count, rx_byte_count, flow_count, tx_flow_count, rx_flow_count, tcp_rsp_time, app_rsp_time, user_data, added
FROM rows
QUALIFY row_number() OVER (PARTITION BY time_stamp, source, target_address, application ORDER BY added) = 1
