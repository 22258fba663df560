SELECT time_stamp, source, zone, target_address, application, applicationgroup, target_attribute_id,
       byte_count, tx_byte_count, rx_byte_count, flow_count, tx_flow_count, rx_flow_count,
       tcp_rsp_time, app_rsp_time, user_data
FROM appid_datapoint
