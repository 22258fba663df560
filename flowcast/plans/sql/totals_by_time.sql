SELECT time_stamp, sum(application_count) AS application_count, sum(client_count) AS client_count,
       sum(server_count) AS server_count, sum(byte_count) AS byte_count, sum(rx_byte_count) AS rx_byte_count,
       sum(tx_byte_count) AS tx_byte_count, sum(flow_count) AS flow_count, sum(rx_flow_count) AS rx_flow_count,
       sum(tx_flow_count) AS tx_flow_count, sum(tcp_rsp_time) AS tcp_rsp_time, sum(app_rsp_time) AS app_rsp_time
FROM application_usage_default WHERE time_stamp IS NOT NULL GROUP BY time_stamp
