SELECT source, target, subtarget, target_type, user_data, application_count, client_count, server_count,
       byte_count, rx_byte_count, tx_byte_count, flow_count, rx_flow_count, tx_flow_count, tcp_rsp_time, app_rsp_time
FROM application_usage_default
WHERE target NOT IN ('TOTAL', 'FULL-TOTAL')
  AND source IS NOT NULL AND target IS NOT NULL AND subtarget IS NOT NULL AND target_type IS NOT NULL
  AND user_data IS NOT NULL AND application_count IS NOT NULL AND client_count IS NOT NULL
  AND server_count IS NOT NULL AND byte_count IS NOT NULL AND rx_byte_count IS NOT NULL
  AND tx_byte_count IS NOT NULL AND flow_count IS NOT NULL AND rx_flow_count IS NOT NULL
  AND tx_flow_count IS NOT NULL AND tcp_rsp_time IS NOT NULL AND app_rsp_time IS NOT NULL
